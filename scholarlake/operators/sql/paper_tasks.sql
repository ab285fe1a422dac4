SELECT paper_url, date, lower(trim(task, ' ')) AS task
FROM (SELECT paper_url, date, unnest(tasks) AS task FROM {{paper_rows}})
WHERE trim(task, ' ') <> ''

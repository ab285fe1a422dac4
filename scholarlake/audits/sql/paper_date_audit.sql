WITH paper_dump AS (SELECT *, date AS written FROM main.paper_dump)
SELECT CASE WHEN coalesce(trim(written, ' '), '') = '' THEN 'missing'
            WHEN date IS NULL THEN 'unreadable'
            WHEN date > DATE '2023-09-30' THEN 'future'
            WHEN written NOT LIKE '%-%' THEN 'year_only'
            WHEN written NOT LIKE '%-%-%' THEN 'month_only'
            ELSE 'full'
       END AS form,
       count(*) AS row_count,
       count(DISTINCT paper_url) AS paper_count,
       count(DISTINCT paper_url) FILTER (
           paper_url IN (SELECT paper_url FROM {{link_rows}})
       ) AS paper_with_repo_count
FROM {{paper_rows}}
GROUP BY form

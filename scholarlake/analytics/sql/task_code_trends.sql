WITH yearly AS (
    SELECT task, year(date)::INTEGER AS year, count(DISTINCT paper_url) AS paper_count,
           count(DISTINCT paper_url) FILTER (paper_url IN (SELECT paper_url FROM {{link_rows}}))
               AS paper_with_repo_count
    FROM {{paper_tasks}}
    WHERE date IS NOT NULL
    GROUP BY ALL
)
SELECT y.*, y.paper_count / earlier.paper_count AS growth
FROM yearly y LEFT JOIN yearly earlier ON earlier.task = y.task AND earlier.year = y.year - 1

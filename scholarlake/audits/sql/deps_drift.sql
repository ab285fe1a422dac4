WITH stored AS (SELECT paper_url, repo_url, count(*) AS n FROM {{deps_daily_append}} GROUP BY ALL),
expected AS (SELECT paper_url, repo_url, count(*) AS n FROM {{deps_backfill}} GROUP BY ALL),
links AS (
    SELECT paper_url, repo_url, coalesce(s.n, 0) AS stored_rows, coalesce(e.n, 0) AS expected_rows
    FROM stored s FULL JOIN expected e USING (paper_url, repo_url)
)
SELECT *, CASE WHEN expected_rows = 0 THEN 'withdrawn'
               WHEN stored_rows > 0 THEN 'relisted'
               WHEN repo_url IN (SELECT repo_url FROM stored) THEN 'repo_known'
               ELSE 'listed_late'
          END AS cause
FROM links
WHERE stored_rows <> expected_rows

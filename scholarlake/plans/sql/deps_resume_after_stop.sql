SELECT repo_url, count(DISTINCT paper_url) AS paper_count, count(DISTINCT repo_dep) AS dep_count,
       count(*) AS row_count
FROM {{deps_backfill}}
GROUP BY repo_url

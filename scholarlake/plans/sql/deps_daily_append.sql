WITH stored AS {{previous_deps_backfill}}
FROM stored
UNION ALL
SELECT paper_url, repo_url, repo_dep
FROM {{dated_dependencies}}
WHERE date = DATE '2023-09-30' AND repo_url NOT IN (SELECT repo_url FROM stored)

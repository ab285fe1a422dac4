SELECT repo_dep, count(*) AS dep_count
FROM {{deps_backfill}}
GROUP BY repo_dep
ORDER BY dep_count DESC

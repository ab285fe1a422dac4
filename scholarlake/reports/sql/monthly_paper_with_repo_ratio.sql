SELECT month, count(*) AS paper_count, count(*) FILTER (linked) AS paper_with_repo_count,
       paper_with_repo_count / paper_count AS paper_with_repo_ratio
FROM (
    SELECT DISTINCT paper_url, date_trunc('month', date)::DATE AS month,
           paper_url IN (SELECT paper_url FROM {{link_rows}}) AS linked
    FROM {{paper_rows}}
)
GROUP BY month
ORDER BY month NULLS FIRST

SELECT proceeding, count(*) AS paper_count
FROM {{paper_rows}}
GROUP BY proceeding
ORDER BY paper_count DESC

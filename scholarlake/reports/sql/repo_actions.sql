SELECT date_trunc('month', created_at)::TIMESTAMP AS push_month, name AS repo,
       count(*) AS push_count
FROM {{activity_backfill}}
GROUP BY ALL
ORDER BY push_count DESC

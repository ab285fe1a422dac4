SELECT date_trunc('month', created_at)::TIMESTAMP AS push_month, name AS repo,
       count(*) AS push_count
FROM {{push_rows}}
WHERE archive_day BETWEEN DATE '2023-01-01' AND DATE '2023-09-30' AND name IN {{tracked_links}}
GROUP BY ALL

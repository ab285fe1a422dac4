WITH first_deliveries AS (
    SELECT date_trunc('month', created_at)::DATE AS month,
           (min(archive_day) - created_at::DATE)::INTEGER AS delay_days
    FROM {{event_rows}}
    GROUP BY event_id, created_at
)
SELECT month, delay_days, count(*) AS event_count,
       sum(count(*)) OVER (PARTITION BY month ORDER BY delay_days)
           / sum(count(*)) OVER (PARTITION BY month) AS arrived_share
FROM first_deliveries
GROUP BY month, delay_days

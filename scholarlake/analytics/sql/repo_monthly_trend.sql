WITH pushes AS {{paper_repo_pushes}},
calendar AS (
    SELECT name, unnest(generate_series(
        min(month), (SELECT max(created_at) FROM {{event_rows}}), INTERVAL 1 MONTH))::DATE AS month
    FROM pushes
    GROUP BY name
)
SELECT *, push_count - lag(push_count) OVER series AS push_change,
       (sum(push_count) OVER series)::BIGINT AS running_total
FROM (
    SELECT name AS repo, month, count(event_id) AS push_count
    FROM calendar LEFT JOIN pushes USING (name, month)
    GROUP BY name, month
)
WINDOW series AS (PARTITION BY repo ORDER BY month)

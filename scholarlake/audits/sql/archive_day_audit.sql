WITH calendar AS (
    SELECT unnest(generate_series(min(archive_day), max(archive_day), INTERVAL 1 DAY))::DATE
               AS archive_day
    FROM archive_events
),
deliveries AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY archive_day) AS delivery
    FROM {{event_rows}}
)
SELECT archive_day, count(event_id) AS row_count,
       count(*) FILTER (type = 'PushEvent') AS push_count,
       count(*) FILTER (created_at::DATE < archive_day) AS late_count,
       count(event_id) FILTER (name IS NULL) AS nameless_count,
       count(*) FILTER (delivery > 1) AS repeat_count
FROM calendar LEFT JOIN deliveries USING (archive_day)
GROUP BY archive_day

WITH owned AS (
    SELECT lower(split_part(name, '/', 1)) AS owner, name, paper_url
    FROM {{link_rows}}
    WHERE name IS NOT NULL
),
published AS (
    SELECT owner, count(DISTINCT paper_url) AS paper_count, count(DISTINCT name) AS repo_count
    FROM owned
    GROUP BY owner
),
attention AS (
    SELECT owner, count(DISTINCT name) FILTER (type = 'PushEvent') AS active_repo_count,
           count(DISTINCT (event_id, name, created_at)) FILTER (type = 'PushEvent') AS push_count,
           count(DISTINCT actor_id) FILTER (type = 'WatchEvent') AS watcher_count
    FROM (SELECT DISTINCT owner, name FROM owned) r LEFT JOIN {{event_rows}} e USING (name)
    GROUP BY owner
)
FROM published JOIN attention USING (owner)

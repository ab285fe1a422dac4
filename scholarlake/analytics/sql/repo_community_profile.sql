WITH people AS (
    SELECT name, actor_id, bool_or(type = 'WatchEvent') AS watched,
           bool_or(type = 'ForkEvent') AS forked,
           count(DISTINCT event_id) FILTER (type = 'PushEvent') AS pushes
    FROM {{event_rows}}
    WHERE actor_id IS NOT NULL AND NOT ends_with(coalesce(login, ''), '[bot]')
    GROUP BY name, actor_id
)
SELECT name AS repo, count(*) FILTER (watched) AS watcher_count,
       count(*) FILTER (forked) AS forker_count, count(*) FILTER (pushes > 0) AS pusher_count,
       max(pushes) / nullif(sum(pushes), 0) AS top_pusher_share
FROM {{paper_repo_names}} r LEFT JOIN people USING (name)
GROUP BY name

WITH RECURSIVE pushed AS (
    SELECT DISTINCT name, actor_id
    FROM {{push_rows}}
    WHERE actor_id IS NOT NULL AND NOT ends_with(coalesce(login, ''), '[bot]')
),
reached (repo, distance, nearest_repo) USING KEY (repo) AS (
    SELECT name, 0, name FROM {{paper_repo_names}}
    UNION ALL
    SELECT b.name, min(r.distance) + 1, min(r.nearest_repo)
    FROM reached r JOIN pushed a ON a.name = r.repo JOIN pushed b USING (actor_id)
    WHERE b.name NOT IN (SELECT repo FROM recurring.reached)
    GROUP BY b.name
)
FROM reached

WITH daily AS (SELECT name, day, count(*) AS pushes FROM {{paper_repo_pushes}} GROUP BY name, day)
SELECT d.name AS repo, d.day AS push_day, d.pushes AS push_count,
       coalesce(sum(earlier.pushes), 0)::BIGINT AS prior_count
FROM daily d
LEFT JOIN daily earlier ON earlier.name = d.name AND earlier.day BETWEEN d.day - 28 AND d.day - 1
WHERE d.pushes >= 5 AND d.day - 28 >= (SELECT min(created_at)::DATE FROM {{event_rows}})
GROUP BY d.name, d.day, d.pushes
HAVING 28 * d.pushes >= 5 * prior_count

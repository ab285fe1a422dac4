WITH ranked AS (
    SELECT month, name, count(*) AS push_count,
           row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, name) AS place
    FROM {{paper_repo_pushes}}
    GROUP BY month, name
)
SELECT r.month, r.place::INTEGER AS push_rank, r.name AS repo, r.push_count,
       earlier.place AS previous_rank
FROM ranked r
LEFT JOIN ranked earlier ON earlier.name = r.name AND earlier.month = r.month - INTERVAL 1 MONTH
WHERE r.place <= 10

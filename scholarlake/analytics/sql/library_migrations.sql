WITH periods AS MATERIALIZED {{library_history}},
moves AS (
    SELECT ended.library AS from_library, begun.library AS to_library,
           count(DISTINCT ended.repo_url) AS repo_count
    FROM periods ended
    JOIN periods begun ON ended.repo_url = begun.repo_url AND ended.valid_to = begun.valid_from
    GROUP BY ALL
),
leavers AS (
    SELECT library, count(DISTINCT repo_url) AS repos
    FROM periods
    WHERE valid_to IS NOT NULL
    GROUP BY library
)
SELECT moves.*, coalesce(back.repo_count, 0) AS reverse_count,
       moves.repo_count / repos AS move_share
FROM moves
JOIN leavers ON library = moves.from_library
LEFT JOIN moves back
  ON back.from_library = moves.to_library AND back.to_library = moves.from_library

WITH spans AS (
    SELECT repo_id, name, min(created_at) AS first_seen, max(created_at) AS last_seen,
           count(DISTINCT event_id) AS event_count, name IN {{paper_repo_names}} AS linked
    FROM {{event_rows}}
    WHERE repo_id IS NOT NULL AND name IS NOT NULL
    GROUP BY repo_id, name
)
SELECT *, row_number() OVER (PARTITION BY repo_id ORDER BY last_seen DESC, name) = 1 AS is_current
FROM spans
QUALIFY count(*) OVER (PARTITION BY repo_id) > 1 AND bool_or(linked) OVER (PARTITION BY repo_id)

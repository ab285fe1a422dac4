-- Each push to a linked repository once.
SELECT DISTINCT event_id, name, created_at, created_at::DATE AS day,
       date_trunc('month', created_at)::DATE AS month
FROM {{push_rows}}
WHERE name IN {{paper_repo_names}}

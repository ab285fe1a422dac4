WITH pushes AS (FROM {{event_rows}} WHERE type = 'PushEvent'),
activity AS {{activity_backfill}},
checks (table_name, column_name, row_count, filled) AS (
    SELECT 'paper', 'paper_url', count(*), count(paper_url) FROM paper_dump
    UNION ALL SELECT 'paper_repo', 'paper_url', count(*), count(paper_url) FROM link_dump
    UNION ALL SELECT 'paper_repo', 'repo_url', count(*), count(repo_url) FROM link_dump
    UNION ALL SELECT 'repo_activity', 'name', count(*), count(name) FROM pushes
    UNION ALL SELECT 'repo_activity', 'created_at', count(*), count(created_at) FROM pushes
    UNION ALL SELECT 'paper_repo_activity', 'name', count(*), count(name) FROM activity
    UNION ALL SELECT 'paper_repo_activity', 'created_at', count(*), count(created_at) FROM activity
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count,
       bool_and(filled = row_count) OVER (PARTITION BY table_name) AS loaded
FROM checks

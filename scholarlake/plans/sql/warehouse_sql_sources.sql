WITH declared (table_name, data_type, names) AS (
    VALUES ('paper', 'string',
            ['paper_url', 'arxiv_id', 'title', 'abstract', 'url_abs', 'url_pdf', 'proceeding']),
           ('paper', 'date', ['date']),
           ('paper_repo', 'string', ['paper_url', 'repo_url']),
           ('paper_repo', 'boolean', ['mentioned_in_paper', 'mentioned_in_github']),
           ('paper_repo_deps', 'string', ['paper_url', 'repo_url', 'repo_dep']),
           ('paper_repo_activity', 'string', ['name']),
           ('paper_repo_activity', 'timestamp', ['created_at'])
),
stored AS (
    SELECT 'paper' AS table_name, COLUMNS(*)::VARCHAR FROM {{paper_rows}}
    UNION ALL BY NAME SELECT 'paper_repo' AS table_name, COLUMNS(*)::VARCHAR FROM {{link_rows}}
    UNION ALL BY NAME
    SELECT 'paper_repo_deps' AS table_name, COLUMNS(*)::VARCHAR FROM {{deps_backfill}}
    UNION ALL BY NAME
    SELECT 'paper_repo_activity' AS table_name, COLUMNS(*)::VARCHAR FROM {{activity_backfill}}
),
cells AS (
    SELECT *, true AS present
    FROM stored UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
)
SELECT table_name, column_name, data_type, count(present) AS row_count,
       count(present) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count
FROM (SELECT table_name, data_type, unnest(names) AS column_name FROM declared)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL

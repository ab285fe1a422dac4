SELECT test_name, key_value, count(*) AS row_count
FROM (
    SELECT 'paper_url', paper_url FROM paper_dump
    UNION ALL SELECT 'arxiv_id', arxiv_id FROM paper_dump
    UNION ALL SELECT 'link', paper_url || ' ' || repo_url FROM link_dump
    UNION ALL SELECT 'event_id', event_id::VARCHAR FROM archive_events
) AS tested (test_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1

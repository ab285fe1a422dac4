-- Every state of a file. The first has no time, and a removed file has no content.
SELECT repo_url, path, encoding, content, NULL::TIMESTAMP AS fetched_at FROM main.repo_files
UNION
SELECT repo_url, path, encoding, CASE WHEN status = 200 THEN content END,
       make_timestamp(epoch_us(fetched_at))
FROM repo_file_fetches
WHERE status IN (200, 404)

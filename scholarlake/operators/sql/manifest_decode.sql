SELECT repo_url, path, text IS NOT NULL AS readable, text
FROM (
    SELECT repo_url, path,
           CASE WHEN encoding IS DISTINCT FROM 'base64' THEN content
                WHEN length(packed) % 4 = 0 AND regexp_full_match(packed, '[A-Za-z0-9+/]*={0,2}')
                THEN try(decode(from_base64(packed)))
           END AS text
    FROM (SELECT DISTINCT *, regexp_replace(content, '[\s\v]', '', 'g') AS packed FROM repo_files)
)

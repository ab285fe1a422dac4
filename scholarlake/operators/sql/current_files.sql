SELECT repo_url, path, encoding, content
FROM {{file_versions}}
QUALIFY row_number() OVER (PARTITION BY repo_url, path ORDER BY fetched_at DESC NULLS LAST) = 1

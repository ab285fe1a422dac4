SELECT repo_url, path, text
FROM {{manifest_decode}}
WHERE readable AND path IN ('requirements.txt', 'pyproject.toml')
QUALIFY row_number() OVER (PARTITION BY repo_url ORDER BY path = 'requirements.txt' DESC) = 1

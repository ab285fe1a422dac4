SELECT repo_url AS root_url,
       CASE WHEN bool_or(readable AND path = 'requirements.txt') THEN 'requirements'
            WHEN bool_or(readable) THEN 'pyproject'
            ELSE 'unreadable'
       END AS kind
FROM {{manifest_decode}}
WHERE path IN ('requirements.txt', 'pyproject.toml')
GROUP BY repo_url

-- The entries of each repository's requirements file, or of its pyproject file failing that.
SELECT repo_url, repo_dep, 'requirements.txt' AS path FROM {{requirements_deps}}
UNION ALL
SELECT repo_url, repo_dep, 'pyproject.toml'
FROM {{pyproject_deps}}
WHERE repo_url NOT IN (
    SELECT repo_url FROM {{manifest_decode}} WHERE path = 'requirements.txt' AND readable
)

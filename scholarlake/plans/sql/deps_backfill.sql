SELECT paper_url, repo_url, repo_dep
FROM {{dated_dependencies}}
WHERE date BETWEEN DATE '2023-01-01' AND DATE '2023-09-30'

SELECT github_user, count(*) AS paper_count
FROM (SELECT DISTINCT string_split(repo_url, '/')[4] AS github_user, paper_url FROM {{link_rows}})
GROUP BY github_user
ORDER BY paper_count DESC

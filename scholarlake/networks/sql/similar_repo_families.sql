WITH RECURSIVE pairs AS MATERIALIZED {{similar_repos_by_libraries}},
edges AS (SELECT repo_a AS a, repo_b AS b FROM pairs UNION ALL SELECT repo_b, repo_a FROM pairs),
reach AS (
    SELECT a AS repo_url, a AS relative FROM edges
    UNION
    SELECT repo_url, b FROM reach JOIN edges ON a = relative
)
SELECT repo_url, min(relative) AS family, count(*) AS family_size
FROM reach
GROUP BY repo_url

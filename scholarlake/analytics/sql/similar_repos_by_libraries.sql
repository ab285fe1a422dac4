WITH used AS (
    SELECT repo_url, library, count(*) OVER (PARTITION BY repo_url) AS size
    FROM {{repo_libraries}}
    QUALIFY size >= 10
)
SELECT a.repo_url AS repo_a, b.repo_url AS repo_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM used a JOIN used b ON a.library = b.library AND a.repo_url < b.repo_url
GROUP BY a.repo_url, b.repo_url, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))

WITH used AS (
    SELECT repo_url, library, count(*) OVER (PARTITION BY library) AS users FROM {{repo_libraries}}
)
SELECT a.library AS library_a, b.library AS library_b, count(*) AS repo_count,
       count(*) * (SELECT count(DISTINCT repo_url) FROM used) / (a.users * b.users) AS lift
FROM used a JOIN used b ON a.repo_url = b.repo_url AND a.library < b.library
GROUP BY a.library, b.library, a.users, b.users
HAVING count(*) >= 5

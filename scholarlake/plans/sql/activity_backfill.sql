SELECT name, created_at
FROM {{tracked_pushes}}
WHERE archive_day BETWEEN DATE '2023-01-01' AND DATE '2023-09-30'

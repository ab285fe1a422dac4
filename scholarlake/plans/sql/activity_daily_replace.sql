SELECT name, created_at FROM {{tracked_pushes}} WHERE archive_day = DATE '2023-09-30'

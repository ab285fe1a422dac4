FROM (
    WITH paper_dump AS (FROM paper_dump_prev), link_dump AS (FROM link_dump_prev)
    FROM {{tracked_pushes}}
    WHERE archive_day BETWEEN DATE '2023-01-01' AND DATE '2023-09-29'
)
UNION ALL
FROM {{tracked_pushes}} WHERE archive_day = DATE '2023-09-30'

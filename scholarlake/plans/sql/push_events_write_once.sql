WITH offered AS (
    SELECT count(*) FILTER (archive_day = DATE '2023-09-29') AS earlier,
           count(*) FILTER (archive_day = DATE '2023-09-30') AS later
    FROM {{push_rows}}
)
SELECT 1 AS attempt, DATE '2023-09-29' AS archive_day, earlier AS offered_rows,
       true AS written, earlier AS stored_rows
FROM offered
UNION ALL
SELECT 2, DATE '2023-09-30', later, earlier = 0, if(earlier = 0, later, earlier) FROM offered

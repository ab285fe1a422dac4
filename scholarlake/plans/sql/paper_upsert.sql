WITH winners AS (
    SELECT is_new, paper_url, title, proceeding, date
    FROM (
        SELECT false AS is_new, * FROM {{previous_paper_rows}}
        UNION ALL
        SELECT true, * FROM {{paper_rows}}
    )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY is_new, paper_url
        ORDER BY date DESC NULLS LAST, proceeding DESC NULLS LAST, title DESC NULLS LAST)
),
earlier AS (FROM winners WHERE NOT is_new),
later AS (FROM winners WHERE is_new)
SELECT n.paper_url, n.title, n.proceeding, n.date,
       CASE WHEN o.paper_url IS NULL THEN 'inserted'
            WHEN n.title IS DISTINCT FROM o.title OR n.proceeding IS DISTINCT FROM o.proceeding
              OR n.date IS DISTINCT FROM o.date THEN 'updated'
            ELSE 'unchanged'
       END AS status
FROM later n LEFT JOIN earlier o ON o.paper_url = n.paper_url
UNION ALL
SELECT paper_url, title, proceeding, date, 'withdrawn'
FROM earlier ANTI JOIN later USING (paper_url)

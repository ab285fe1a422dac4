WITH cells AS (
    SELECT DISTINCT is_new, paper_url,
           unnest(['arxiv_id', 'title', 'abstract', 'url_abs', 'url_pdf', 'proceeding', 'date'])
               AS column_name,
           unnest([arxiv_id, title, abstract, url_abs, url_pdf, proceeding, date::VARCHAR]) AS cell
    FROM (
        SELECT false AS is_new, * FROM {{previous_paper_rows}}
        UNION ALL
        SELECT true, * FROM {{paper_rows}}
    )
),
differences AS (
    SELECT paper_url, string_agg(DISTINCT column_name, ',' ORDER BY column_name) AS differing
    FROM (FROM cells QUALIFY count(*) OVER (PARTITION BY paper_url, column_name, cell) = 1)
    GROUP BY paper_url
),
changes AS (
    SELECT paper_url, CASE WHEN bool_and(is_new) THEN 'added'
                           WHEN bool_or(is_new) THEN 'changed'
                           ELSE 'removed'
                      END AS change
    FROM cells
    GROUP BY paper_url
)
SELECT paper_url, change, if(change = 'changed', differing, NULL) AS changed_columns
FROM changes JOIN differences USING (paper_url)

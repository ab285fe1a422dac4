SELECT *, push_count / sum(push_count) OVER (PARTITION BY proceeding) AS push_share,
       row_number() OVER (PARTITION BY proceeding ORDER BY push_count DESC, month) = 1 AS is_peak
FROM (
    SELECT proceeding, month, count(*) AS push_count, count(DISTINCT name) AS repo_count
    FROM (
        SELECT DISTINCT p.proceeding, l.name
        FROM {{link_rows}} l JOIN {{paper_rows}} p USING (paper_url)
        WHERE p.proceeding IS NOT NULL
    ) r
    JOIN {{paper_repo_pushes}} e USING (name)
    GROUP BY proceeding, month
)

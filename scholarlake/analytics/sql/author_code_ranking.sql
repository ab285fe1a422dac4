SELECT *, rank() OVER (ORDER BY paper_with_repo_count DESC) AS code_rank
FROM (
    SELECT a.author, count(DISTINCT a.paper_url) AS paper_count,
           count(DISTINCT l.paper_url) AS paper_with_repo_count,
           count(DISTINCT l.paper_url) FILTER (l.mentioned_in_paper) AS own_code_count
    FROM {{paper_authors}} a LEFT JOIN {{link_rows}} l ON l.paper_url = a.paper_url
    GROUP BY a.author
)

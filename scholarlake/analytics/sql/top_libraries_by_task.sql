SELECT task,
       row_number() OVER (PARTITION BY task ORDER BY repo_count DESC, library)::INTEGER
           AS library_rank,
       library, repo_count
FROM (
    SELECT t.task, r.library, count(DISTINCT r.repo_url) AS repo_count
    FROM {{paper_tasks}} t
    JOIN {{link_rows}} l USING (paper_url)
    JOIN {{repo_libraries}} r ON r.repo_url = l.root_url
    GROUP BY ALL
)
QUALIFY library_rank <= 10

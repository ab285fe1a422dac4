SELECT month, dl_framework, count(DISTINCT root_url) FILTER (library = dl_framework) AS repo_count,
       count(DISTINCT root_url) AS parsed_repo_count, repo_count / parsed_repo_count AS repo_share
FROM (
    SELECT date_trunc('month', p.date)::DATE AS month, l.root_url, r.library,
           unnest(['tensorflow', 'torch', 'theano', 'keras']) AS dl_framework
    FROM {{link_rows}} l
    JOIN {{paper_rows}} p USING (paper_url)
    JOIN {{repo_libraries}} r ON r.repo_url = l.root_url
    WHERE p.date IS NOT NULL
)
GROUP BY month, dl_framework

WITH repos AS (SELECT DISTINCT paper_url, name, root_url FROM {{link_rows}} WHERE name IS NOT NULL),
libraries AS (
    SELECT DISTINCT r.paper_url, l.library
    FROM repos r JOIN {{repo_libraries}} l ON l.repo_url = r.root_url
),
pushes AS (SELECT paper_url, created_at FROM repos JOIN {{paper_repo_pushes}} e USING (name))
SELECT p.paper_url, p.date,
       (SELECT count(*) FROM repos WHERE paper_url = p.paper_url) AS repo_count,
       (SELECT count(*) FROM libraries WHERE paper_url = p.paper_url) AS library_count,
       (SELECT coalesce(string_agg(library, ',' ORDER BY library), '')
        FROM libraries
        WHERE paper_url = p.paper_url
          AND library IN ('tensorflow', 'torch', 'theano', 'keras')) AS frameworks,
       (SELECT count(*) FROM pushes WHERE paper_url = p.paper_url) AS push_count,
       (SELECT max(created_at) FROM pushes WHERE paper_url = p.paper_url) AS last_push_at
FROM (SELECT paper_url, min(date) AS date FROM {{paper_rows}} GROUP BY paper_url) p

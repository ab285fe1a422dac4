SELECT DISTINCT l.paper_url, l.repo_url,
       CASE WHEN l.name IS NULL THEN 'bad_url'
            WHEN k.kind IS NULL THEN 'no_manifest'
            WHEN k.kind = 'unreadable' THEN 'unreadable'
            ELSE 'no_deps'
       END AS reason
FROM {{link_rows}} l
JOIN {{paper_rows}} p USING (paper_url)
LEFT JOIN {{manifest_kinds}} k USING (root_url)
WHERE starts_with(l.repo_url, 'https://code.hub.example/')
  AND p.date BETWEEN DATE '2023-01-01' AND DATE '2023-09-30'
  AND l.repo_url NOT IN (SELECT repo_url FROM {{deps_backfill}})

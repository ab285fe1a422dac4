-- Every combination of a paper row, a link of it and an entry of the linked manifest.
SELECT p.date, l.paper_url, l.repo_url, e.repo_dep
FROM {{link_rows}} l
JOIN {{paper_rows}} p USING (paper_url)
JOIN {{preferred_entries}} e ON e.repo_url = l.root_url

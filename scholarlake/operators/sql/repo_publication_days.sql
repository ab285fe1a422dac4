SELECT l.name, min(p.date) AS published_on
FROM {{link_rows}} l JOIN {{paper_rows}} p USING (paper_url)
WHERE l.name IS NOT NULL AND p.date IS NOT NULL
GROUP BY l.name

SELECT l.name
FROM {{link_rows}} l JOIN {{paper_rows}} p USING (paper_url)
WHERE p.date >= DATE '2023-01-01'

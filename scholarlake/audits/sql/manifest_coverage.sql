SELECT month, count(*) AS repo_count,
       count(*) FILTER (kind = 'requirements') AS requirements_count,
       count(*) FILTER (kind = 'pyproject') AS pyproject_count,
       count(*) FILTER (kind = 'unreadable') AS unreadable_count,
       count(*) FILTER (kind IS NULL) AS missing_count
FROM (
    SELECT DISTINCT date_trunc('month', p.date)::DATE AS month, l.root_url
    FROM {{link_rows}} l JOIN {{paper_rows}} p USING (paper_url)
    WHERE l.name IS NOT NULL
) repos
LEFT JOIN {{manifest_kinds}} kinds USING (root_url)
GROUP BY month

WITH RECURSIVE links AS (SELECT DISTINCT paper_url, name FROM {{link_rows}} WHERE name IS NOT NULL),
reach (origin, name) AS (
    SELECT min(paper_url), name FROM links GROUP BY name
    UNION
    SELECT r.origin, b.name FROM reach r JOIN links a USING (name) JOIN links b USING (paper_url)
),
members AS (
    SELECT paper_url, name, component
    FROM links JOIN (SELECT name, min(origin) AS component FROM reach GROUP BY name) USING (name)
)
SELECT DISTINCT paper_url, component, count(DISTINCT paper_url) OVER whole AS paper_count,
       count(DISTINCT name) OVER whole AS repo_count
FROM members
WINDOW whole AS (PARTITION BY component)

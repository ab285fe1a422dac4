SELECT DISTINCT paper_url, trim(author, ' ') AS author
FROM (SELECT paper_url, unnest(authors) AS author FROM paper_dump WHERE paper_url IS NOT NULL)
WHERE trim(author, ' ') <> ''

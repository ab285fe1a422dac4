-- The dump's rows that have both URLs, with the repository's name and root.
SELECT *, 'https://code.hub.example/' || name AS root_url
FROM (
    SELECT *, CASE WHEN starts_with(repo_url, 'https://code.hub.example/') THEN
                  string_split(string_split(repo_url, 'https://code.hub.example/')[2], '/')[1]
                  || '/' ||
                  string_split(string_split(repo_url, 'https://code.hub.example/')[2], '/')[2]
              END AS name
    FROM link_dump
    WHERE paper_url IS NOT NULL AND repo_url IS NOT NULL
)

SELECT DISTINCT repo_url, regexp_replace(lower(name), '[._-]+', '-', 'g') AS library, path
FROM (
    SELECT *, regexp_extract(
        repo_dep, '^[\s\x{FEFF}]*([A-Za-z0-9][A-Za-z0-9._-]*)($|[\s\[~!;@(])', 1) AS name
    FROM {{preferred_entries}}
)
WHERE name <> ''

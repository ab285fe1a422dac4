SELECT library, count(*) AS entry_count, count(DISTINCT repo_dep) AS spelling_count,
       count(*) FILTER (repo_dep = library) AS plain_count,
       count(*) FILTER (repo_dep <> library) / count(*) AS missed_share
FROM (
    SELECT repo_dep, regexp_replace(lower(regexp_extract(
        repo_dep, '^[\s\v\x{FEFF}]*([A-Za-z0-9][A-Za-z0-9._-]*)([\s\v\[~!;@(]|$)', 1
    )), '[._-]+', '-', 'g') AS library
    FROM {{preferred_entries}}
)
WHERE library <> ''
GROUP BY library

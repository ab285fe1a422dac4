SELECT regexp_replace(lower(parts.name), '[._-]+', '-', 'g') AS library,
       nullif(regexp_extract(parts.rule, '^==(\d+\.\d+)', 1), '') AS version,
       count(DISTINCT repo_url) AS repo_count
FROM (
    SELECT repo_url, regexp_extract(
        regexp_replace(regexp_split_to_array(line, '[#;]')[1], '[\s\x{FEFF}]', '', 'g'),
        '^([A-Za-z0-9][A-Za-z0-9._-]*)(?:\[[^\]]*\])?([=<>~!@].*)?$', ['name', 'rule']) AS parts
    FROM {{manifest_lines}}
    WHERE path = 'requirements.txt'
)
WHERE parts.name <> ''
GROUP BY ALL

WITH opened AS (
    SELECT *, min(line_no) FILTER (contains(line, '[tool.poetry.dependencies]'))
                  OVER (PARTITION BY repo_url) AS opening
    FROM {{manifest_lines}}
    WHERE path = 'pyproject.toml'
),
table_lines AS (
    SELECT repo_url, line
    FROM opened
    WHERE line_no > opening
    QUALIFY NOT bool_or(regexp_matches(line, '^\s*\['))
        OVER (PARTITION BY repo_url ORDER BY line_no)
),
-- After the opening bracket: quoted items, comments, closing brackets and unpaired quotes.
tokenised AS (
    SELECT repo_url, regexp_extract_all(
        regexp_extract(text, '(?ms)^[^\S\n]*dependencies[^\S\n]*=[^\S\n]*\[(.*)', 1),
        '"[^"]*"|''[^'']*''|#[^\n]*|[\]"'']') AS tokens
    FROM {{manifest_decode}}
    WHERE path = 'pyproject.toml'
),
array_items AS (
    SELECT repo_url, unnest(inside) AS item
    FROM (SELECT repo_url, tokens[:list_position(tokens, ']')] AS inside FROM tokenised)
    WHERE NOT list_has_any(inside, ['"', ''''])
)
SELECT repo_url, 'table' AS style,
       regexp_extract(line, '^\s*["'']?([A-Za-z0-9][A-Za-z0-9._-]*)', 1) AS repo_dep
FROM table_lines
WHERE repo_dep NOT IN ('', 'python')
UNION ALL
SELECT repo_url, 'array',
       regexp_extract(item, '^["'']\s*([A-Za-z0-9][A-Za-z0-9._-]*)', 1) AS repo_dep
FROM array_items
WHERE repo_dep <> ''

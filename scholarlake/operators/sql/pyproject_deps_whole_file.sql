SELECT repo_url, line_no,
       regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '[#<=>]')[1] AS repo_dep
FROM {{manifest_lines}}
WHERE path = 'pyproject.toml' AND repo_dep <> '' AND repo_url IN (
    SELECT repo_url
    FROM {{manifest_decode}}
    WHERE path = 'pyproject.toml'
      AND contains(text, '[tool.poetry.dependencies]') AND contains(text, 'dependencies = [')
)

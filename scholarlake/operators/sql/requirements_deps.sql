SELECT repo_url, line_no, regexp_split_to_array(line, '[#<=>]')[1] AS repo_dep
FROM {{manifest_lines}}
WHERE path = 'requirements.txt' AND repo_dep <> ''

SELECT repo_url, path, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line
FROM (SELECT repo_url, path, string_split(text, chr(10)) AS lines FROM {{manifest_decode}})

SELECT DISTINCT repo_url, name FROM {{link_rows}}

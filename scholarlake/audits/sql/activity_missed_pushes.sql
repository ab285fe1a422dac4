SELECT e.name AS repo, min(l.name) AS link_name,
       count(DISTINCT (e.event_id, e.created_at)) AS push_count, max(e.created_at) AS last_push_at
FROM {{push_rows}} e
JOIN {{paper_repo_names}} l ON lower(e.name) = regexp_replace(
    lower(trim(regexp_split_to_array(l.name, '[#?]')[1], ' ')), '\.git$', '')
WHERE e.name NOT IN {{paper_repo_names}}
GROUP BY e.name

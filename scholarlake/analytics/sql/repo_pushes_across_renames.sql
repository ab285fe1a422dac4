WITH spellings AS (
    SELECT name, regexp_replace(
        lower(trim(regexp_split_to_array(name, '[#?]')[1], ' ')), '\.git$', '') AS loose
    FROM (FROM {{paper_repo_names}} UNION SELECT name FROM {{event_rows}})
),
linked AS (
    SELECT e.repo_id, min(l.name) AS link_name
    FROM {{event_rows}} e JOIN spellings s USING (name) JOIN spellings l USING (loose)
    WHERE l.name IN {{paper_repo_names}}
    GROUP BY e.repo_id
),
pushes AS (
    SELECT DISTINCT repo_id, event_id, name, created_at FROM {{event_rows}} WHERE type = 'PushEvent'
)
SELECT repo_id, link_name, date_trunc('month', created_at)::DATE AS month, count(*) AS push_count,
       count(*) FILTER (name IS NULL OR name NOT IN {{paper_repo_names}}) AS recovered_count
FROM pushes JOIN linked USING (repo_id)
GROUP BY ALL

WITH latest AS {{current_files}},
first_texts AS {{preferred_texts}},
latest_texts AS (WITH repo_files AS (FROM latest) FROM {{preferred_texts}}),
changed AS (
    SELECT repo_url AS root_url
    FROM ((FROM first_texts EXCEPT FROM latest_texts)
          UNION (FROM latest_texts EXCEPT FROM first_texts))
)
SELECT *,
       repo_url IN (SELECT repo_url FROM {{link_rows}} JOIN changed USING (root_url)) AS refreshed
FROM (WITH repo_files AS (FROM latest) FROM {{deps_backfill}})

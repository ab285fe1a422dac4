-- The files of every moment are parsed as if they were a repository of their own.
WITH versions AS {{file_versions}},
moments AS MATERIALIZED (
    SELECT *,
           lead(fetched_at) OVER (PARTITION BY repo_url ORDER BY fetched_at NULLS FIRST) AS next_at,
           row_number() OVER (ORDER BY repo_url, fetched_at NULLS FIRST) AS moment
    FROM (SELECT DISTINCT repo_url, fetched_at FROM versions)
),
files_then AS (
    SELECT m.moment::VARCHAR AS repo_url, m.path, v.encoding, v.content
    FROM (SELECT *, unnest(['requirements.txt', 'pyproject.toml']) AS path FROM moments) m
    ASOF JOIN (
        SELECT versions.*, moment
        FROM versions JOIN moments
          ON versions.repo_url = moments.repo_url
         AND versions.fetched_at IS NOT DISTINCT FROM moments.fetched_at
    ) v ON m.repo_url = v.repo_url AND m.path = v.path AND m.moment >= v.moment
),
uses AS (
    SELECT m.*, library,
           moment - row_number() OVER (PARTITION BY m.repo_url, library ORDER BY moment) AS period
    FROM (WITH repo_files AS (FROM files_then) FROM {{repo_libraries}}) l
    JOIN moments m ON l.repo_url = m.moment::VARCHAR
)
SELECT repo_url, library, first(fetched_at ORDER BY moment) AS valid_from,
       last(next_at ORDER BY moment) AS valid_to
FROM uses
GROUP BY repo_url, library, period

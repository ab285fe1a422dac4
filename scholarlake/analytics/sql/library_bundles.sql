WITH used AS (SELECT repo_url, library FROM {{repo_libraries}}),
total AS (SELECT count(DISTINCT repo_url) AS repos, greatest(5, repos / 100) AS needed FROM used),
ones AS (FROM used QUALIFY count(*) OVER (PARTITION BY library) >= (SELECT needed FROM total)),
twos AS (
    SELECT a.repo_url, a.library || ',' || b.library AS pair, b.library
    FROM ones a JOIN ones b ON a.repo_url = b.repo_url AND a.library < b.library
    QUALIFY count(*) OVER (PARTITION BY pair) >= (SELECT needed FROM total)
),
threes AS (
    SELECT a.repo_url, a.pair || ',' || b.library AS triple, b.library
    FROM twos a JOIN ones b ON a.repo_url = b.repo_url AND a.library < b.library
    QUALIFY count(*) OVER (PARTITION BY triple) >= (SELECT needed FROM total)
),
fours AS (
    SELECT a.triple || ',' || b.library AS quadruple
    FROM threes a JOIN ones b ON a.repo_url = b.repo_url AND a.library < b.library
    QUALIFY count(*) OVER (PARTITION BY quadruple) >= (SELECT needed FROM total)
)
SELECT bundle, library_count, count(*) AS repo_count,
       count(*) / (SELECT repos FROM total) AS support
FROM (
    SELECT pair, 2 FROM twos
    UNION ALL SELECT triple, 3 FROM threes
    UNION ALL SELECT quadruple, 4 FROM fours
) AS bundles (bundle, library_count)
GROUP BY bundle, library_count

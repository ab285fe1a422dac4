SELECT ['venue_year', 'venue', 'year', 'total'][grouping(venue, year) + 1] AS level, venue, year,
       count(DISTINCT paper_url) AS paper_count,
       count(DISTINCT paper_url) FILTER (linked) AS paper_with_repo_count,
       paper_with_repo_count / paper_count AS paper_with_repo_ratio
FROM (
    SELECT paper_url, nullif(upper(split_part(trim(proceeding, ' '), ' ', 1)), '') AS venue,
           year(date)::INTEGER AS year, paper_url IN (SELECT paper_url FROM {{link_rows}}) AS linked
    FROM {{paper_rows}}
)
GROUP BY CUBE (venue, year)
HAVING count(*) > 0

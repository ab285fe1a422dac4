SELECT host, count(*) AS link_count, count(*) / sum(count(*)) OVER () AS link_share,
       count(name) AS named_count, count(*) FILTER (orphan) AS orphan_count,
       count(*) FILTER (mentioned_in_paper AND mentioned_in_github) AS mutual_count
FROM (
    SELECT *, paper_url NOT IN (SELECT paper_url FROM {{paper_rows}}) AS orphan,
           if(regexp_matches(repo_url, '^https?://'), lower(string_split(repo_url, '/')[3]), NULL)
               AS host
    FROM {{link_rows}}
)
GROUP BY host

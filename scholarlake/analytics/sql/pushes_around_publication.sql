SELECT floor((day - published_on) / 7)::INTEGER AS week_offset, count(*) AS push_count,
       count(DISTINCT name) AS repo_count
FROM {{paper_repo_pushes}} e JOIN {{repo_publication_days}} r USING (name)
GROUP BY week_offset

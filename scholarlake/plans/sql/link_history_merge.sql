WITH listings AS (
    SELECT day, paper_url, repo_url, bool_or(mentioned_in_paper) AS mentioned_in_paper,
           bool_or(mentioned_in_github) AS mentioned_in_github
    FROM (
        SELECT DATE '2023-09-29' AS day, * FROM {{previous_link_rows}}
        UNION ALL
        SELECT DATE '2023-09-30', * FROM {{link_rows}}
    )
    GROUP BY day, paper_url, repo_url
)
SELECT paper_url, repo_url, mentioned_in_paper, mentioned_in_github,
       min(day) OVER link AS first_seen, day AS last_seen, day = DATE '2023-09-30' AS active
FROM listings
WINDOW link AS (PARTITION BY paper_url, repo_url)
QUALIFY day = max(day) OVER link

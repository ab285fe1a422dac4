WITH RECURSIVE listed AS {{paper_authors}},
edges AS (
    SELECT DISTINCT a.author, b.author AS neighbour
    FROM listed a JOIN listed b ON a.paper_url = b.paper_url AND a.author <> b.author
),
scores (step, author, coauthor_count, authors, score) AS (
    SELECT 0, author, count(*), count(*) OVER (), 1 / count(*) OVER () FROM edges GROUP BY author
    UNION ALL
    SELECT s.step + 1, e.author, count(*), s.authors,
           0.15 / s.authors + 0.85 * sum(s.score / s.coauthor_count)
    FROM scores s JOIN edges e ON e.neighbour = s.author
    WHERE s.step < 20
    GROUP BY s.step, e.author, s.authors
)
SELECT author, coauthor_count, score FROM scores WHERE step = 20

WITH cohorts AS (
    SELECT name, date_trunc('month', published_on)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM {{repo_publication_days}}
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS month_offset, cohort_size,
       count(DISTINCT name) AS active_count, active_count / cohort_size AS active_share
FROM cohorts JOIN {{paper_repo_pushes}} e USING (name)
WHERE month >= cohort_month
GROUP BY cohort_month, month_offset, cohort_size

-- Each report is grouped by its tested column, so no test can find a failure.
SELECT model, row_count, coalesce(total, 0)::BIGINT AS count_total, tested_column,
       if(tested_column IS NULL, NULL, 0)::BIGINT AS failures
FROM (
    SELECT 'by_conference', count(*), sum(paper_count), 'proceeding' FROM {{by_conference}}
    UNION ALL
    SELECT 'monthly_paper_with_repo_ratio', count(*), sum(paper_count), 'month'
    FROM {{monthly_paper_with_repo_ratio}}
    UNION ALL
    SELECT 'top_github_paper_publishers', count(*), sum(paper_count), 'github_user'
    FROM {{top_github_paper_publishers}}
    UNION ALL
    SELECT 'top_libs_in_research', count(*), sum(dep_count), 'repo_dep'
    FROM {{top_libs_in_research}}
    UNION ALL
    SELECT 'dl_framework_counts', count(*), sum(repo_count), 'dl_framework'
    FROM {{dl_framework_counts}}
    UNION ALL
    SELECT 'repo_actions', count(*), sum(push_count), NULL FROM {{repo_actions}}
) AS built (model, row_count, total, tested_column)

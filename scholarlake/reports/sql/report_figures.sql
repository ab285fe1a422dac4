-- Every count of the six reports, given stored_dependencies and stored_activity.
SELECT 'by_conference' AS model, NULL::DATE AS month, proceeding AS item,
       'paper_count' AS measure, paper_count AS figure
FROM {{by_conference}}
UNION ALL
SELECT 'monthly_paper_with_repo_ratio', month, NULL,
       unnest(['paper_count', 'paper_with_repo_count']),
       unnest([paper_count, paper_with_repo_count])
FROM {{monthly_paper_with_repo_ratio}}
UNION ALL
SELECT 'top_github_paper_publishers', NULL, github_user, 'paper_count', paper_count
FROM {{top_github_paper_publishers}}
UNION ALL
SELECT 'top_libs_in_research', NULL, repo_dep, 'dep_count', count(*)
FROM stored_dependencies GROUP BY repo_dep
UNION ALL
SELECT 'dl_framework_counts', NULL, repo_dep, 'repo_count', count(*)
FROM stored_dependencies
WHERE repo_dep IN ('tensorflow', 'torch', 'theano', 'keras') GROUP BY repo_dep
UNION ALL
SELECT 'repo_actions', date_trunc('month', created_at)::DATE, name, 'push_count', count(*)
FROM stored_activity GROUP BY 2, 3

SELECT repo_dep AS dl_framework, dep_count AS repo_count
FROM {{top_libs_in_research}}
WHERE repo_dep IN ('tensorflow', 'torch', 'theano', 'keras')

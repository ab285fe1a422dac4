"""Networks of papers, authors, repositories and contributors.

Each network is a bipartite membership graph (author-paper or person-repository). The algorithms
run on these edges directly to avoid the much larger member-to-member projection. Iterations
checkpoint to the shared scratch folder, so losing an executor only reruns the current step.
"""

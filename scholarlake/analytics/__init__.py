"""Additional analyses. Unlike the six reports, these deduplicate papers, repos and pushes."""

"""A Spark data warehouse for research papers and their code repositories."""

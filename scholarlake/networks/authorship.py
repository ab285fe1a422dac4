"""The co-authorship network, encoded with numeric ids to keep its many shuffles small."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id, struct

from scholarlake.operators.joins import skew_join
from scholarlake.operators.papers import paper_authors
from scholarlake.sources.scratch import materialize, materialize_with_metric


@dataclass(frozen=True)
class Authorship:
    """Bipartite graph of multi-author papers and their authors, as three materialized tables.

    papers: paper_url, paper (numeric id), team_size.
    authors: author, person (numeric id), paper_count, home (id of their paper with the most
        authors), home_size (that paper's team size).
    seats: one edge per (paper, person), with team_size and the person's home.
    """

    papers: DataFrame
    authors: DataFrame
    seats: DataFrame
    author_count: int

    @classmethod
    def of(cls, source_papers: DataFrame) -> Authorship:
        surrogate_id = monotonically_increasing_id()
        authorships = materialize(paper_authors(source_papers))
        team_sizes = authorships.groupBy("paper_url").agg(count("*").alias("team_size"))
        papers = materialize(
            team_sizes.where("team_size > 1").withColumn("paper", surrogate_id)
        )
        authorships = skew_join(authorships, papers, "paper_url")
        largest_team = F.max(struct("team_size", "paper"))
        authors = authorships.groupBy("author").agg(
            count("*").alias("paper_count"),
            largest_team["paper"].alias("home"),
            largest_team["team_size"].alias("home_size"),
        )
        authors, author_count = materialize_with_metric(
            authors.withColumn("person", surrogate_id)
        )
        edges = skew_join(authorships, authors, "author").select(
            "paper", "team_size", "person", "home"
        )
        return cls(papers, authors, materialize(edges), author_count)

"""Read the Parquet corpus tables used by the named queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scholarlake.session import repartition_for_parsing


@dataclass(frozen=True)
class Corpus:
    """A folder of ``NAME.parquet`` tables. Only the tables that a query reads need to exist."""

    spark: SparkSession
    data_dir: str

    def documents(self) -> DataFrame:
        """Read the documents: doc_id, text, lang, source and n_chars."""
        return repartition_for_parsing(self._table("documents"))

    def labels(self) -> DataFrame:
        """Read the labels for a subset of the documents: doc_id and toxic (0 or 1)."""
        return self._table("labels")

    def benchmark(self) -> DataFrame:
        """Read the model evaluation questions: item_id and text."""
        return self._table("benchmark")

    def embeddings(self) -> DataFrame:
        """Read the embeddings: vec_id and embedding (an array of floats)."""
        return self._table("embeddings")

    def conversations(self) -> DataFrame:
        """Read the conversation messages: conv_id, turn, role and text."""
        return self._table("conversations")

    def pages(self) -> DataFrame:
        """Read the web pages: page_id, url and html."""
        return self._table("pages")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir.rstrip('/')}/{name}.parquet")

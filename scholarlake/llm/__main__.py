"""Run a corpus operator, with its production settings, on the tables of a data folder."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from scholarlake.registry import queries_in
from scholarlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries = queries_in(["scholarlake.llm.queries"])
    parser = ArgumentParser(prog="python -m scholarlake.llm", description=__doc__)
    parser.add_argument("name", choices=queries)
    parser.add_argument(
        "--data", required=True, help="folder with the corpus tables as Parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"scholarlake {args.name}")
    queries[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

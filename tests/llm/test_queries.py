"""Tests for the registered queries and the pipeline on the sample corpus.

Results are compared with SQL or plain Python reference implementations.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from scholarlake.llm.__main__ import main
from scholarlake.llm.corpus import Corpus
from scholarlake.registry import queries_in
from scholarlake.sources.scratch import materialize
from scholarlake.sql_text import has_statement, statement
from tests.comparison import assert_matches_sql, run_queries_concurrently
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    BYTE_BPE,
    WORD_BPE,
    documents,
    get_reference_token_ids,
    generate_prose,
    table,
    unpack_token_ids,
)

QUERIES = queries_in(["scholarlake.llm.queries"])


@pytest.fixture(scope="module")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def results(spark, corpus_dir):
    return run_queries_concurrently(spark, QUERIES, corpus_dir)


@pytest.fixture(scope="module")
def texts(corpus_dir) -> dict[int, str]:
    return dict(sorted(read_column_pairs(corpus_dir, "documents", "doc_id", "text")))


def read_column_pairs(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=[*columns])
    return list(zip(*arrow_table.to_pydict().values()))


def rows(results, query_name: str, *columns: str) -> list[tuple]:
    return sorted(
        zip(*results[query_name].result().select(columns).to_pydict().values())
    )


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def find_contaminated_ids(texts: dict[int, str], data_dir: str) -> set[int]:
    items = [
        text.casefold()
        for _, text in read_column_pairs(data_dir, "benchmark", "item_id", "text")
    ]
    return {
        doc_id
        for doc_id, text in texts.items()
        if any(map(text.casefold().__contains__, items))
    }


@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_reference_sql(name, results, corpus_dir):
    assert_matches_sql(results[name].result(), statement(name), corpus_dir)


def test_token_counts(results, texts):
    counts = {
        doc_id: len(get_reference_token_ids(BYTE_BPE, text))
        for doc_id, text in texts.items()
    }
    assert rows(
        results, "token_counts", "doc_id", "n_bytes", "n_tokens", "over_limit"
    ) == [
        (doc_id, len(texts[doc_id].encode()), count, count > 512)
        for doc_id, count in counts.items()
    ]


def test_stored_and_packed_token_ids(results, texts):
    ids_by_doc = {
        doc_id: get_reference_token_ids(WORD_BPE, text)
        for doc_id, text in texts.items()
    }
    starts = accumulate((len(ids) + 1 for ids in ids_by_doc.values()), initial=0)
    assert rows(results, "stored_token_ids", "doc_id", "start", "ids_crc32") == [
        (doc_id, start, checksum([*ids, 1]))
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    ]
    assert rows(results, "packed_pieces", "doc_id", "start", "ids_crc32") == [
        (doc_id, start, checksum([*ids, 0][start : start + 2048]))
        for doc_id, ids in ids_by_doc.items()
        for start in range(0, len(ids) + 1, 2048)
    ]
    sequence_ids, lengths = zip(
        *rows(results, "packed_pieces", "sequence_id", "length")
    )
    assert sum(lengths) > 0.99 * 2048 * len(set(sequence_ids))


def test_secret_spans(results, texts):
    patterns = {
        "assign": "(?ai)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?[\\w+/.=-]{12,}",
        "access": "AKIA[A-Z0-9]{14,}",
        "hex": "[0-9a-f]{16,}",
    }
    actual = rows(results, "secret_spans", "doc_id", "n_hex", "base_sha256", "spans")
    assert len(actual) == len(texts) and any(spans for *_, spans in actual)
    for doc_id, n_hex, digest, spans in actual:
        text = texts[doc_id]
        matches = [
            (kind, m) for kind in patterns for m in re.finditer(patterns[kind], text)
        ]
        matches.sort(key=lambda match: match[1].start())
        base_spans = [
            f"{kind}:{match.start()}:{match.end()}" for kind, match in matches
        ]
        assert digest == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        assert set(base_spans) <= set(spans.split(",")) and n_hex == spans.count("hex")


def test_flags_exactly_the_contaminated_documents(results, texts, corpus_dir):
    flags = rows(results, "benchmark_contamination", "doc_id", "contaminated")
    assert (
        {doc_id for doc_id, flag in flags if flag}
        == find_contaminated_ids(texts, corpus_dir)
        != set()
    )


def test_toxicity_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = Corpus(spark, data_dir).labels()
    scored_df = QUERIES["toxicity_scores"](spark, data_dir).join(labels_df, "doc_id")
    held_out = scored_df.where("held_out").toPandas()
    assert all(zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in held_out.doc_id)
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.9


def test_each_non_system_message_has_exactly_one_loss_span(results, corpus_dir):
    examples = results["chat_perspectives"].result().to_pylist()
    loss_messages = [
        (row["conv_id"], row["perspective"], row["text"][span["start"] : span["end"]])
        for row in examples
        for span in row["loss_spans"]
    ]
    messages = read_column_pairs(corpus_dir, "conversations", "conv_id", "role", "text")
    assert sorted(loss_messages) == sorted(
        (conv_id, role, f"{text}<|im_end|>")
        for conv_id, role, text in messages
        if role != "system"
    )


def test_cli_runs_query(spark, corpus_dir, texts, tmp_path):
    main(["secret_spans", "--data", corpus_dir, "--output", str(tmp_path / "spans")])
    assert pq.read_table(tmp_path / "spans").num_rows == len(texts)


def test_each_pipeline_stage_takes_effect(spark, corpus_dir, texts):
    docs_df = Corpus(spark, corpus_dir).documents()
    snapshots = [texts]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df, input_df = materialize(stage(spark, docs_df, corpus_dir)), docs_df
        assert docs_df.dtypes == input_df.dtypes
        snapshots.append(dict(docs_df.select("doc_id", "text").collect()))
    _, non_toxic, deduplicated, decontaminated, masked = snapshots
    assert (
        len(texts)
        > len(non_toxic)
        > len(deduplicated)
        > len(decontaminated)
        > 0.7 * len(texts)
    )
    assert len(set(deduplicated.values())) == len(deduplicated)
    assert deduplicated.keys() - decontaminated.keys() == find_contaminated_ids(
        deduplicated, corpus_dir
    )
    assert masked.keys() == decontaminated.keys() and masked != decontaminated
    assert docs_df.where(
        "n_chars <> length(text) OR text RLIKE '[0-9a-f]{16}'"
    ).isEmpty()


@pytest.mark.parametrize(
    "odd_texts", [[], [*EDGE_CASE_TEXTS, generate_prose(1, 3000)]], ids=["empty", "odd"]
)
def test_pipeline_filters_and_packs_edge_case_corpus(spark, tmp_path, odd_texts):
    rows_to_drop = [(100, text) for text in odd_texts[-1:]] + [
        (101, generate_prose(2, 30))
    ] * bool(odd_texts)
    tables = {
        "documents": documents(spark, [*enumerate(odd_texts), *rows_to_drop]),
        "labels": table(spark, [], "doc_id long, toxic int"),
        "benchmark": table(
            spark, [(1, generate_prose(2, 30))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    ids_by_doc = defaultdict(list)
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect():
        ids_by_doc[piece.doc_id] += unpack_token_ids(piece.ids)
    assert ids_by_doc == {
        doc_id: [*get_reference_token_ids(WORD_BPE, text), 0]
        for doc_id, text in enumerate(odd_texts)
    }

"""Tests for benchmark contamination detection. All questions are synthetic."""

from __future__ import annotations

from scholarlake.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_matches,
)
from tests.comparison import sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    with_clashing_columns,
)

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the market, where {3} gives {4} {5} pears. How many {6} has {7} walked"
    " once {8} is back?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", 3, "km", "Bob", "her", 12, "km", "Alice", "she"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, generate_prose(2, 60)),
    (3, "name the largest desert moon"),
    (4, "yes or no"),
]


def filled(slot_values: str) -> str:
    return QUESTION_TEMPLATE.format(*slot_values.split(","))


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_clashing_columns(table(spark, items, "item_id long, text string"))


def find_benchmark_matches(
    spark, passages: dict[str, str], items=BENCHMARK_ITEMS
) -> dict[str, tuple]:
    texts = [
        f"{generate_prose(100, 40)} {passage} {generate_prose(200, 40)}"
        for passage in passages.values()
    ]
    result_df = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, items)
    )
    rows = sorted_rows(
        result_df.where("contaminated").select("doc_id", "item_id", "changed_slots")
    )
    return {list(passages)[doc_id]: tuple(match) for doc_id, *match in rows}


def test_flags_only_copies_and_consistent_variants(spark):
    words = BENCHMARK_ITEMS[1][1].split()
    passages = {
        "verbatim": ORIGINAL_QUESTION,
        "shouted": ORIGINAL_QUESTION.upper().replace(" ", "!!\n"),
        "lower case": ORIGINAL_QUESTION.lower(),
        "other values": filled("Li Wei,2.5,miles,Omar,him,forty two,miles,Li Wei,he"),
        "name not kept": filled("Carl,7,miles,Dora,him,9,miles,Emil,he"),
        "names merged": filled("Carl,7,miles,Carl,him,9,miles,Carl,he"),
        "unit not kept": filled("Carl,7,miles,Dora,him,9,hours,Carl,he"),
        "thirteen words": " ".join(words[20:33]),
        "twelve words": " ".join(words[20:32]),
        "interrupted": " ".join([*words[:9], "inserted", *words[9:18]]),
        "short item": "Name the largest desert moon.",
        "too short an item": "yes or no",
        "figures": "Alice 3 km Bob 12 km Carl 4 km Dora 5 km",
    }
    assert find_benchmark_matches(spark, passages) == {
        "verbatim": (1, 0),
        "shouted": (1, 0),
        "lower case": (1, 0),
        "other values": (1, 5),
        "thirteen words": (2, 0),
        "interrupted": (2, 0),
        "short item": (3, 0),
    }


def test_repeated_number_must_be_substituted_consistently(spark):
    question = "add {} to {} and then divide by {} before you round"
    passages = {"alike": question.format(8, 1, 8), "unlike": question.format(8, 1, 9)}
    assert find_benchmark_matches(spark, passages, [(1, question.format(4, 5, 4))]) == {
        "alike": (1, 2)
    }


def test_handles_edge_case_documents_and_benchmark_items(spark):
    contaminated_text = (
        f"{generate_prose(1, 20_000)} {BENCHMARK_ITEMS[1][1]} {ORIGINAL_QUESTION}"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, contaminated_text),
        (50, contaminated_text),
        (None, ORIGINAL_QUESTION),
    ]
    items_df = benchmark(
        spark,
        [
            *BENCHMARK_ITEMS,
            *BENCHMARK_ITEMS,
            (9, ORIGINAL_QUESTION),
            (10, None),
            (None, ""),
        ],
    )
    actual = sorted_rows(find_contamination(documents(spark, rows), items_df))
    assert len(actual) == len(rows)
    assert [row for row in actual if row[1]] == [(50, True, 2, 2, 60, 0)] * 2
    clean_df = drop_contaminated(documents(spark, rows), items_df)
    assert (
        clean_df.count() == len(rows) - 2
        and clean_df.columns == documents(spark, []).columns
    )


def test_phrase_shared_by_many_documents_and_items_is_aligned_once(spark):
    phrase = "which of the following options best completes the sentence below"
    items = [(n, f"{phrase} namely {generate_prose(n, 30)}") for n in range(200)]
    texts = [
        f"{generate_prose(1000 + n, n % 50)} {phrase} {generate_prose(2000 + n, 20)}"
        for n in range(300)
    ]
    input_df = documents(spark, enumerate([*texts, items[7][1]]))
    matches = find_matches(input_df, benchmark(spark, items))
    assert (matches.documents.count(), matches.items.count()) == (301, 2 * len(items))
    contaminated_df = find_contamination(input_df, benchmark(spark, items)).where(
        "contaminated"
    )
    assert sorted_rows(contaminated_df.select("doc_id", "item_id")) == [(300, 7)]


def test_rows_with_same_doc_id_share_longest_match(spark):
    input_df = documents(
        spark, [(1, ORIGINAL_QUESTION), (1, BENCHMARK_ITEMS[1][1]), (1, "clean")]
    )
    assert (
        sorted_rows(find_contamination(input_df, benchmark(spark)))
        == [(1, True, 1, 2, 60, 0)] * 3
    )


def test_empty_inputs_return_no_matches(spark):
    assert (
        find_benchmark_matches(spark, {"verbatim": ORIGINAL_QUESTION}, items=[]) == {}
    )
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []

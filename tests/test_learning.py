"""Tests that models beat a simple baseline on held-out data without label leakage."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, concat, lit, when

from scholarlake.learning import clusters, dormancy, papers, recommendations
from scholarlake.learning.classifiers import with_logistic_score
from scholarlake.learning.convergence import NotConvergedError
from scholarlake.operators.manifests import repo_libraries
from scholarlake.operators.papers import paper_tasks
from scholarlake.registry import queries_in
from scholarlake.sources.lake import Lake
from tests.comparison import sorted_rows, run_queries_concurrently
from tests.rows import day, event, create_dataframe, link, paper

CUTOFF_DATE = day("2023-07-01")


@pytest.fixture(scope="module")
def lake(spark, data_root) -> Lake:
    return Lake(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="module")
def result(spark, lake):
    futures = run_queries_concurrently(
        spark, queries_in(["scholarlake.learning.queries"]), lake.data_dir
    )
    return lambda name: futures[name].result().to_pandas()


@pytest.fixture(scope="module")
def libraries(lake) -> pd.DataFrame:
    return repo_libraries(lake.repo_files()).toPandas()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Return ROC AUC: the fraction of positive-negative pairs ranked correctly; ties count half."""
    assert scores.between(0, 1).all()
    num_pos, num_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def test_papers_with_code_score_higher(result):
    predictions = result("predict_paper_has_code")
    assert predictions.paper_url.is_unique
    assert compute_roc_auc(predictions.has_code, predictions.score) > 0.65


def test_dormant_repos_score_higher(result):
    predictions = result("predict_repo_dormancy")
    assert predictions.repo.is_unique
    assert compute_roc_auc(predictions.dormant, predictions.score) > 0.65


def test_venue_predictions_beat_majority_class_baseline(result):
    predictions = result("guess_conference_from_activity")
    baseline_accuracy = predictions.venue.value_counts(normalize=True).max()
    assert (
        predictions.venue == predictions.guessed_venue
    ).mean() > baseline_accuracy + 0.15


def test_task_suggestions_beat_majority_class_baseline(result, lake):
    suggestions = result("suggest_paper_task")
    labelled = suggestions.merge(paper_tasks(lake.papers()).toPandas())
    num_tagged = suggestions.tagged.sum()
    assert (
        suggestions.suggested_task.notna().all()
        and num_tagged == labelled.paper_url.nunique()
    )
    hits = (labelled.task == labelled.suggested_task).sum()
    baseline_hits = labelled.task.value_counts().max()
    assert hits / num_tagged > baseline_hits / num_tagged + 0.3


def test_recommendations_beat_popularity_baseline_on_held_out_libraries(
    result, libraries
):
    repo_libs = libraries.groupby("repo_url").library.agg(sorted).to_dict()
    held_out = {
        url: libs.pop(len(url) % len(libs))
        for url, libs in repo_libs.items()
        if len(libs) >= 5
    }
    popular = [
        name for name, _ in Counter(sum(repo_libs.values(), [])).most_common(300)
    ]
    baseline_hits = sum(
        name
        in [candidate for candidate in popular if candidate not in repo_libs[url]][:10]
        for url, name in held_out.items()
    )
    ranked = result("recommend_libraries")
    assert dict(zip(ranked.repo_url, ranked.hidden_library)) == held_out
    assert (ranked.groupby("repo_url").library.nunique() == 10).all()
    assert not any(
        name in repo_libs[url] for url, name in zip(ranked.repo_url, ranked.library)
    )
    assert (ranked.library == ranked.hidden_library).sum() > baseline_hits + 0.08 * len(
        held_out
    )


def compute_unexplained_variance(
    stacks: pd.DataFrame, libraries: pd.DataFrame
) -> float:
    stacks = stacks.set_index("repo_url").sort_index()
    repo_counts = libraries.groupby("library").repo_url.transform("size")
    common = libraries[repo_counts * 100 >= len(stacks)]
    vectors = pd.crosstab(common.repo_url, common.library).reindex(
        stacks.index, fill_value=0
    )
    assert (vectors.sum(axis=1) == stacks.common_count).all()
    assert stacks.cluster_id.between(0, 7).all()
    residuals = vectors - vectors.groupby(stacks.cluster_id).transform("mean")
    return (residuals**2).values.sum() / ((vectors - vectors.mean()) ** 2).values.sum()


def test_stack_clusters_reduce_unexplained_variance(result, libraries):
    assert compute_unexplained_variance(result("cluster_repo_stacks"), libraries) < 0.85


def test_stack_clusters_reduce_unexplained_variance_on_small_dataset(spark, data_root):
    files_df = Lake(spark, str(data_root / "sf0.01")).repo_files()
    stacks_df = clusters.cluster_stacks(files_df)
    libraries_df = repo_libraries(files_df)
    assert (
        compute_unexplained_variance(stacks_df.toPandas(), libraries_df.toPandas())
        < 0.85
    )


def test_topics_cover_all_papers(result, lake):
    trends = result("abstract_topic_trends")
    num_papers = lake.papers().select("paper_url").distinct().count()
    topic_sizes = trends.groupby("keywords").paper_count.sum()
    assert trends.paper_count.sum() == num_papers
    assert (
        len(topic_sizes) == 12
        and topic_sizes.between(num_papers / 200, num_papers / 3).all()
    )


def test_topics_separate_unrelated_vocabularies(make_lake):
    topics = ["cats dogs pets", "stars moons orbit", "verbs nouns syntax"]
    rows = [paper(f"p{n}", abstract=f"We study {topics[n % 3]}.") for n in range(30)]
    lake = make_lake(papers=[*rows, paper("blank")], links=[link("p0", "a/x")])
    trends_df = clusters.topic_trends(lake.papers(), lake.links(), topics=3)
    assert set(
        sorted_rows(
            trends_df.select("keywords", "paper_count", "paper_with_repo_count")
        )
    ) == {
        ("cats, dogs, pets", 10, 1),
        ("moons, orbit, stars", 10, 0),
        ("nouns, syntax, verbs", 10, 0),
        (None, 1, 0),
    }


def test_detects_topic_covering_a_quarter_of_papers(make_lake):
    topics = ["cats dogs pets"] * 110 + [
        f"a{n % 11} b{n % 11} c{n % 11}" for n in range(330)
    ]
    lake = make_lake(
        papers=[paper(f"p{n}", abstract=f"On {x}.") for n, x in enumerate(topics)]
    )
    trends_df = clusters.topic_trends(lake.papers(), lake.links())
    assert ("cats, dogs, pets", 110) in sorted_rows(
        trends_df.select("keywords", "paper_count")
    )


def test_suggest_task_uses_words_from_all_duplicate_paper_records(make_lake):
    train_rows = [
        paper(f"y{n}", abstract="we release code", tasks=["Open"]) for n in range(40)
    ]
    train_rows += [
        paper(f"n{n}", abstract="we prove bounds", tasks=["Theory"]) for n in range(41)
    ]
    duplicates = [
        paper("twice", "2023-08-01", abstract=text)
        for text in ("a longer text", "code")
    ]
    lake = make_lake(papers=[*train_rows, *duplicates])
    assert sorted_rows(papers.suggest_task(lake.papers(), CUTOFF_DATE)) == [
        ("twice", False, "open")
    ]


def test_fit_raises_when_not_converged_within_max_iterations(spark):
    features = array_to_vector(array(col("id") / 7, col("id") % 5 / 1)).alias(
        "features"
    )
    df = spark.range(200).select(
        features, (col("id") % 5 + col("id") > 90).alias("label")
    )
    with pytest.raises(NotConvergedError):
        with_logistic_score(df, df, penalty=1.0, max_iterations=2)


def test_held_out_links_and_tasks_do_not_leak_into_predictions(make_lake):
    train_rows = [
        paper(f"y{n}", abstract="we release code", tasks=["Open"]) for n in range(40)
    ]
    train_rows += [
        paper(f"n{n}", abstract="we prove bounds", tasks=["Theory"]) for n in range(41)
    ]
    test_rows = [
        paper("linked", "2023-08-01", abstract="bounds", tasks=["Open"]),
        paper("twin", "2023-08-01", abstract="bounds", tasks=["Open"]),
        paper("hopeful", "2023-08-01", abstract="release code"),
        paper("wordless", "2023-07-01"),
    ]
    links = [link(name, "a/x") for name in ["linked", *(f"y{n}" for n in range(40))]]
    lake = make_lake(
        papers=[*train_rows, *test_rows, paper("undated", None)], links=links
    )

    predictions_df = papers.predict_has_code(lake.papers(), lake.links(), CUTOFF_DATE)
    scores = dict(sorted_rows(predictions_df.drop("has_code")))
    assert len(scores) == 4 and scores["linked"] == scores["twin"] < scores["hopeful"]
    assert sorted_rows(papers.suggest_task(lake.papers(), CUTOFF_DATE)) == [
        ("hopeful", False, "open"),
        ("linked", True, "theory"),
        ("twin", True, "theory"),
        ("wordless", False, "theory"),
    ]


def test_predict_venue_uses_only_push_events(make_lake):
    deadlines = {"SPRING": "2023-03-15", "WINTER": "2023-01-11"}
    push_venue_by_paper = {
        f"{venue}{n}": venue for venue in deadlines for n in range(30)
    }
    rows = [
        paper(url, proceeding=f"{venue} 2023")
        for url, venue in push_venue_by_paper.items()
    ]
    rows += [
        paper(url, "2023-08-01", proceeding="SPRING") for url in ("new", "idle", "torn")
    ]
    rows += [paper("torn", "2023-08-01", proceeding="WINTER")]
    push_venue_by_paper |= {"new": "WINTER", "torn": "WINTER"}
    lake = make_lake(
        papers=rows,
        links=[link(row["paper_url"], f"r/{row['paper_url']}") for row in rows],
        events=[
            event(f"r/{url}", deadlines[venue])
            for url, venue in push_venue_by_paper.items()
        ],
    )
    predictions_df = papers.predict_venue(
        lake.papers(), lake.links(), lake.events(), CUTOFF_DATE
    )
    assert sorted_rows(predictions_df) == [("new", "SPRING", "WINTER")]


def test_dormancy_scores_ignore_events_after_cutoff(spark, data_root):
    lake = Lake(spark, str(data_root / "sf0.01"))
    cutoff_ts = lit(f"{CUTOFF_DATE}T00:00:00Z").cast("timestamp")
    pre_cutoff_df = lake.events().where(col("created_at") < cutoff_ts)
    all_event_scores, pre_cutoff_scores = (
        dict(
            sorted_rows(
                dormancy.predict_dormancy(lake.links(), events_df, CUTOFF_DATE).drop(
                    "dormant"
                )
            )
        )
        for events_df in (lake.events(), pre_cutoff_df)
    )
    assert all_event_scores and all_event_scores == pytest.approx(pre_cutoff_scores)


def test_recommends_rare_library_pair_among_many_unrelated_repos(spark):
    repo_id = col("id")
    common = array(concat(lit("common"), (repo_id % 20).cast("string")))
    libraries = when(repo_id == 0, lit(["a"])).when(repo_id <= 30, lit(["a", "b"]))
    repos_df = spark.range(40_000).select(
        repo_id.cast("string"), libraries.otherwise(common)
    )
    ranked_df = recommendations.recommend(
        repos_df.toDF("repo_url", "libraries"), count=1
    )
    assert sorted_rows(ranked_df.where("repo_url = '0'")) == [("0", 1, "b")]


def test_recommends_all_candidates_when_fewer_than_requested(spark):
    rows = [("r1", ["a"]), ("r2", ["a", "b"]), ("r3", ["a", "b", "c"])]
    schema = "repo_url string, libraries array<string>"
    ranked_df = recommendations.recommend(create_dataframe(spark, rows, schema))
    assert sorted_rows(ranked_df) == [("r1", 1, "b"), ("r1", 2, "c"), ("r2", 1, "c")]

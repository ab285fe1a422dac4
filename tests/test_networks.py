"""Tests for graph algorithms on topologies the sample data lacks: chains, hubs and big cliques."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from scholarlake.networks import communities
from scholarlake.networks.authorship import Authorship
from scholarlake.networks.communities import coauthor_communities, propagate_labels
from scholarlake.networks.components import paper_components, repo_families
from scholarlake.networks.distance import distance_from_research
from scholarlake.networks.pagerank import build_channels, coauthor_pagerank
from scholarlake.operators import similarity
from tests.comparison import row_multiset, sorted_rows
from tests.rows import HOST, event, link, paper, repo_file


def test_long_chain_and_hub_each_form_one_connected_component(make_lake):
    chain = [
        link(f"c{n:03}", f"r/{n + offset}") for n in range(200) for offset in (0, 1)
    ]
    hub = [link(f"h{n:02}", "r/hub") for n in range(50)]
    links_df = make_lake(
        links=[*chain, *hub, link("alone", "r/own"), link("no", "name")]
    ).links()
    assert row_multiset(paper_components(links_df).drop("paper_url")) == {
        ("c000", 200, 201): 200,
        ("h00", 50, 1): 50,
        ("alone", 1, 1): 1,
    }


def test_duplicates_and_chained_near_duplicates_form_one_family(make_lake):
    def build_manifest(start: int) -> str:
        return "\n".join(f"lib{i}" for i in range(start, start + 12))

    duplicates = [repo_file(f"copy/{i}", build_manifest(0)) for i in range(20_000)]
    chain = [
        repo_file(f"near/{offset}", build_manifest(offset)) for offset in range(1, 6)
    ]
    pair = [repo_file(f"twin/{i}", build_manifest(50)) for i in range(2)]
    files_df = make_lake(
        files=[*duplicates, *chain, *pair, repo_file("a/b", build_manifest(7))]
    ).repo_files()
    assert row_multiset(repo_families(files_df).drop("repo_url")) == {
        (f"{HOST}copy/0", 20_005): 20_005,
        (f"{HOST}twin/0", 2): 2,
    }


def test_near_duplicate_comparisons_scale_linearly(make_lake, monkeypatch):
    candidate_counts = []
    original_verified = similarity._verified

    def verified_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verified(candidates_df, *args)

    monkeypatch.setattr(similarity, "_verified", verified_spy)
    template = "".join(f"lib{i}\n" for i in range(30))
    files = [repo_file(f"near/{i}", f"{template}own{i}") for i in range(2000)]
    families_df = repo_families(make_lake(files=files).repo_files())
    assert row_multiset(families_df.drop("repo_url")) == {(f"{HOST}near/0", 2000): 2000}
    assert sum(candidate_counts) < 2 * len(files)


def test_pagerank_matches_pairwise_graph_reference(make_lake, monkeypatch):
    monkeypatch.setattr("scholarlake.networks.pagerank._BLOCK_ROWS", 7)
    rng = random.Random(2)
    names = [f"author {i}" for i in range(120)]
    teams = [rng.sample(names, rng.randint(1, 5)) for _ in range(60)]
    teams += [names[:50], names[:50], names[2:52], names[30:70]]
    neighbours = defaultdict(set)
    for team in teams:
        for name in team:
            neighbours[name] |= set(team) - {name}
    neighbours = {
        name: coauthors for name, coauthors in neighbours.items() if coauthors
    }
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(20):
        scores = {
            name: 0.15 / len(scores)
            + 0.85 * sum(scores[c] / len(neighbours[c]) for c in coauthors)
            for name, coauthors in neighbours.items()
        }

    lake = make_lake(
        papers=[paper(f"p{n}", authors=team) for n, team in enumerate(teams)]
    )
    assert sorted_rows(coauthor_pagerank(lake.papers())) == [
        (name, len(neighbours[name]), pytest.approx(scores[name], rel=1e-10))
        for name in sorted(scores)
    ]


def test_pagerank_handles_team_with_a_billion_coauthor_pairs(make_lake):
    team = [f"author {i}" for i in range(40_000)]
    lake = make_lake(
        papers=[paper("first", authors=team), paper("second", authors=team[1:])]
    )
    ranked = coauthor_pagerank(lake.papers(), iterations=2).toPandas()
    assert set(ranked.coauthor_count) == {len(team) - 1}
    assert ranked.score.sum() == pytest.approx(1)


def test_channel_row_count_is_linear_in_size_of_overlapping_teams(make_lake):
    names = [f"author {i}" for i in range(3000)]
    teams = [
        names[:2000],
        names[1000:],
        *([name, f"student of {name}"] for name in names),
    ]
    lake = make_lake(
        papers=[paper(f"p{n}", authors=team) for n, team in enumerate(teams)]
    )
    channel_inputs_df, _ = build_channels(Authorship.of(lake.papers()))
    assert channel_inputs_df.count() < 10 * len(names)


def test_distance_traverses_shared_contributors_excluding_bots(make_lake):
    pushes = {
        (1, "ann"): ["paper/b", "step/1"],
        (2, None): ["paper/a", "step/1"],
        (3, "cy"): ["step/1", "step/2"],
        (4, "di"): ["step/2", "step/3", "also/3"],
        (5, "ci[bot]"): ["paper/a", "step/3", "only/bot"],
    }
    lake = make_lake(
        links=[link("p", repo) for repo in ("paper/a", "paper/b", "paper/idle")],
        events=[
            event(repo, actor=actor)
            for actor, repos in pushes.items()
            for repo in repos
        ],
    )
    assert sorted_rows(distance_from_research(lake.links(), lake.events())) == [
        ("also/3", 3, "paper/a"),
        ("paper/a", 0, "paper/a"),
        ("paper/b", 0, "paper/b"),
        ("paper/idle", 0, "paper/idle"),
        ("step/1", 1, "paper/a"),
        ("step/2", 2, "paper/a"),
        ("step/3", 3, "paper/a"),
    ]


def test_single_joint_paper_does_not_merge_communities(make_lake):
    def build_lab_papers(lab: str) -> list[dict]:
        members = [f"{lab}{i}" for i in range(1, 5)]
        teams = [
            [f"{lab}0", *members[:skip], *members[skip + 1 :]] for skip in range(4)
        ]
        return [paper(f"{lab}-{i}", authors=team) for i, team in enumerate(teams)]

    lake = make_lake(
        papers=[
            *build_lab_papers("a"),
            *build_lab_papers("b"),
            paper("joint", authors=["a0", "a1", "b0"]),
        ],
        links=[link(f"a-{i}", "r/r") for i in range(3)],
    )
    assert sorted_rows(coauthor_communities(lake.papers(), lake.links())) == [
        ("a0", 5, 5, 3, 0.6, pytest.approx(1.8)),
        ("b0", 5, 4, 0, 0.0, 0.0),
    ]


def test_label_propagation_recovers_planted_communities_from_small_teams(make_lake):
    rng = random.Random(4)
    labs = [[f"{lab} {n}" for n in range(8)] for lab in range(40)]
    teams = [rng.sample(lab, rng.randint(2, 5)) for lab in labs for _ in range(12)]
    for team in teams[::10]:
        team.append(rng.choice(rng.choice(labs)))
    lake = make_lake(
        papers=[paper(f"p{n}", authors=team) for n, team in enumerate(teams)]
    )
    network = Authorship.of(lake.papers())
    labelled_df = network.authors.join(propagate_labels(network), "person")
    authors_by_label = defaultdict(list)
    for author, label in sorted_rows(labelled_df.select("author", "label.draw")):
        authors_by_label[label].append(author)
    assert sum(members in labs for members in authors_by_label.values()) >= 0.9 * len(
        labs
    )


def propagate_labels_reference(teams: list[set[str]], labels: dict) -> tuple[dict, int]:
    """Propagate labels in pure Python; return each author's final label and the iteration count."""

    def get_top_label(votes: Counter) -> tuple:
        return min(votes.items(), key=lambda item: (-item[1], item[0]))

    seen_states = []
    while True:
        label_scores = defaultdict(Counter)
        for team in teams:
            label, votes = get_top_label(Counter(labels[name] for name in team))
            for name in team:
                label_scores[name][label] += (
                    (votes - (labels[name] == label)) * 2**20 // len(team)
                )
        new_labels = {
            name: get_top_label(scores)[0] for name, scores in label_scores.items()
        }
        if new_labels == labels or new_labels in seen_states:
            return new_labels, len(seen_states) + 1
        labels = new_labels
        seen_states.append(labels)


def test_label_propagation_skips_converged_groups_and_matches_reference(
    make_lake, monkeypatch
):
    vote_counts = []
    original_majority = communities._majority

    def majority_spy(votes_df, *args):
        vote_counts.append(votes_df.count())
        return original_majority(votes_df, *args)

    monkeypatch.setattr(communities, "_majority", majority_spy)
    monkeypatch.setattr(communities, "_MANY_AUTHORS", 1000, raising=False)
    rng = random.Random(5)
    names = [f"author {i}" for i in range(30)]
    teams = [set(rng.sample(names, rng.randint(2, 4))) for _ in range(20)]
    teams += [{f"lab {lab} member {i}" for i in range(4)} for lab in range(300)]
    lake = make_lake(
        papers=[paper(f"p{n}", authors=sorted(team)) for n, team in enumerate(teams)]
    )
    network = Authorship.of(lake.papers())
    initial_labels = network.authors.selectExpr(
        "author", "-paper_count", "xxhash64(author)"
    ).collect()
    expected, iterations = propagate_labels_reference(
        teams, {row[0]: row[1:] for row in initial_labels}
    )
    labelled_rows = network.authors.join(propagate_labels(network), "person").collect()
    assert {row.author: tuple(row.label) for row in labelled_rows} == expected
    votes_per_iteration = 2 * sum(map(len, teams))
    assert iterations > 3 and sum(vote_counts) < 3 * votes_per_iteration

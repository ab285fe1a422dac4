"""Random test data sampled from small pools of edge cases to force key collisions and ties.

All data is synthetic.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from tests.rows import HOST, event, fetch, link, paper, repo_file

_PAPER_URLS = [None, "", " p0", "P0", "é", *(f"p{i}" for i in range(50))]
_REPO_NAMES = [
    f"{owner}/{repo}" for owner in ("a", "A", "é", "b", "c", "") for repo in "uvwxyzX"
]
_URL_SUFFIXES = [
    "",
    "",
    "",
    "/",
    "/tree/main",
    ".git",
    "#top",
    "?tab=1",
    " ",
    f"/{HOST}",
]
_DATES = [
    None,
    "",
    "2023",
    "2023-9",
    "2023-13",
    "1500-1-1",
    "9999-12-31",
    "2022-12-31T23:59",
]
_DATES += [
    "2023-01-01",
    " 2023-6-30 ",
    "2023-07-01",
    "2023-09-29",
    "2023-09-30",
    "2023-10-01",
]
_TEXTS = [None, "", " ", "null", 'a "b" \\ c', "x\n  {y}],", "cats and dogs"]
_TEXTS += ["\x00\x1f\N{LINE SEPARATOR}😀"]
_LABELS = [None, "", " ", "Ab", "ab", " Ab ", "Ab 2023", "\tAb", "É 1", "z", "😀", "ｚ"]
_LIBRARIES = ["torch", "Torch", "keras", "a_b", "A.b", "python", *"cdefghijkl"]
_CONSTRAINTS = [
    "",
    "",
    "==1.2.3",
    " == 01.2",
    ">=1",
    "~=2",
    "[x]==3.4",
    " # no",
    ";x",
    "\r",
    "/x",
]
_EVENT_TYPES = [
    None,
    "pushevent",
    "ForkEvent",
    "WatchEvent",
    "WatchEvent",
    *["PushEvent"] * 6,
]
_EVENT_BASE_DATES = [
    "2022-11-15",
    "2022-12-31",
    "2023-02-28",
    "2023-06-30",
    "2023-09-28",
    "2023-09-30",
]


def tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    papers = [_generate_paper(rng) for _ in range(110)]
    links = [_generate_link(rng) for _ in range(90)]
    files = [row for repo in _REPO_NAMES for row in _generate_files(rng, repo)]
    raw_events = [_generate_event(rng) for _ in range(2500)]
    events = list(
        {(row["event_id"], row["archive_day"]): row for row in raw_events}.values()
    )
    fetches = [row for repo in _REPO_NAMES[5:] for row in _generate_fetches(rng, repo)]
    return {
        "papers": papers[:90] + papers[:9],
        "earlier_papers": papers[20:],
        "links": links[:70] + links[:7],
        "earlier_links": links[20:],
        "files": files + files[::3],
        "events": events + events[::9],
        "fetches": fetches + fetches[::4],
    }


def _generate_paper(rng: Random) -> dict:
    def generate_labels() -> list[str | None] | None:
        return rng.choice([None, *(rng.choices(_LABELS, k=size) for size in range(5))])

    text_fields = {
        name: rng.choice(_TEXTS)
        for name in ("arxiv_id", "title", "abstract", "url_pdf")
    }
    metadata = {
        "proceeding": rng.choice(_LABELS),
        "authors": generate_labels(),
        "tasks": generate_labels(),
    }
    return paper(rng.choice(_PAPER_URLS), rng.choice(_DATES), **text_fields, **metadata)


def _generate_link(rng: Random) -> dict:
    repo_paths = [rng.choice(_REPO_NAMES[:30]) + rng.choice(_URL_SUFFIXES)] * 12
    repo = rng.choice(
        [None, "", "owner", "https://", "http://Other.example/a/x", *repo_paths]
    )
    flags = {
        f"mentioned_in_{source}": rng.choice([None, True, False])
        for source in ("paper", "github")
    }
    return link(rng.choice(_PAPER_URLS), repo, **flags)


def _generate_files(rng: Random, repo: str) -> list[dict]:
    def generate_lines(template: str) -> str:
        libraries = rng.sample(_LIBRARIES, rng.choice([0, 3, 14, 16]))
        return "\n".join(
            template.format(name + rng.choice(_CONSTRAINTS)) for name in libraries
        )

    project_deps = generate_lines(" '{}',")
    poetry_deps = generate_lines("{} = 1")
    sections = [
        f"dependencies = [\n{project_deps}\n]\n",
        f"[tool.poetry.dependencies]\n{poetry_deps}\n",
        "[x]\n",
    ]
    files = [
        repo_file(
            repo,
            rng.choice(
                [
                    generate_lines("{}"),
                    generate_lines(" {}"),
                    generate_lines("{}"),
                    b"\xff",
                ]
            ),
        ),
        repo_file(repo, "".join(rng.sample(sections, 2)), "pyproject.toml"),
    ]
    return rng.sample(files, rng.choice([0, 1, 2, 2]))


def _generate_fetches(rng: Random, repo: str) -> list[dict]:
    times = ["02 10:00", "02 10:20", "02 10:40", "02 11:00", "09 00:00"]
    times = rng.sample(times, rng.randrange(6))
    return [
        fetch(file, f"2023-10-{time}", rng.choice([None, 500, 404, 404, 200, 200, 200]))
        for time in times
        for file in _generate_files(rng, repo)
    ]


def _generate_event(rng: Random) -> dict:
    base_time = datetime.fromisoformat(f"{rng.choice(_EVENT_BASE_DATES)} 22:30")
    created_at = base_time + timedelta(
        minutes=30 * rng.randrange(6), microseconds=rng.choice([-1, 0, 0])
    )
    actor = (rng.choice([None, *range(400)]), rng.choice([None, "", "ann", "x[bot]"]))
    return event(
        rng.choice([None, "", *_REPO_NAMES]),
        str(created_at),
        rng.choice(_EVENT_TYPES),
        filed=str(created_at.date() + timedelta(days=rng.choice([0, 0, 0, 1, 2, -1]))),
        event_id=rng.randrange(-5, 300),
        repo_id=rng.choice([None, *range(600)]),
        actor=rng.choice([None, *[actor] * 9]),
    )

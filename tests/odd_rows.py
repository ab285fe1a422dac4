"""A small synthetic dataset in which nearly every row is an edge case."""

from __future__ import annotations

from tests.rows import HOST, event, fetch, link, paper, pyproject, repo_file

_LIBRARY_NAMES = [f"lib{i}" for i in range(11)]

_MESSY_REQUIREMENTS = (
    "\ufefftorch==1.12.0+x\r\nNum_Py >= 1\n# c\n\n \n-r b.txt\ntorch\nk~=2"
)

_MIXED_STYLE_PYPROJECT = """\
[project]
dependencies = [  # pinned ["loosely"]
    "Torch[cuda]>=2; python_version<'3.12'",
    # "theano",
    'wheel @ https://wheels.example/w.zip#sha=00',
]
 [tool.poetry.dependencies]  # main\r
python = "^3.9"\r
  "keras" = {version = "1", extras = ["all"]}\r
\r
\t[build-system]
requires = ["nothing"]"""

PAPERS = [
    paper(
        "p1",
        "2023-01-05",
        proceeding="VENA 2023",
        authors=["Ann", " Bo ", "Bo", None, ""],
    ),
    paper(
        "p1",
        "2023-01-05",
        proceeding="VENA 2023",
        authors=["Cy"],
        tasks=["Parsing ", "parsing"],
    ),
    paper(
        "p1",
        "2022-12",
        proceeding=" vena 2022 11",
        title="Again",
        abstract="Words, words.",
    ),
    paper(
        "p2",
        "2023-9-30T10:00",
        proceeding="",
        authors=["Ann", "Bo", "Đi"],
        tasks=["Parsing"],
    ),
    paper(
        "p3",
        " 2023-09-30 ",
        arxiv_id="1",
        authors=["ann", "Đi"],
        tasks=[None, "", "Vision"],
    ),
    paper(
        "p4",
        "2023-02-30",
        arxiv_id="1",
        authors=["Solo"],
        methods=[None, {"name": None}],
    ),
    paper("p5", None, proceeding="  ", title='quote " and \\ and\nbreak'),
    paper("p6", "2223-01-01", proceeding="VENB 2223", authors=[], tasks=["Vision"]),
    paper("p7", "2023", proceeding="VENB 2023", authors=["Eve", "Fay"], abstract=""),
    paper("p8", "2023-10-01", proceeding="VENA 2023"),
    paper("", "unknown"),
    paper(None, "2023-05-05", proceeding="VENA 2023", authors=["Ann", "Ghost"]),
]

EARLIER_PAPERS = [
    paper("p1", "2023-1-5", proceeding="VENA 2023"),
    paper("p4", "nonsense", arxiv_id="1"),
    paper("p5", None, proceeding="  ", title=None),
    paper("p7", "2023-01-01", proceeding="VENB 2023", abstract=""),
    paper("gone", "2023-04-01", title="Withdrawn"),
    paper(None),
]

LINKS = [
    link("p1", "a/x", mentioned_in_paper=True, mentioned_in_github=True),
    link("p1", "a/x", mentioned_in_paper=False),
    link("p1", "a/y/tree/main"),
    link("p2", "a/x"),
    link("p2", "A/new", mentioned_in_github=False),
    link("p3", "A/new"),
    link("p3", "owner-only"),
    link("p3", "b/"),
    link("p3", "b/Case.git#readme"),
    link("p4", "http://Code.Hub.Example/a/x"),
    link("p5", "c/empty"),
    link("p6", "c/future"),
    link("p7", "c/empty"),
    link("p7", "c/broken"),
    link("p7", f"{HOST}d/{HOST}e/f"),
    link("p8", "s/0"),
    link("unknown", "a/y"),
    {"paper_url": "", "repo_url": ""},
    link(None, "z/z"),
    link("p8", None),
]

EARLIER_LINKS = [
    link("p1", "a/x", mentioned_in_github=False),
    link("gone", "s/1", mentioned_in_paper=True),
    link("gone", None),
]

FILES = [
    *[repo_file("a/x", _MESSY_REQUIREMENTS)] * 2,
    pyproject("a/x", "ignored"),
    repo_file("a/y", "tensorflow".encode("utf-16")),
    repo_file("a/y", _MIXED_STYLE_PYPROJECT, "pyproject.toml"),
    {
        "repo_url": HOST + "A/new",
        "path": "requirements.txt",
        "content": "keras\ntorch[a] ==2.0;x",
    },
    repo_file("c/empty", ""),
    pyproject("c/empty", "ignored"),
    {**repo_file("c/broken", ""), "content": "a"},
    {"repo_url": HOST + "c/broken", "path": "pyproject.toml", "encoding": "utf-8"},
    repo_file("c/future", 'dependencies = [\n "never", "closed"', "pyproject.toml"),
    repo_file("c/future", "torch", "docs/requirements.txt"),
    *[repo_file(f"s/{i}", "\n".join(_LIBRARY_NAMES[i % 2 :])) for i in range(5)],
    repo_file("s/other", "\n".join([*_LIBRARY_NAMES[:10], "extra"])),
]

FETCHES = [
    *[fetch(repo_file("a/x", ""), "2023-10-02 10:00", 404)] * 2,
    fetch(repo_file("a/x", "Torch>=2\nnew"), "2023-10-02 10:00:00.000001"),
    fetch(repo_file("a/x", "server error"), "2023-11-01", 500),
    fetch(repo_file("a/y", "tensorflow"), "2023-10-03"),
    fetch(repo_file("a/y", b"\xff"), "2023-10-04"),
    fetch(repo_file("A/new", "keras\ntorch[a] ==2.0;x"), "2023-10-05"),
    fetch(repo_file("c/empty", "not found"), "2023-10-06", 404),
    fetch(pyproject("c/empty", "shown"), "2023-10-06"),
    fetch(pyproject("c/broken", "unknown"), "2023-10-07", None),
    fetch(repo_file("s/0", ""), "2023-10-08", 404),
    fetch(pyproject("only/later", "torch"), "2023-10-09"),
]

EVENTS = [
    event("other/first", "2022-11-01 00:00", "CreateEvent"),
    event("a/x", "2022-12-31 23:59:59.999999", filed="2023-01-02", repo_id=1),
    *[event("a/x", "2023-01-31 23:59:59", event_id=1, repo_id=1)] * 2,
    event("a/x", "2023-01-31 23:59:59", filed="2023-02-03", event_id=1, repo_id=1),
    event("a/y", "2023-02-01 00:00", event_id=1, actor=(2, None)),
    event("a/moved", "2023-06-01 08:00", repo_id=1, actor=(2, None)),
    event("a/tied", "2023-06-01 08:00", repo_id=1, actor=(3, "helper[bot]")),
    event("a/moved", "2023-05-01 08:00", actor=(4, "far")),
    event("far/away", "2023-05-01 09:00", actor=(4, "far")),
    *[event("a/y", f"2023-04-10 10:0{n}", actor=(3, "helper[bot]")) for n in range(6)],
    *[
        event("A/new", f"2023-09-2{n} 23:00", "WatchEvent", actor=(n // 2, "fan"))
        for n in range(4)
    ],
    event("A/new", "2023-09-29 23:45", filed="2023-09-30", actor=None),
    event("A/new", "2023-09-30 00:15"),
    event("A/new", "2023-09-30 01:00", "ForkEvent"),
    event("a/new", "2023-09-30 02:00"),
    event("B/case", "2023-09-29 02:00"),
    event("c/future", "2023-09-30 23:00", filed="2023-10-01"),
    event("a/x", "2023-09-30 03:00", None),
    event("a/x", "2023-09-30 03:00", "pushevent"),
    event(None, "2023-09-30 04:00"),
    {**event(None, "2023-09-30 05:00"), "repo": None},
]

TABLES = {
    "papers": PAPERS,
    "earlier_papers": EARLIER_PAPERS,
    "links": LINKS,
    "earlier_links": EARLIER_LINKS,
    "files": FILES,
    "events": EVENTS,
    "fetches": FETCHES,
}

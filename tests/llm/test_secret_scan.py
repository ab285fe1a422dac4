"""Tests for secret detection and masking. All passwords, keys and tokens are fake."""

from __future__ import annotations

import time

import pytest

from scholarlake.llm.secret_scan import PATTERNS, find_secrets, mask_secrets, spans_in
from tests.comparison import sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_prose

SECRET_ASSIGNMENTS = {
    'db_password = "hunter2!"': ["hunter2!"],
    '{"clientSecret": "made-up-1", "user": "someone-1"}': ["made-up-1"],
    "auth:\n  passphrase: madeUp42\n  retries: 1000000": ["madeUp42"],
    "export DB_PWD=swordfish": ["swordfish"],
    "$config['pass'] => 'Made#up9x';": ["Made#up9x"],
    "const apiKey: string = `Made0Up0Key0For0Tests`": ["Made0Up0Key0For0Tests"],
    '#define SECRET "made-up"': ["made-up"],
    "<password>madeUp42</password>": ["madeUp42"],
    'client.setPassword("made\\"up")': ['made\\"up'],
    'link = "Server=db;Pwd=madeUp42;Port=1"': ["madeUp42"],
    "curl https://api.example/v1?access_token=madeUp4242&page=2": ["madeUp4242"],
    'secret = """two\nlines 2"""': ["two\nlines 2"],
    'a = "mad"\nb := a + "eUp"\nc = b\npassword = c + "42"': ["mad", "eUp", "42"],
    "BASE=madeUp42\nDB_PASSWORD=${BASE}": ["madeUp42"],
    'x = "first-1"\nx = "second-2"\nself.secret = f"{x}"': ["second-2"],
    '- name: DB_PASSWORD\n  value: "madeUp42"\n- name: USER\n  value: "someone-1"': [
        "madeUp42"
    ],
    '{"Name":"clientSecret","Value":"madeUp42"}': ["madeUp42"],
    '<add key="DbPassword" value="madeUp42"/>': ["madeUp42"],
    "<name>db.password</name>\n<value>madeUp42</value>": ["madeUp42"],
    'os.getenv("DB_PASSWORD", "madeUp42")': ["madeUp42"],
    "define( 'DB_PASSWORD', 'madeUp42' );": ["madeUp42"],
    'word = "madeUp42"\nsettings.setProperty("db.password", word)': ["madeUp42"],
    'url = "postgres://someone:madeUp42@db.example:5432/shop"': ["madeUp42"],
    "WORD=madeUp42\nURL=redis://:${WORD}@cache.example": ["madeUp42"],
    'password = (\n    "made-up"\n    "-42"\n)': ["made-up", "-42"],
    "client --user someone1 --password madeUp42 --verbose": ["madeUp42"],
    "run --env DB_PASSWORD=madeUp42": ["madeUp42"],
    'var password string = "madeUp42"': ["madeUp42"],
    'char password[] = "madeUp42";': ["madeUp42"],
}
NON_SECRET_TEXTS = [
    "The secret: never tell anyone, don't write it down.",
    'password_prompt = "Type-it-here-1"',
    'password = "Enter your password"',
    "password = getpass()\ntoken = os.environ['TOKEN_1']",
    'password = "${PASSWORD}"\nsecret = "changeme"\napi_key = "<your key 1>"',
    'if password == "compared-1": pass',
    'primary_key = "Customer_Id_2023"',
    'password = later\nlater = "assigned-2-late"',
    "- name: DB_PASSWORD\n  valueFrom: vault-entry-1",
    'require("password", "username")',
    "https://user:password@db.example and https://db.example:8443/someone@home",
    "Leave out the --password option, or use --password --from-file1",
]


def find_secrets_in_text(text: str, *kinds: str) -> list[str]:
    return [
        text[span.start : span.end]
        for span in spans_in(0.5, text)
        if span.kind in kinds
    ]


@pytest.mark.parametrize("text", [*SECRET_ASSIGNMENTS, *NON_SECRET_TEXTS])
def test_classifies_literals_by_assignment_target(text):
    assert find_secrets_in_text(
        text, "literal", "propagated"
    ) == SECRET_ASSIGNMENTS.get(text, [])


def test_propagated_literal_reports_target_variable():
    (span,) = spans_in(0.5, 'greeting = "madeUp42"\nadmin_password = greeting')
    assert (span.kind, span.target) == ("propagated", "admin_password")


def test_patterns_enforce_minimum_lengths():
    matching = ["API_key' : 'abcdefghijkl", "AKIA" + "X" * 14, "0123456789abcdef"]
    non_matching = [text[:-1] for text in matching] + [
        "to\N{KELVIN SIGN}en=abcdefghijkl"
    ]
    assert (
        find_secrets_in_text(" 😀 ".join(non_matching + matching), *PATTERNS)
        == matching
    )


@pytest.mark.parametrize(
    "unit",
    [
        "a=",
        'a="',
        "s = s + s\n",
        '"a=b"+',
        "<a>",
        "token ",
        "a.",
        "setX",
        "://a:",
        "a=x://u:p1@h/",
    ]
    + [
        "name: a ",
        "key=",
        "--a ",
        "--a",
        'get("a", ',
        'a=("x"\n',
        "a[",
        "var a ",
        "<name>a",
    ],
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    spans_in(0.5, "x=" + unit * 30_000)
    assert time.process_time() - start_time < 3


def test_prefilter_has_no_false_negatives(spark):
    texts = [
        *SECRET_ASSIGNMENTS,
        *NON_SECRET_TEXTS,
        *EDGE_CASE_TEXTS,
        f"😀 {generate_prose(1, 20_000)} {'a1' * 8}",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    actual = find_secrets(documents(spark, rows)).collect()
    assert [(row.doc_id, list(map(tuple, row.spans))) for row in actual] == [
        (doc_id, spans_in(0.5, text or "")) for doc_id, text in rows
    ]


def test_masking_redacts_all_secrets_and_preserves_other_text(spark):
    texts = [
        f'é token = "{"a1" * 10}" and AKIA{"7" * 16}.',
        "a1" * 8,
        None,
        "",
        NON_SECRET_TEXTS[0],
    ]
    masked_df = mask_secrets(documents(spark, enumerate(texts)))
    assert [text for _, text in sorted_rows(masked_df.select("doc_id", "text"))] == [
        'é token = "[REDACTED]" and [REDACTED].',
        "[REDACTED]",
        *texts[2:],
    ]
    assert find_secrets(masked_df).where("size(spans) > 0").isEmpty()


def test_empty_input_returns_no_spans(spark):
    assert find_secrets(mask_secrets(documents(spark, []))).collect() == []

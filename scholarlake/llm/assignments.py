"""Detect literals assigned to sensitive names in source code and configuration.

A single lenient lexer handles many syntaxes, even when embedded in prose: ``a = "x"``,
``a: x``, ``"a": "x"``, ``A=x``, ``a := b + "x"``, ``$a => 'x'``, ``#define A "x"``, ``<a>x</a>``,
``setA("x")``, ``--a x``, ``getenv("A", "x")``, ``name: A, value: x``, and the password in a URL.
A variable referenced in a value resolves to its most recent assignment.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

# RE2 prefilter that matches every text containing an assignment.
ASSIGNMENT_HINT = r"""[:=]|#define|</|<value>|set\w+\(|\([\s\v]*["']|--[A-Za-z]"""

# Matches up to the start of the value. Every branch except the first captures the name.
_TARGET = re.compile(
    r"""
    # scheme://user:x@host
      ://[^\s:/@"']*:(?!password@)(?=(?P<url_password>[^\s/@"']+)@)
    # Records, whose name is itself a value
    | \b(?i:name|key)["']?[ \t]*[:=][ \t]*["']?([A-Za-z_][\w.-]*)
      ["',\s]+(?i:value)["']?[ \t]*[:=][ \t]*
    | <name>([A-Za-z_][\w.-]*)</name>\s*<value>
    | \b(?i:define|config|option|(?:get|set|put)(?:env|default|property)?)
      \(\s*["']([A-Za-z_][\w.-]*)["']\s*,\s*(?:default=)?
    # Macros, elements, setters, and options whose value is no assignment itself
    | \#define[ \t]+(\w+)[ \t]+
    | <([A-Za-z_][\w.-]*)>(?=[^<>\n]+</)
    | \bset_?(\w+)\([ \t]*
    | (?<![\w.$-])(--[A-Za-z][\w-]*)[ \t]+(?![-=:\s]|["']?[\w.$-]+[ \t]*[=:](?!=))
    # Variables and keys, with or without a type
    | \b(?:var|const)[ \t]+(\w+)[ \t]+string[ \t]*=[ \t]*
    | (?<![\w.$-])([A-Za-z_$-][\w.$-]*)(?:\[\d*\]|["']?\]?)
      (?::[ \t]*&?(?:str|[Ss]tring|bytes|Final)\b)?
      [ \t]*(?::=|=>|=(?!=)|:(?![:/]))[ \t]*(?:\(\s*(?=["']))?
    """,
    re.VERBOSE | re.ASCII,
)
# An unquoted value stops before URL credentials, which are parsed as a separate assignment.
_TERM = re.compile(
    r"""
      [bfru]{0,2}(?P<fence>\"\"\"|''')(?P<block>.*?)(?P=fence)
    | [bfru]{0,2}(?P<quote>["'`])(?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*)(?P=quote)
    | (?P<bare>(?:\$\{\w+\}|(?!://[^\s:/@"']*:[^\s/@"']+@)[^\s"'`,;&?<>()\[\]{}])+)
      (?P<call>[(\[])?
    """,
    re.VERBOSE | re.DOTALL,
)
_CONCATENATION = re.compile(r"""[ \t]*\+\s*|[ \t]+\.[ \t]+|(?<=["'])[ \t]*(?=["'])""")
_CONCATENATION_IN_BRACKETS = re.compile(r"""\s*\+\s*|(?<=["'])\s*(?=["'])""")
_INTERPOLATED = re.compile(r"\$?\{(\w+)\}|\$(\w+)")
_PLACEHOLDER = re.compile(
    r"\W*|x+|none|null|true|false|undefined|todo|change_?me|(?:your|example|dummy)[\w -]*"
    r"|<.*>|\[.*\]|\$?\{.*\}|\$[a-z_]+|%\(?\w+\)?s?%?|[a-z_]+(?:\.[a-z_]+)+",
    re.IGNORECASE,
)
_NAME_WORD = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_CHARACTER_CLASSES = {
    "lower": re.compile("[a-z]"),
    "upper": re.compile("[A-Z]"),
    "digit": re.compile("[0-9]"),
    "sign": re.compile(r"[^\w\s.-]"),
    "space": re.compile(" "),
}

# Confidence that a name containing the keyword holds a secret.
_SENSITIVITY = {
    **dict.fromkeys(
        ("password", "passwd", "passphrase", "pwd", "secret", "apikey"), 1.0
    ),
    **dict.fromkeys(
        ("pass", "token", "credential", "credentials", "authorization"), 0.8
    ),
    **dict.fromkeys(("key", "auth", "bearer", "salt", "dsn"), 0.65),
}
# Keywords that indicate metadata about a secret, or a non-secret key such as a primary key.
_NON_SENSITIVE_WORDS = frozenset(
    "cache count dir endpoint field file foreign header hint id label length max min name path"
    " pattern policy primary prompt public regex sort type uri url".split()
)
_MIN_LENGTH = 6


class Literal(NamedTuple):
    start: int
    end: int
    target: str
    score: float
    is_direct: bool


@dataclass
class _Assignment:
    """A parsed assignment with its literal spans, referenced assignments and value features."""

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[_Assignment] = field(default_factory=list)
    length: int = 0
    traits: set[str] = field(default_factory=set)
    score: float = 0.0
    target: _Assignment | None = None


def find_sensitive_literals(text: str, threshold: float) -> Iterator[Literal]:
    """Yield the literals that form all or part of a value scoring at least ``threshold``."""
    # Sources precede their references, so one reverse pass propagates scores along every chain.
    for assignment in reversed(_parse_assignments(text)):
        direct_score = _name_weight(assignment.name) * _value_weight(assignment)
        if direct_score >= assignment.score:
            assignment.score, assignment.target = direct_score, assignment
        score = assignment.score
        target = assignment.target
        for source in assignment.sources:
            if score > source.score:
                source.score, source.target = score, target
        if score >= threshold:
            for start, end in assignment.literals:
                yield Literal(
                    start, end, target.name, round(score, 3), target is assignment
                )


def _parse_assignments(text: str) -> list[_Assignment]:
    assignments: list[_Assignment] = []
    bindings: dict[str, _Assignment] = {}
    position = concat_end = 0
    while target := _TARGET.search(text, position):
        if target["url_password"]:
            assignment = _Assignment("PASSWORD")
            limit = target.end("url_password")
        else:
            assignment = _Assignment(_normalise_name(target[target.lastindex]))
            limit = len(text)
        concat_pattern = (
            _CONCATENATION_IN_BRACKETS
            if target[0].rstrip().endswith("(")
            else _CONCATENATION
        )
        # Resume scanning inside string literals, which may contain nested assignments.
        position = end = target.end()
        while (term := _TERM.match(text, end, limit)) and not term["call"]:
            _add_term(assignment, term, bindings)
            position = term.end() if term["bare"] else position
            concat_match = target.end() >= concat_end and concat_pattern.match(
                text, term.end()
            )
            if not concat_match:
                break
            end = concat_match.end()
        concat_end = max(concat_end, end)
        bindings[assignment.name] = assignment
        assignments.append(assignment)
    return assignments


def _add_term(
    assignment: _Assignment, term: re.Match, bindings: dict[str, _Assignment]
) -> None:
    group = next(name for name in ("block", "quoted", "bare") if term[name] is not None)
    value = term[group]
    is_reference = group == "bare" and _normalise_name(value) in bindings
    names = (
        [_normalise_name(value)]
        if is_reference
        else map("".join, _INTERPOLATED.findall(value))
    )
    for source in filter(None, map(bindings.get, names)):
        assignment.sources.append(source)
        assignment.length += min(source.length, 1000)
        assignment.traits |= source.traits
    if not is_reference and not _PLACEHOLDER.fullmatch(value):
        assignment.literals.append(term.span(group))
        assignment.length += len(value)
        assignment.traits |= {
            name
            for name, pattern in _CHARACTER_CLASSES.items()
            if pattern.search(value)
        }
        assignment.traits |= {"quoted"} if group != "bare" else set()


def _normalise_name(name: str) -> str:
    return name.lstrip("$-").removeprefix("self.").removeprefix("this.")


def _name_weight(name: str) -> float:
    words = {word.lower() for word in _NAME_WORD.findall(name.rpartition(".")[2])}
    return (
        0.0
        if words & _NON_SENSITIVE_WORDS
        else max((_SENSITIVITY.get(w, 0.0) for w in words), default=0.0)
    )


def _value_weight(assignment: _Assignment) -> float:
    """Score a value from 0 to 1: long, varied values are likelier secrets, sentences less so."""
    # An unquoted value with no digits is prose or an unresolved name, except in NAME=value.
    is_literal = assignment.traits & {"quoted", "digit"} or assignment.name.isupper()
    if assignment.length < _MIN_LENGTH or not is_literal:
        return 0.0
    class_count = len(assignment.traits & {"lower", "upper", "digit", "sign"})
    weight = (
        0.4
        + 0.12 * class_count
        + 0.2 * min(1.0, (assignment.length - _MIN_LENGTH) / 18)
    )
    is_sentence = "space" in assignment.traits and "digit" not in assignment.traits
    return min(1.0, weight) * (0.5 if is_sentence else 1.0)

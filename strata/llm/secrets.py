"""Find credentials in text with regular expressions behind a trigram index.

From each rule's expression follow trigrams that every match contains, as a
Boolean query: all of the runs of fixed text, any of a run's alternatives, all
trigrams of an alternative. An inverted index over a batch of documents holds
the postings of just these trigrams; a rule's expression is run only on the
documents that its query leaves. A rule without such trigrams, like a run of
hexadecimal digits, is run on every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product
from re import _constants as code
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.rows import per_batch, per_process
from strata.sources.tables import read_input

ALTERNATIVES = 64


@dataclass(frozen=True)
class Rule:
    """An expression over ASCII text; a match counts if its ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    shortest: int = 0
    group: int = 0
    any_case: bool = False


# A private key: its opening line, header lines, and Base64 text up to the closing line. Without a closing line it ends
# with the last line of Base64. Line breaks may be escaped, and lines quoted or indented, as in source code and JSON.
_GAP = r"""(?:[\s#*;|"'>,]|\\+[nrt"])"""
_BASE64 = r"(?:[A-Za-z0-9+/=]|\\+/)"
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"
    rf"(?:{_GAP}++(?:Proc-Type|DEK-Info):\x20*[A-Za-z0-9,-]+)*+"
    rf"(?:(?:{_GAP}|{_BASE64})*+-----END [A-Z ]{{0,30}}PRIVATE KEY-----"
    rf"|(?:{_GAP}++{_BASE64}{{16,}}+)++(?:{_GAP}++{_BASE64}++(?=[\x20\t]*(?:[\r\n\\\"',]|\Z)))?)?"
)

BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        shortest=8,
        group=2,
        any_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", shortest=16),
    Rule("hex", r"[0-9a-f]+", shortest=32),
)

RULES = (
    *BASE_RULES,
    Rule("private_key", PRIVATE_KEY),
    Rule("code_host", r"(?:gh[oprsu]_|github_pat_|glpat-)[A-Za-z0-9_-]+", shortest=20),
    Rule(
        "cloud_key",
        r"""(?:access_?|account_?)key["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/]+={0,2})""",
        shortest=40,
        group=1,
        any_case=True,
    ),
    Rule("cloud_api", r"AIza[A-Za-z0-9_-]+", shortest=39),
    Rule("chat_token", r"xox[abeoprs]-[A-Za-z0-9-]+", shortest=20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("login_url", r"://[A-Za-z0-9_.~-]++:[A-Za-z0-9_.~%!*-]++@[A-Za-z0-9]"),
)

Query = tuple[frozenset[frozenset[bytes]], ...]


def _texts(items: Iterable) -> set[str] | None:
    """All texts, in lower case, that a sequence of parsed parts can match; None if they are too many."""
    found = {""}
    for kind, value in items:
        if kind is code.LITERAL:
            part = {chr(value).lower()}
        elif kind is code.IN and all(k is code.LITERAL for k, _ in value):
            part = {chr(v).lower() for _, v in value}
        elif kind is code.SUBPATTERN:
            part = _texts(value[-1])
        elif kind is code.BRANCH:
            branches = [_texts(branch) for branch in value[1]]
            part = None if None in branches else set().union(*branches)
        elif kind is code.MAX_REPEAT and value[1] == 1:
            part = _texts(value[2])
            part = part and part | {""}
        else:
            part = None
        if part is None or len(found) * len(part) > ALTERNATIVES:
            return None
        found = {a + b for a, b in product(found, part)}
    return found


def trigram_query(pattern: str) -> Query:
    """What the lower-cased text around every match holds: for each run, all trigrams of one of its alternatives."""
    runs, run = [], {""}
    for item in parser.parse(pattern):
        part = _texts([item])
        if part is None or len(run) * len(part) > ALTERNATIVES:
            runs.append(run)
            run = part or {""}
        else:
            run = {a + b for a, b in product(run, part)}
    return tuple(
        frozenset(frozenset(text[i : i + 3].encode() for i in range(len(text) - 2)) for text in run)
        for run in [*runs, run]
        if min(map(len, run)) >= 3
    )


class Scanner:
    """Applies rules to batches of UTF-8 texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [
            (rule, re.compile(rule.pattern.encode(), re.IGNORECASE * rule.any_case), trigram_query(rule.pattern))
            for rule in rules
        ]
        self.trigrams = {t for *_, query in self.rules for run in query for text in run for t in text}

    def find(self, texts: list[bytes | None]) -> list[list[tuple[int, int, str]]]:
        """For each text its secrets as (start, end, kind) in bytes, by start and then in the order of the rules."""
        found = [[] for _ in texts]
        lowered = [text.lower() if text else b"" for text in texts]
        postings = {t: {i for i, text in enumerate(lowered) if t in text} for t in self.trigrams}
        for rule, expression, query in self.rules:
            candidates = set(range(len(texts)))
            for run in query:
                candidates &= set().union(*(set.intersection(*(postings[t] for t in text)) for text in run))
            for i in candidates:
                for match in expression.finditer(texts[i] or b""):
                    if match.end(rule.group) - match.start(rule.group) >= rule.shortest:
                        found[i].append((match.start(), match.end(), rule.kind))
        for spans in found:
            spans.sort(key=lambda span: span[0])
        return found

    def spans(self, texts: list[bytes | None]) -> list[list[tuple[str, int, int]]]:
        """For each text its secrets as (kind, start, end), in characters."""
        return [[*_in_characters(text, spans)] for text, spans in zip(texts, self.find(texts))]

    def redact(self, texts: list[bytes | None]) -> list[str | None]:
        """The texts with every secret replaced by its kind in brackets; overlapping secrets become one."""
        return [None if text is None else _redact(text, spans) for text, spans in zip(texts, self.find(texts))]


def _in_characters(text: bytes | None, spans: list[tuple[int, int, str]]):
    at = characters = 0
    for start, end, kind in spans:
        characters += len(text[at:start].decode())
        at = start
        yield kind, characters, characters + end - start


def _redact(text: bytes, spans: list[tuple[int, int, str]]) -> str:
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]".encode()]
        at = max(at, end)
    return b"".join([*parts, text[at:]]).decode()


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets in a text column: an array of (kind, start, end), in characters, end exclusive.

    They are ordered by start and then as the rules are; null and empty text have none.
    """
    find = per_batch(lambda: per_process(Scanner, rules).spans, "array<struct<kind:string,start:int,end:int>>")
    return find(text.cast("binary"))


def redacted(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The text column with secrets replaced by their kind in brackets; null stays null."""
    return per_batch(lambda: per_process(Scanner, rules).redact, "string")(text.cast("binary"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The places of secrets in each document, counted by kind."""
    documents = read_input(spark, folder, "documents")
    found = documents.select("doc_id", secret_spans(F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin([rule.kind for rule in BASE_RULES]))
    return found.select(
        "doc_id",
        *[count(rule.kind) for rule in BASE_RULES],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )

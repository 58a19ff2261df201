import random
import re

from pyspark.sql import functions as F

from strata.llm.licenses import NOTICES, Notice, NoticeSearch, find_notices
from strata.llm.secrets import BASE_RULES, RULES, Scanner, redacted, secret_spans, trigram_query

# The credentials in this module are made up for the test.
KEY = "AKIA" + "ABCD" * 4
HEX = "0123456789abcdef" * 2


def test_trigram_queries_hold_for_every_match():
    assert trigram_query("[0-9a-f]+") == ()
    assert trigram_query("AKIA[A-Z0-9]+") == (frozenset({frozenset({b"aki", b"kia"})}),)
    (words,) = trigram_query(BASE_RULES[0].pattern)
    assert frozenset({b"tok", b"oke", b"ken"}) in words and frozenset({b"api", b"pi_", b"i_k", b"_ke", b"key"}) in words


def test_secrets_match_a_full_scan_with_each_expression():
    pick = random.Random(9)
    parts = ["Token", '" = "', "api_key", ":", "passwd'", "=", KEY, HEX, "é ", "\n", "short", "abcdefgh", "ſecret: abcdefgh1"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(400)]
    found = Scanner(BASE_RULES).spans([text.encode() for text in texts])
    for text, spans in zip(texts, found):
        want = []
        for order, rule in enumerate(BASE_RULES):
            for match in re.finditer(rule.pattern, text, re.ASCII | re.IGNORECASE * rule.any_case):
                if len(match[rule.group]) >= rule.shortest:
                    want.append((match.start(), order, rule.kind, match.end()))
        assert spans == [(kind, start, end) for start, _, kind, end in sorted(want)]


def test_secrets_of_odd_rows_and_masking(documents):
    frame = documents([(1, None), (2, ""), (3, f"é {KEY}, then secret={HEX}!"), (4, "clean")])
    rows = frame.select("doc_id", secret_spans(F.col("text")).alias("s"), redacted(F.col("text")).alias("t")).collect()
    assert [[tuple(s) for s in row.s] for row in rows[:2]] == [[], []]
    assert [s.kind for s in rows[2].s] == ["access", "assign", "hex"] and rows[2].s[0].start == 2
    assert [row.t for row in rows] == [None, "", "é [access], then [assign]!", "clean"]


def test_private_keys_are_masked_whole():
    pick = random.Random(5)
    lines = ["".join(pick.choices("ABCxyz0189+/", k=size)) for size in (64, 64, 64, 30)]
    lines[-1] += "=="
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0123ABCD", ""]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    mask = lambda text: Scanner(RULES).redact([text.encode()])[0]
    for line_break in ("\n", "\r\n", "\n    ", "\n> ", "\\n", " ", '\\n"\n  "'):
        for body in (lines, headers + lines, lines[:1]):
            assert mask("é " + line_break.join([begin, *body, end]) + "\nThe end") == "é [private_key]\nThe end"
    for line_break in ("\n", "\r\n", "\\n"):
        for body in (lines, headers + lines, lines[:2]):
            assert mask(line_break.join([begin, *body]) + "\nThe end") == "[private_key]\nThe end"
            assert mask(line_break.join([begin, *body])) == "[private_key]"
    assert mask(f"A key starts with {begin} and then come its lines.") == "A key starts with [private_key] and then come its lines."
    assert mask(f"{begin}\n{lines[0]}\n{begin}\n{lines[1]}\n{end}") == "[private_key]\n[private_key]"


def test_notices_are_found_with_up_to_the_allowed_edits():
    search = NoticeSearch((Notice("apache", "licensed under the apache license version 2", 4), Notice("mit", "mit license")))
    labels = lambda text: [place[0] for place in search.find(text.encode())[1]]
    assert labels("x Licensed under the Apache License, Version 2.0") == ["apache"]
    assert labels("Licenced undr the Apache-Licence version 2") == ["apache"]
    assert labels("Licensed by someone under the other license") == []
    assert labels("MIT license mit License; permit license") == ["mit", "mit"]
    n_words, places = search.find("é MIT\nlicense".encode())
    assert n_words == 3 and places == [("mit", "mit license", 1, 3, 0, 1.0)]


def test_notices_of_licenses_with_similar_names_are_told_apart():
    search = NoticeSearch(NOTICES)
    labels = lambda text: {place[0] for place in search.find(text.encode())[1]}
    for name in ("BSD", "GPL", "ISC", "MPL", "NCSA", "MITRE", "Permit", "X"):
        assert labels(f"Released under the {name} license.") == ({"isc"} if name == "ISC" else set())
        both = labels(f"Released under the {name} license. Relesed under the MIT licence.")
        assert both == ({"isc", "mit"} if name == "ISC" else {"mit"})
    for text in ("Released undr the MIT-licence", "released under theMIT license", "released under the MITlicense"):
        assert labels(text) == {"mit"}


def test_notices_take_odd_rows(documents):
    rows = find_notices(documents([(1, None), (2, ""), (2, ""), (None, "the MIT License")])).collect()
    assert sorted((row.n_words, len(row.places)) for row in rows) == [(0, 0), (0, 0), (0, 0), (3, 1)]
    assert find_notices(documents([])).count() == 0

import time

from strata.llm.licenses import NOTICES, NoticeSearch
from strata.llm.main_text import read_blocks
from strata.llm.rows import Memo
from strata.llm.samples import different_rows
from strata.llm.secrets import RULES, Scanner


def test_repeated_rows_leave_the_sample_as_it_is(spark):
    rows = [(i, i % 2, "x") for i in range(2000)] + [(None, 1, "x"), (7000, None, "x")]
    frame = spark.createDataFrame(rows, "id int, kind int, other string")
    repeated = frame.unionAll(spark.range(5000).selectExpr("-1", "1", "'y'")).unionAll(frame)
    for most in (100, 5000):
        found = [tuple(row) for row in different_rows(repeated, most, "id", "kind").collect()]
        assert len(found) == len(set(found)) == min(most, 2001)
        assert set(found) - {(-1, 1)} <= {(i, i % 2) for i in range(2000)}
    assert different_rows(frame.limit(0), 10, "id").count() == 0


def test_long_words_are_not_remembered():
    memo = Memo(len, 10)
    assert [memo[word] for word in (b"a", b"b" * 100_000, "c" * 65)] == [1, 100_000, 65] and list(memo) == [b"a"]


def test_pages_are_read_in_time_that_grows_with_their_length():
    for part in ("<b>x ", "<div>x ", "<center>x ", "<p><span class='a b'>x ", "<li>x<b>"):
        began = time.process_time()
        blocks = read_blocks(part * (400_000 // len(part)))
        assert blocks and time.process_time() - began < 20, part


# All keys here are made up for the test.
KEYS = {
    "cloud_key": "AWS_SECRET_ACCESS_KEY=" + "aB3/" * 10,
    "cloud_api": "AIza" + "Sy_9-" * 7,
    "chat_token": "xoxb-1234567890-abcdefghij",
    "code_host": "github_pat_" + "1Ab_" * 8,
    "login_url": "db://" + "u" * 90 + ":" + "p" * 200 + "@host",
}


def test_common_keys_are_found_and_plain_text_is_left_alone():
    scanner = Scanner(RULES)
    for kind, key in [*KEYS.items(), ("code_host", "glpat-" + "x1" * 10)]:
        found = [span for span in scanner.spans([f"é {key} .".encode()])[0] if span[0] == kind]
        assert len(found) == 1 and scanner.redact([f"é {key} .".encode()])[0].count(f"[{kind}]") == 1, kind
    plain = "Access key: none. The account key=short, see https://example.com:80/a@b and xox or AIza."
    assert scanner.spans([plain.encode()]) == [[]]


def test_licenses_are_known_by_their_usual_names():
    search = NoticeSearch(NOTICES)
    labels = lambda text: {place[0] for place in search.find(text.encode())[1]}
    texts = {
        "MIT Licence": "mit",
        "BSD 3-Clause License": "bsd",
        "ISC License": "isc",
        "// SPDX-License-Identifier: Apache-2.0": "apache",
        "# SPDX-License-Identifier: GPL-3.0-or-later": "gpl",
        "Mozilla Public License 2.0": "mpl",
    }
    assert {text: labels(text) for text in texts} == {text: {label} for text, label in texts.items()}
    assert labels("A licence to drive, a clause of the contract, an identifier.") == set()

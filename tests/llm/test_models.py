import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import main_text, toxicity, url_filter
from strata.llm.url_filter import SiteRule, judge_urls


def test_held_out_documents_are_judged_right(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = toxicity.score_toxicity(spark, folder).where("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    counts = {(r.toxic, r.predicted): r["count"] for r in scored.join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] >= 0.9 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.01 * counts[0, 0]


def test_segments_are_maximal():
    pick = random.Random(2)
    for _ in range(300):
        scores = [pick.choice([-3, -2, -1, 1, 2, 4]) for _ in range(pick.randint(0, 12))]
        total = np.concatenate([[0], np.cumsum(scores)])
        found = toxicity._maximal_segments(total, [i for i, s in enumerate(scores) if s > 0])
        assert all(a[1] <= b[0] for a, b in itertools.pairwise(found))
        assert {i for i, s in enumerate(scores) if s > 0} <= {i for a, b in found for i in range(a, b)}
        best = max((total[b] - total[a] for a in range(len(total)) for b in range(a, len(total))), default=0)
        assert max((total[b] - total[a] for a, b in found), default=0) == best


def test_many_passages_below_the_limit_count_together():
    model = toxicity.ToxicityModel({b"foul": 10.2}, middle=2.0)
    plain = b"so " * 300
    score, passages = model.judge((b"foul " + plain) * 20)
    assert score > 0.5 and passages == []
    assert model.judge(b"foul " + plain * 20)[0] < 0.5


def test_toxicity_without_labels_or_text(spark, documents):
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id bigint, toxic int")
    frame = documents([(1, None), (2, ""), (3, "some text")])
    for some in (labels, labels.limit(0)):
        model = toxicity.train(frame, some)
        scores = frame.select(toxicity.judged(F.col("text"), model).alias("j")).select("j.*").collect()
        assert all(row.score < 0.5 and row.passages == [] for row in scores)


def test_rules_decide_before_trees(spark):
    rules = [SiteRule("com", "/", "allow"), SiteRule("a.com", "/x/", "block"), SiteRule("net", "/", "block")]
    urls = [None, "", "no-scheme.com/", "http://COM/", "https://b.A.com/x/1?q#f", "http://ba.com/x/", "ftp://h.net#/", "://É.net/"]
    frame = spark.createDataFrame([(i, url, "extra") for i, url in enumerate(urls)], "id int, url string, host string")
    rows = judge_urls(frame, "id", rules, None).orderBy("id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [
        *[("", "", None, "allow")] * 3,
        ("com", "/", "com/", "allow"),
        ("b.a.com", "/x/1", "a.com/x/", "block"),
        ("ba.com", "/x/", "com/", "allow"),
        ("h.net", "", None, "allow"),
        ("É.net", "/", "net/", "block"),
    ]


def test_trees_learn_from_lexical_features(spark):
    pick = random.Random(1)
    good = [f"https://site{i % 9}.org/news/{pick.choice('abc')}" for i in range(300)]
    bad = [f"http://win-{pick.getrandbits(60)}.biz/?a=1&b=2&c={i}" for i in range(300)]
    labelled = spark.createDataFrame([(u, 0) for u in good] + [(u, 1) for u in bad] + [(None, 1)], "url string, bad int")
    model = url_filter.train(labelled)
    new = spark.createDataFrame([(1, "https://site3.org/news/d"), (2, "http://win-8877665544.biz/?a=7&b=1&c=x"), (3, None)], "id int, url string")
    verdicts = {r.id: r.verdict for r in judge_urls(new, "id", [], model).collect()}
    assert verdicts[1] == "allow" and verdicts[2] == "block" and len(verdicts) == 3
    assert url_filter.train(labelled.where("bad = 1")) is None and url_filter.train(labelled.limit(0)) is None


# Pages made up for the test, in two layouts.
PAGES = [
    '<nav><a href="/">Home</a></nav><div class="{}" data-label="main"><h1>Title {}</h1><p>First words, and more.<p>Second.</div>'
    '<div class="comments"><p>First words, and more.</p></div><footer>&copy; us</footer>',
    '<header>Site</header><article data-label="main"><p>{} Words &amp; {}.</p></article><aside><p>Other words.</p></aside>',
]


@pytest.fixture(scope="module")
def page_model(spark):
    rows = [(page.format(name, i),) for i in range(20) for page in PAGES for name in ("post", "story")]
    return main_text.train(spark.createDataFrame([*rows, (None,)], "html string"))


def test_main_text_leaves_out_the_rest(spark, page_model):
    page = PAGES[0].replace(' data-label="main"', "").format("post", "&lt;x&gt;\n y") + "<script>var a = '<p>no</p>'</script>"
    frame = spark.createDataFrame([(page, 1), (None, 2), ("", 3), ("<p", 4)], "html string, text int")
    rows = [row[0] for row in frame.select(main_text.main_text(F.col("html"), page_model)).collect()]
    assert rows == ["Title <x> y\nFirst words, and more.\nSecond.", "", "", ""]


def test_a_head_without_closing_tag_ends_where_the_body_starts(page_model):
    head = "<html><head><meta charset=utf-8><title>No</title>\n<template><p>No</p></template><style>p {}</style>\n"
    body = PAGES[0].format("post", "x")
    want = page_model.extract(f"{head}</head><body>{body}")
    assert want == "Title x\nFirst words, and more.\nSecond."
    assert page_model.extract(f"{head}<body>{body}") == page_model.extract(head + body) == want
    for start in ("Words", "<span>Words</span>", "<img>Words"):
        assert [block.text for block in main_text.read_blocks(head + start)] == ["Words"]


def test_sentences_are_counted_in_the_whole_block():
    for ends in range(5):
        (block,) = main_text.read_blocks("<p>" + "word " * 1000 + "End. " * ends + "word")
        assert f"sentences {min(ends, 3)}" in block.features


def test_viterbi_finds_the_best_of_all_labellings(page_model):
    blocks = [block.features for block in main_text.read_blocks(PAGES[0] + PAGES[1])]
    scores = page_model.scores(blocks)

    def total(labels):
        steps = sum(page_model.steps[a, b] for a, b in itertools.pairwise(labels))
        return steps + sum(scores[i, label] for i, label in enumerate(labels))

    best = max(itertools.product((0, 1), repeat=len(blocks)), key=total)
    assert page_model.labels(blocks) == list(best)


def test_nothing_is_main_text_without_labelled_pages(spark):
    model = main_text.train(spark.createDataFrame([], "html string"))
    assert model.extract("<article><p>text</p></article>") == ""

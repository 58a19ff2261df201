import math
import random
from collections import Counter

import numpy as np

from strata.llm import ranked_search
from strata.llm.ranked_search import ImpactGrid, rank_documents
from strata.llm.rows import letter_words


def by_hand(documents, text, most):
    """The best documents, by scoring every one."""
    bags = [(name, Counter(letter_words((body or "").encode()))) for name, body in documents]
    bags = [(name, bag) for name, bag in bags if bag]
    n, total = len(bags), sum(sum(bag.values()) for _, bag in bags)
    scores = []
    for name, bag in bags:
        m = 75 + 25 * sum(bag.values()) * n // total
        score = 0
        for word in letter_words((text or "").encode()):
            if tf := bag[word]:
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(word in b for _, b in bags) + 1)))
                score += weight * (1_000_000_000 * tf // (1000 * tf + 12 * m))
        if score:
            scores.append((-score, name is None, name or 0, name))
    return [(rank, name, -score) for rank, (score, *_, name) in enumerate(sorted(scores)[:most], 1)]


def test_ranks_match_a_scan_of_all_documents(spark, documents, monkeypatch):
    monkeypatch.setattr(ranked_search, "WAVE", 3)
    pick = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "X1"]
    text = lambda most: " ".join(words[min(int(pick.expovariate(0.06)), 62)] for _ in range(pick.randint(0, most)))
    rows = [(i, text(60)) for i in range(300)] + [(300, None), (301, ""), (302, "?!")] + [(i, "w3, w4 w50") for i in range(400, 440)]
    rows += [(5, rows[5][1]), (None, "w3 W4 w50")]
    items = [(i, text(12)) for i in range(25)] + [(30, None), (31, "unknown"), (32, "w3 w4 w50 w50"), (32, "w3 w4 w50 w50")]
    frame = spark.createDataFrame(items, "item_id bigint, text string")
    want = {(item, *row) for item, body in items for row in by_hand(rows, body, 10)}
    for block_bytes in (1 << 20, 300):
        found = rank_documents(documents(rows).repartition(3), frame, most=10, block_bytes=block_bytes)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        got = [tuple(row) for row in found.collect()]
        assert len(got) == len(want) and set(got) == want
    assert rank_documents(documents([]), frame, most=10).count() == 0
    assert rank_documents(documents(rows), frame.limit(0), most=10).count() == 0


def test_a_search_opens_few_ranges_where_few_documents_match():
    pick = np.random.default_rng(2)
    rows, columns = np.divmod(pick.choice(100 * 4096, 60_000, replace=False), 4096)
    impacts = pick.integers(1, 1000, len(rows))
    grid = ImpactGrid(rows, columns, impacts, 100, 4096)
    table = np.zeros((100, 4096), "i8")
    table[rows, columns] = impacts
    for size in (1, 3, 20):
        asked, weights = pick.choice(100, size, replace=False), pick.integers(1, 50, size)
        scores = weights @ table[asked]
        order = np.lexsort((np.arange(4096), -scores))[:15]
        got = grid.best(asked, weights, 15, 1)
        assert got[0].tolist() == order.tolist() and got[1].tolist() == scores[order].tolist()

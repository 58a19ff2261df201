import random

from strata.llm.benchmark_overlap import drop_contaminated, find_passages
from strata.llm.rows import letter_words


def by_hand(text, items, size):
    words, hit, names = letter_words((text or "").encode()), set(), set()
    for name, item in items:
        own = letter_words((item or "").encode())
        length = min(size, len(own))
        for start in range(len(own) - length + 1) if own else ():
            for at in range(len(words) - length + 1):
                if words[at : at + length] == own[start : start + length]:
                    hit |= set(range(at, at + length))
                    names.add(str(name))
    return len(words), hit, sorted(names)


def test_matches_a_comparison_of_all_windows_in_one_block_and_in_many(spark, documents):
    pick = random.Random(4)
    text = lambda most: " ".join(pick.choice(["a", "B", "c!", "é", "7"]) for _ in range(pick.randint(0, most)))
    items = [(i, text(9)) for i in range(12)] + [(3, "again and again"), (20, None), (21, "?!"), (22, "zz")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = [(i, text(40)) for i in range(40)] + [(40, None), (41, ""), (42, "ZZ, zz"), (42, "ZZ, zz")]
    want = sorted((i, *by_hand(t, items, 4)) for i, t in rows)
    for block_bytes in (1 << 20, 20):
        found = find_passages(documents(rows), benchmark, size=4, block_bytes=block_bytes).collect()
        got = [(r.doc_id, r.n_words, {i for h in r.hits for i in range(h.start, h.end)}, r["items"]) for r in found]
        assert sorted(got) == want


def test_documents_with_passages_are_dropped_whole(spark, documents):
    benchmark = spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven")], "item_id int, text string")
    rows = [(1, "so: Two three four five six seven eight nine ten eleven"), (2, "one two three"), (3, None)]
    kept = drop_contaminated(documents(rows), benchmark)
    assert kept.columns == documents([]).columns and {r.doc_id for r in kept.collect()} == {2, 3}
    assert drop_contaminated(documents(rows), benchmark.limit(0)).count() == 3


def test_the_same_documents_stay_whether_the_benchmark_is_searched_in_one_block_or_in_many(spark, documents):
    items = [(i, f"item {i} has words") for i in range(6)]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    rows = [(i, f"before item {i} has words after") for i in range(9)] + [(9, None), (10, ""), (11, "item"), (11, "item")]
    for block_bytes in (1 << 20, 40):
        kept = drop_contaminated(documents(rows), benchmark, size=4, block_bytes=block_bytes)
        assert sorted(r.doc_id for r in kept.collect()) == [6, 7, 8, 9, 10, 11, 11]

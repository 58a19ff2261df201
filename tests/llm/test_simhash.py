import random

from xxhash import xxh64_intdigest

from strata.llm.components import connected_components
from strata.llm.simhash import fingerprint, near_duplicates, near_pairs


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_fingerprint_is_the_majority_of_shingle_hashes():
    assert fingerprint(None, 3) == fingerprint(b" \n", 3) == 0
    assert fingerprint(b"One tWo", 3) == signed(xxh64_intdigest(b"one two", 42))
    hashes = [xxh64_intdigest(s, 42) for s in (b"a b a", b"b a b", b"a b a", b"b a b")]
    assert fingerprint(b"a b\ta b a b", 3) == signed(sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) > 2))


def test_pairs_match_a_comparison_of_all_fingerprints(spark):
    pick = random.Random(6)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        base = pick.getrandbits(64)
        prints |= {base} | {base ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 5))) for _ in range(8)}
    rows = [*enumerate(map(signed, sorted(prints)))]
    frame = spark.createDataFrame(rows, "id bigint, print bigint")
    for bits in (0, 1, 2, 3, 5):
        want = {(a, b) for a, x in rows for b, y in rows if a < b and ((x ^ y) & (2**64 - 1)).bit_count() <= bits}
        assert {tuple(row) for row in near_pairs(frame, bits).collect()} == want


def test_groups_take_odd_rows(documents):
    rows = [(5, "a b c d"), (3, "A b  c D"), (3, "A b  c D"), (7, None), (8, ""), (9, "something else"), (None, "a b c d")]
    found = near_duplicates(documents(rows), shingle=3, max_bits=2).collect()
    want = [(None, 3), (3, 3), (3, 3), (5, 3), (7, 7), (8, 7), (9, 9)]
    assert sorted(((r.doc_id, r.component_id) for r in found), key=str) == sorted(want, key=str)
    assert near_duplicates(documents([]), shingle=3, max_bits=2).count() == 0


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(200, 200), (None, 3), (51, 50), (50, 51)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    want = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)} | {50: 50, 51: 50}
    assert len(found) == len(want) and {r.node: r.component for r in found} == want
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0

import pickle

import numpy as np
import pyarrow as pa

from strata.llm.similar_vectors import SmallWorld, _look_up, link_vectors

SCHEMA = "vec_id bigint, embedding array<double>, label int, size int, centre string"


def test_links_and_groups_match_all_cosines(spark):
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(30, 16))
    near = np.concatenate([centres + draw.normal(scale=s, size=centres.shape) for s in (0, 0.1, 0.2, 0.3, 0.4)])
    vectors = np.concatenate([near, np.repeat(centres[:1], 50, axis=0)])
    labels = [i % 2 for i in range(150)] + [0] * 50
    rows = [(i, v.tolist(), label, 1, "x") for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0] * 3]
    rows += [(1000 + i, v, 0, 1, "x") for i, v in enumerate(odd)] + [(2000, centres[0].tolist(), None, 1, "x")]

    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & np.equal.outer(labels, labels)
    group = np.arange(len(unit))
    for _ in range(len(unit)):
        group = np.array([group[own].min() for own in linked])
    want = {i: (int(linked[i].sum()) - 1, int(group[i])) for i in range(len(unit))}
    want |= {row[0]: (0, row[0]) for row in rows[len(unit) :]}

    for shard_vectors in (1000, 40):
        found = link_vectors(spark.createDataFrame(rows, SCHEMA), 0.93, shard_vectors).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want
    assert link_vectors(spark.createDataFrame([], SCHEMA), 0.93).count() == 0


def test_repeated_rows_count_once(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(size=8)
    other = -base
    close = [(base + draw.normal(scale=0.01, size=8)).tolist() for _ in range(3)]
    rows = [(i, vector, 0, 1, "x") for i, vector in enumerate(close)]
    rows += [rows[1]] * 3 + [(None, close[0], 0, 1, "x")] * 2
    # An id with two vectors: the smaller one counts, in whatever order they come.
    small, large = sorted([close[0], other.tolist()], key=lambda v: (np.array(v) / np.linalg.norm(v)).tolist())
    rows += [(9, large, 0, 1, "x"), (9, small, 0, 1, "x")]
    # An id under two labels has links in both.
    rows += [(2, close[2], 1, 1, "x"), (7, close[0], 1, 1, "x")]
    links = 3 if small == close[0] else 2
    want = {0: (links, 0), 1: (links, 0), 2: (links + 1, 0), 7: (1, 0), None: (0, None)}
    want[9] = (3, 0) if small == close[0] else (0, 9)
    for shard_vectors in (100, 3):
        found = link_vectors(spark.createDataFrame(rows, SCHEMA), 0.93, shard_vectors).collect()
        assert len(found) == len(rows)
        assert {(r.vec_id, r.n_links, r.component_id) for r in found} == {(i, *result) for i, result in want.items()}


def test_vectors_that_the_graph_does_not_reach():
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(200, 32))
    vectors[199] = vectors[198] + draw.normal(scale=0.3, size=32)  # linked, but in a ball of its own
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = SmallWorld(np.arange(200), vectors, 0.93, 48)
    assert len(graph.balls) == 200 and 0.93 <= vectors[198] @ vectors[199] and graph.recall() == 1

    for links in graph.links:
        for node in links:
            links[node] = [other for other in links[node] if other < 198]
    assert graph.recall() == 0
    shard = pa.table({"shard": [0], "block": [0], "graph": [pickle.dumps(graph)]})
    block = pa.table({"vec_id": [5, 199], "vector": vectors[[5, 199]].tolist()})
    assert _look_up(shard, block).to_pylist() == [
        {"vec_id": 5, "found": 0, "centres": [5]},
        {"vec_id": 199, "found": 0, "centres": [199]},
    ]

import random

from strata.llm.repeated_passages import remove_repeats


def by_hand(rows, window):
    """What stays of each (id, text), by comparing all windows."""
    first = {}
    for doc_id, text in rows:
        words = (text or "").split()
        for at in range(len(words) - window + 1):
            key = tuple(words[at : at + window])
            first[key] = min(doc_id, first.get(key, doc_id))
    kept = []
    for doc_id, text in rows:
        words = (text or "").split()
        gone = {
            i
            for at in range(len(words) - window + 1)
            if first[tuple(words[at : at + window])] < doc_id
            for i in range(at, at + window)
        }
        kept.append((doc_id, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return sorted(kept)


def test_matches_a_comparison_of_all_windows(documents):
    pick = random.Random(3)
    passage = [pick.choice("abcdefgh") for _ in range(40)]
    rows = [(0, None), (1, ""), (2, "a"), (3, "x " * 200), (4, "x " * 90 + "y")]
    for doc_id in range(5, 60):
        words = [pick.choice("abcdefghij") * pick.randint(1, 2) for _ in range(pick.randint(0, 60))]
        start, size = pick.randint(0, 25), pick.randint(5, 40)
        rows.append((doc_id, "\n".join(words + passage[start : start + size] + words[:7])))
    rows += [(70, " ".join(passage)), (70, " ".join(passage)), (71, "é漢 " * 12 + " ".join(passage))]
    found = remove_repeats(documents(rows), window=12, phrase=4, shard_bytes=500).collect()
    assert sorted(map(tuple, found)) == by_hand(rows, 12)
    assert sum(row.n_removed for row in found) > 500


def test_rows_without_id_come_last_and_empty_tables_stay_empty(documents):
    text = " ".join(map(str, range(60)))
    found = remove_repeats(documents([(None, text), (9, text)])).collect()
    assert {row.doc_id: row.n_removed for row in found} == {None: 60, 9: 0}
    assert remove_repeats(documents([])).count() == 0

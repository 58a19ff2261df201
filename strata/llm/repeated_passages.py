"""Remove passages that repeat text of an earlier document.

Documents are dealt into shards of bounded size by the hash of their id, once,
and three passes go over the shards:

1. Every window of words picks its phrase with the lowest hash. Documents that
   share a window also pick the same phrase from it, so the phrases picked in
   several documents confirm where text recurs.
2. Each shard gets the recurring phrases that occur in it, compiled into an
   Aho-Corasick automaton, and streams its documents through it. The windows
   that picked a phrase found there are described by numbers of 96 bits.
3. Each shard gets the windows that also start in an earlier document of any
   shard, and its documents lose the words that these windows cover.

Between passes only phrases and windows travel, each once per shard, so a
passage that stands in a third of all documents adds a row per shard.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.rows import Memo, per_process, spaced_words
from strata.sources.tables import read_input

WINDOW_WORDS = 50
PHRASE_WORDS = 10
SHARD_BYTES = 8 * 1024 * 1024
REMEMBERED_WORDS = 400_000
LAST = np.iinfo("i8").max
HALF = np.uint64(32)


class Hasher:
    """Describes runs of words by numbers that follow from the words alone."""

    bases = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

    def __init__(self):
        self.words = Memo(xxh64_intdigest, REMEMBERED_WORDS)
        self._grow(1 << 16)

    def _grow(self, size: int) -> None:
        inverses = [pow(base, -1, 1 << 64) for base in self.bases]
        tables = [np.cumprod(np.full(size, value, "u8"), dtype="u8") for value in (*self.bases, *inverses)]
        self.powers, self.inverses = tables[:2], tables[2:]

    def codes(self, words: list[bytes]) -> np.ndarray:
        if len(words) > len(self.powers[0]):
            self._grow(2 * len(words))
        return np.fromiter(map(self.words.__getitem__, words), "u8", len(words))

    def runs(self, codes: np.ndarray, size: int, base: int = 0) -> np.ndarray:
        """A number for each run of ``size`` words: a polynomial in the base, modulo 2^64."""
        total = np.concatenate([np.zeros(1, "u8"), np.cumsum(codes * self.powers[base][: len(codes)], dtype="u8")])
        return (total[size:] - total[:-size]) * self.inverses[base][: len(codes) - size + 1]


def _slide(values: np.ndarray, size: int, combine) -> np.ndarray:
    """``combine`` (minimum or maximum) over every ``size`` neighbours."""
    width = 1
    while 2 * width <= size:
        values, width = combine(values[width:], values[:-width]), 2 * width
    rest = size - width
    return combine(values[rest:], values[:-rest]) if rest else values


def _ranked(hasher: Hasher, codes: np.ndarray, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every phrase, and the lowest one in each window."""
    hashes = hasher.runs(codes, phrase)
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes, _slide(hashes, window - phrase + 1, np.minimum)


def _picked(hashes: np.ndarray, lowest: np.ndarray) -> np.ndarray:
    """The places of phrases that have the lowest hash of some window."""
    per_window = len(hashes) - len(lowest) + 1
    around = np.pad(lowest, per_window - 1)
    return np.flatnonzero(_slide(around, per_window, np.maximum) == hashes)


def _rows(shard: pa.Table):
    """The documents of a shard as (id, words); a null id comes last."""
    ids = shard.column("doc_id").fill_null(LAST).to_pylist()
    for doc_id, text in zip(ids, shard.column("text")):
        yield doc_id, spaced_words(text.as_py())


def _phrases(window: int, phrase: int):
    def pick(shard: pa.Table) -> pa.Table:
        hasher = per_process(Hasher)
        first: dict[bytes, int] = {}
        last: dict[bytes, int] = {}
        for doc_id, words in _rows(shard):
            if len(words) >= window:
                for at in _picked(*_ranked(hasher, hasher.codes(words), window, phrase)).tolist():
                    text = b" ".join(words[at : at + phrase])
                    first[text] = min(doc_id, first.get(text, doc_id))
                    last[text] = max(doc_id, last.get(text, doc_id))
        number = shard.column("shard")[0].as_py()
        columns = [[number] * len(first), [*first], [*first.values()], [*last.values()]]
        return pa.table(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.int64(), pa.int64()))],
            ["shard", "phrase", "first_doc", "last_doc"],
        )

    return pick


def _windows(window: int, phrase: int):
    def locate(shard: pa.Table, phrases: pa.Table) -> pa.Table:
        found = []
        if len(phrases) and len(shard):
            hasher = per_process(Hasher)
            automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
            for text in phrases.column("phrase").to_pylist():
                automaton.add_word(f" {text.decode('latin-1')} ")
            automaton.make_automaton()
            for doc_id, words in _rows(shard):
                if len(words) < window:
                    continue
                text = f" {b' '.join(words).decode('latin-1')} "
                ends = [end for end, _ in automaton.iter(text)]
                if not ends:
                    continue
                spaces = np.cumsum(np.fromiter(map(len, words), "i8", len(words)) + 1)  # the space after each word
                at = np.searchsorted(spaces, ends) - phrase + 1
                codes = hasher.codes(words)
                hashes, lowest = _ranked(hasher, codes, window, phrase)
                places = np.flatnonzero(np.isin(lowest, hashes[at]))
                one, two = (hasher.runs(codes, window, base)[places] for base in (0, 1))
                found.append((one.view("i8"), (two >> HALF).view("i8"), np.full(len(places), doc_id)))
        if not found:
            return pa.table([pa.array([], pa.int64())] * 5, ["shard", "one", "two", "first_doc", "last_doc"])
        one, two, ids = map(np.concatenate, zip(*found))
        order = np.lexsort((ids, two, one))
        one, two, ids = one[order], two[order], ids[order]
        new = np.concatenate([[True], (one[1:] != one[:-1]) | (two[1:] != two[:-1])])
        starts = np.flatnonzero(new)
        last = np.append(starts[1:], len(ids)) - 1
        by_id = np.argsort(ids[starts], kind="stable")  # neighbouring rows with like ids compress well
        starts, last = starts[by_id], last[by_id]
        number = np.full(len(starts), shard.column("shard")[0].as_py())
        return pa.table(
            [number, one[starts], two[starts], ids[starts], ids[last]],
            ["shard", "one", "two", "first_doc", "last_doc"],
        )

    return locate


def _removal(window: int):
    def remove(shard: pa.Table, repeats: pa.Table) -> pa.Table:
        hasher = per_process(Hasher)
        one, two, first = (repeats.column(name).to_numpy() for name in ("one", "two", "first_doc"))
        order = np.argsort(one)
        one, two, first = one[order], two[order], first[order]
        kept, n_words, n_removed = [], [], []
        for doc_id, words in _rows(shard):
            count = len(words)
            if len(one) and count >= window:
                codes = hasher.codes(words)
                own = hasher.runs(codes, window).view("i8")
                at = np.minimum(np.searchsorted(one, own), len(one) - 1)
                hits = np.flatnonzero((one[at] == own) & (first[at] < doc_id))
                if len(hits):
                    hits = hits[two[at[hits]] == (hasher.runs(codes, window, 1) >> HALF).view("i8")[hits]]
                    edges = np.zeros(count + 1, "i8")
                    edges[hits] += 1
                    edges[hits + window] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:count] == 0).tolist()]
            kept.append(b" ".join(words))
            n_words.append(count)
            n_removed.append(count - len(words))
        return pa.table(
            [shard.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), n_words, n_removed],
            pa.schema(
                [("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]
            ),
        )

    return remove


def remove_repeats(
    documents: DataFrame, window: int = WINDOW_WORDS, phrase: int = PHRASE_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from each document (doc_id, text) the words of passages that an earlier document has too.

    A word goes if it lies in ``window`` consecutive words that also start in
    a document with a smaller id. Returns doc_id, text (the words kept, joined
    by single spaces), n_words and n_removed. Null and empty texts have no
    words. Rows with the same id don't count as earlier than each other; rows
    without id come after all others.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(size // shard_bytes + 1, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = documents.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("binary").alias("text"),
    ).groupBy("shard")

    picked = dealt.applyInArrow(
        _phrases(window, phrase), "shard bigint, phrase binary, first_doc bigint, last_doc bigint"
    )
    same = Window.partitionBy("phrase")
    recurring = (
        picked.withColumn("first", F.min("first_doc").over(same))
        .withColumn("last", F.max("last_doc").over(same))
        .where("first < last")
        .select("shard", "phrase")
    )
    windows = dealt.cogroup(recurring.groupBy("shard")).applyInArrow(
        _windows(window, phrase), "shard bigint, one bigint, two bigint, first_doc bigint, last_doc bigint"
    )
    repeats = (
        windows.withColumn("first_doc", F.min("first_doc").over(Window.partitionBy("one", "two")))
        .where("first_doc < last_doc")
        .select("shard", "one", "two", "first_doc")
    )
    return dealt.cogroup(repeats.groupBy("shard")).applyInArrow(
        _removal(window), "doc_id bigint, text string, n_words bigint, n_removed bigint"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once passages of 50 words or more that earlier documents have are removed."""
    kept = remove_repeats(read_input(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))

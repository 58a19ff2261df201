"""Find benchmark passages in training documents and remove them.

A benchmark item contributes every window of ten consecutive words; an item
with fewer words is one window by itself. The windows form a hash set that is
sent to every task. A document is looked up only where ten words in a row all
occur in the benchmark, and a look-up compares the words themselves, so a hit
is never a hash collision. Benchmark text beyond ``BLOCK_BYTES`` is searched
in blocks, one pass over the documents for each, so that no task holds more.
"""

from __future__ import annotations

import itertools
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.rows import letter_words, per_process, per_value
from strata.sources.scratch import materialize
from strata.sources.tables import read_input

WINDOW_WORDS = 10

# Benchmark text held by a task; its windows take some twenty times as much memory.
BLOCK_BYTES = 8 * 1024 * 1024

FOUND = "struct<n_words:bigint,hits:array<struct<start:int,end:int>>,items:array<string>>"


class WindowIndex:
    """The windows of benchmark items, given as (item id, UTF-8 text) pairs."""

    def __init__(self, items: tuple[tuple[str, bytes], ...], size: int):
        self.codes: dict[bytes, int] = {}
        self.items: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        for name, text in items:
            codes = [self.codes.setdefault(word, len(self.codes) + 1) for word in letter_words(text)]
            length = min(size, len(codes))
            for at in range(len(codes) - length + 1 if codes else 0):
                self.items[length][np.array(codes[at : at + length], "i4").tobytes()].add(name)

    def find(self, text: bytes | None) -> tuple[int, list[tuple[int, int]], list[str]]:
        """The number of words, the word ranges covered by windows, and the items they come from."""
        words = letter_words(text)
        codes = np.fromiter(map(self.codes.get, words, itertools.repeat(0)), "i4", len(words))
        unknown = np.concatenate([[0], np.cumsum(codes == 0)])
        hits, names = [], set()
        for length, windows in self.items.items():
            for at in np.flatnonzero(unknown[length:] == unknown[:-length]).tolist():
                if found := windows.get(codes[at : at + length].tobytes()):
                    names |= found
                    hits.append((at, at + length))
        return len(words), joined_ranges(hits), sorted(names)


def joined_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places as ranges in order that neither overlap nor touch."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def _blocks(benchmark: DataFrame, block_bytes: int) -> list[tuple[tuple[str, bytes], ...]]:
    """The items as (id, text) pairs, in blocks of about ``block_bytes`` of text."""
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
    )
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = size // block_bytes + 1
    of = F.pmod(F.xxhash64("name", "text"), F.lit(count))
    for block in range(count):
        yield tuple(sorted((row.name, bytes(row.text)) for row in items.where(of == block).collect()))


def _finder(items: tuple[tuple[str, bytes], ...], size: int):
    return per_value(lambda: per_process(WindowIndex, items, size).find, FOUND)


def find_passages(
    documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """For each document (doc_id, text) the benchmark passages in it.

    Returns doc_id, n_words, hits (ranges of word numbers, end exclusive, in
    order and disjoint) and items (ids of the items as sorted text). Null or
    empty text has no words; an item without words matches nothing; a null
    item id counts as empty text. Repeated rows are each returned.
    """
    documents = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    blocks = _blocks(benchmark, block_bytes)
    parts = [
        documents.select("doc_id", F.xxhash64("text").alias("key"), _finder(items, size)("text").alias("found"))
        for items in blocks
    ]
    if len(parts) == 1:
        return parts[0].select("doc_id", "found.*")
    every = parts[0]
    for part in parts[1:]:
        every = every.unionAll(part)
    join_ranges = per_value(
        lambda: lambda hits: joined_ranges([(hit["start"], hit["end"]) for hit in hits]),
        "array<struct<start:int,end:int>>",
    )
    return (
        every.groupBy("doc_id", "key")
        .agg(
            F.max("found.n_words").alias("n_words"),
            F.flatten(F.collect_list("found.hits")).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("found.items")))).alias("items"),
            F.count("*").alias("rows"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), (F.col("rows") / len(parts)).cast("int"))))
        .select("doc_id", "n_words", join_ranges("hits").alias("hits"), "items")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The documents without any benchmark passage, with all their columns.

    Documents with null or empty text stay, and repeated rows stay or go
    together. What is left after a block is written before the next one is
    searched, so a task holds one block at a time.
    """
    for number, items in enumerate(_blocks(benchmark, block_bytes)):
        if number:
            documents = materialize(documents, "clean-documents")
        clean = F.size(_finder(items, size)(F.col("text").cast("binary"))["items"]) == 0
        documents = documents.where(clean)
    return documents


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and from how many items they come."""
    found = find_passages(read_input(spark, folder, "documents"), read_input(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda total, hit: total + hit["end"] - hit["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), "items").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )

"""Rank all documents for queries by their words, exactly, over compressed grids of word impacts.

A first pass keeps, for each document, how often it holds the words of the
queries. Each task then lays its documents out as grids: a row for each word, a
column for each document, and in each cell the word's impact, which is its
frequency damped by the document's length. A grid is stored as a k2-treap: a
quadtree of the cells that aren't empty, each with the largest impact below it.
A search follows the paths of all its words' rows together, from ranges of
documents to single ones. The weighted sum of the maxima bounds every score in
a range, so ranges are opened best first, and those that can't reach the best
documents found so far are never opened. Each grid gives its best documents,
and Spark ranks these.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.rows import letter_words, per_value
from strata.sources.scratch import materialize
from strata.sources.tables import read_input

# Text of queries searched in one pass over the documents; its words are held by every task.
QUERY_BYTES = 16 * 1024 * 1024

# A grid is searched once it holds this many documents or word counts.
GRID_DOCUMENTS, GRID_COUNTS = 1 << 16, 1 << 19

# Ranges of documents opened in one step of a search.
WAVE = 512

# By the four bits that say which children a cell has, and a child's number: its place among them, or -1.
PLACES = np.array([[(mask & (1 << q) - 1).bit_count() if mask >> q & 1 else -1 for q in range(4)] for mask in range(16)], "i1")


def z_order(rows: np.ndarray, columns: np.ndarray, bits: int) -> np.ndarray:
    """Numbers whose bits are those of the rows and columns in turn, so each quadrant is a range."""
    keys = np.zeros(len(rows), "i8")
    for bit in range(bits):
        keys |= (rows >> bit & 1) << (2 * bit + 1) | (columns >> bit & 1) << (2 * bit)
    return keys


class ImpactGrid:
    """A k2-treap over ``impacts`` at (row, column).

    Each level lists its cells in Z-order: their largest impact, the mask of
    their children and the place of the first one. Place 0 is an empty cell.
    Rows are spread evenly over the square, so a cell of few documents is a
    cell of even fewer words, and its maximum a close bound.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, height: int, width: int):
        self.depth = max((height - 1).bit_length(), (width - 1).bit_length())
        self.spread = self.depth - (height - 1).bit_length()
        keys = z_order(rows.astype("i8") << self.spread, columns.astype("i8"), self.depth)
        order = np.argsort(keys)
        keys, maxima = keys[order], impacts[order].astype("i4")
        masks, first = np.zeros(len(keys), "u1"), np.zeros(len(keys), "i4")
        self.levels = []
        for level in range(self.depth, -1, -1):
            self.levels.append(tuple(np.concatenate([[0], part], dtype=part.dtype, casting="unsafe") for part in (maxima, masks, first)))
            if level:
                starts = np.flatnonzero(np.diff(keys >> 2, prepend=-1))
                masks = np.bitwise_or.reduceat(1 << (keys & 3), starts).astype("u1")
                maxima, first, keys = np.maximum.reduceat(maxima, starts), (starts + 1).astype("i4"), keys[starts] >> 2
        self.levels.reverse()

    def best(self, rows: np.ndarray, weights: np.ndarray, most: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` best columns and their scores, of those that score ``least`` or more.

        A score is the sum of the rows' impacts times their weights; the smaller column wins a tie.
        """
        rows = rows.astype("i8") << self.spread
        found = [np.zeros((2, 0), "i8")]
        top = np.full(most, least)
        bound = np.array([(self.levels[0][0][1] * weights).sum()])
        waiting = [(-int(bound[0]), 0, 0, np.zeros(1, "i8"), bound, np.ones((1, len(rows)), "i4"))]
        steps = 0
        while waiting:
            limit, _, level, columns, bounds, cells = heapq.heappop(waiting)
            if -limit < top[0]:
                break
            kept = bounds >= top[0]
            columns, bounds, cells = columns[kept], bounds[kept], cells[kept]
            if level == self.depth:
                found.append(np.array([columns, bounds]))
                top = np.sort(np.concatenate([top, bounds]))[-most:]
                continue
            if len(columns) > WAVE:
                order = np.argsort(-bounds)
                rest, order = order[WAVE:], order[:WAVE]
                steps += 1
                heapq.heappush(waiting, (-int(bounds[rest[0]]), steps, level, columns[rest], bounds[rest], cells[rest]))
                columns, cells = columns[order], cells[order]
            _, masks, first = self.levels[level]
            maxima = self.levels[level + 1][0]
            down = rows >> (self.depth - level - 1) & 1
            masks, first = masks[cells], first[cells]
            halves = []
            for side in (0, 1):
                place = PLACES[masks, 2 * down + side]
                children = np.where(place >= 0, first + place, 0)
                halves.append((2 * columns + side, (maxima[children] * weights).sum(axis=1), children))
            columns, bounds, cells = (np.concatenate(parts) for parts in zip(*halves))
            steps += 1
            heapq.heappush(waiting, (-int(bounds.max()), steps, level + 1, columns, bounds, cells))
        columns, scores = np.concatenate(found, axis=1)
        order = np.lexsort((columns, -scores))[:most]
        order = order[scores[order] >= top[0]]
        return columns[order], scores[order]


def count_words(vocabulary: dict[bytes, int]):
    """From UTF-8 text to its number of words, the numbers of those in ``vocabulary`` and how often each occurs."""

    def count(text: bytes | None) -> tuple[int, list[int], list[int]]:
        words = letter_words(text)
        known = np.fromiter(map(vocabulary.get, words, repeat(-1)), "i4", len(words))
        terms, counts = np.unique(known[known >= 0], return_counts=True)
        return len(words), terms.tolist(), counts.tolist()

    return count


def search_grids(
    batches: Iterator[pa.RecordBatch],
    queries: list[tuple[np.ndarray, np.ndarray]],
    height: int,
    documents: int,
    words: int,
    most: int,
) -> Iterator[pa.RecordBatch]:
    """The best documents of each grid for each query (its words' rows and weights): query, doc_id and score."""
    least = np.ones((len(queries), most), "i8")

    def search(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        # Columns stand in the order of the ids, so that the smaller id wins a tie.
        table = table.take(pc.sort_indices(table["doc_id"], null_placement="at_end"))
        (table,) = table.combine_chunks().to_batches()
        ends = np.cumsum(pc.list_value_length(table["terms"]).to_numpy())
        columns = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        terms, counts = (pc.list_flatten(table[name]).to_numpy().astype("i8") for name in ("terms", "counts"))
        damping = 75 + 25 * table["n_words"].to_numpy() * documents // words
        impacts = 1_000_000_000 * counts // (1000 * counts + 12 * damping[columns])
        grid = ImpactGrid(terms, columns, impacts, height, len(ends))
        for number, (rows, weights) in enumerate(queries):
            places, scores = grid.best(rows, weights, most, int(least[number, 0]))
            least[number] = np.sort(np.concatenate([least[number], scores]))[-most:]
            if len(places):
                ids = table["doc_id"].take(pa.array(places))
                numbers = pa.array(np.full(len(places), number, "i4"))
                yield pa.RecordBatch.from_arrays([numbers, ids, pa.array(scores)], ["query", "doc_id", "score"])

    held, n_documents, n_counts = [], 0, 0
    for batch in batches:
        held.append(batch)
        n_documents += len(batch)
        n_counts += len(pc.list_flatten(batch["terms"]))
        if n_documents >= GRID_DOCUMENTS or n_counts >= GRID_COUNTS:
            yield from search(held)
            held, n_documents, n_counts = [], 0, 0
    if n_documents:
        yield from search(held)


def _search_block(documents: DataFrame, items: list, most: int) -> DataFrame:
    """The best documents of each grid for some items, as (item id, text) pairs: query, doc_id and score."""
    asked = [Counter(letter_words(text)) for _, text in items]
    vocabulary = {word: number for number, word in enumerate(dict.fromkeys(word for words in asked for word in words))}
    counted = per_value(lambda: count_words(vocabulary), "struct<n_words:bigint,terms:array<int>,counts:array<int>>")
    counts = documents.select("doc_id", counted(F.col("text").cast("binary")).alias("counted")).select("doc_id", "counted.*")
    counts = materialize(counts.where("n_words > 0"), "word-counts")
    n_documents, n_words = counts.agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(1))).first()
    holders = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    # Rows in the order of how common their words are, so that words in a cell are alike.
    row_of = {term: row for row, term in enumerate(sorted(holders, key=lambda term: (-holders[term], term)))}
    weight = {term: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for term, n in holders.items()}
    queries = []
    for words in asked:
        known = [(vocabulary[word], times) for word, times in words.items() if vocabulary[word] in holders]
        rows = np.array([row_of[term] for term, _ in known], "i8")
        queries.append((rows, np.array([times * weight[term] for term, times in known], "i8")))
    rows = np.full(len(vocabulary), -1)
    rows[list(row_of)] = list(row_of.values())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def with_rows():
            for batch in batches:
                terms = batch["terms"]
                placed = pa.ListArray.from_arrays(terms.offsets, pa.array(rows[terms.values.to_numpy()]))
                yield batch.set_column(batch.schema.get_field_index("terms"), "terms", placed)

        return search_grids(with_rows(), queries, len(row_of), n_documents, n_words, most)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return counts.where(F.size("terms") > 0).mapInArrow(search, f"query int, doc_id {kind}, score bigint")


def rank_documents(documents: DataFrame, items: DataFrame, most: int, block_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``most`` best documents (doc_id, text) for each item (item_id, text): item_id, rank from 1, doc_id and score.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. A document scores for each word of the item, repeats included, by how
    rare the word is and how large a part of the document it makes up; only
    scores above 0 count. The smaller id wins a tie, ids that are null come
    last, and repeated rows are ranked like different ones. Null and empty
    texts match nothing. Items that are equal in id and text are searched once;
    other texts of the same id are ranked by themselves. Items beyond
    ``block_bytes`` of text are searched in further passes.
    """
    spark = documents.sparkSession
    items = items.select("item_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).distinct()
    kind = items.schema["item_id"].dataType.simpleString()
    count = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes + 1
    ranked = []
    for block in range(count):
        chosen = [tuple(row) for row in items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == block).collect()]
        names = spark.createDataFrame([(at, name) for at, (name, _) in enumerate(chosen)], f"query int, item_id {kind}")
        best_first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = _search_block(documents.select("doc_id", "text"), chosen, most).withColumn("rank", F.row_number().over(best_first))
        found = found.where(F.col("rank") <= most).join(F.broadcast(names), "query")
        ranked.append(found.select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionAll, ranked)


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents closest to each benchmark item by their words."""
    return rank_documents(read_input(spark, folder, "documents"), read_input(spark, folder, "benchmark"), most=20)

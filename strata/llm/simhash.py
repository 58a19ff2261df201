"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of 64 bits link when they differ in few bits. They are compared
only where they meet at an anchor. The bits are cut into blocks, so many that
linked fingerprints differ in at most one bit of some block. The anchors of a
block are the words of a Hamming code, which covers all values with radius 1:
each fingerprint has one anchor within a bit of it, and is also copied to every
anchor within two bits (the covering radius plus the one differing bit). Two
fingerprints that differ in at most one bit of the block then meet at the
anchor of either. Documents with equal fingerprints are compared once.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.components import connected_components
from strata.llm.rows import per_value, spaced_words
from strata.sources.tables import read_input

SEED = 42
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of UTF-8 ``text`` as a signed integer: a bit is set if it is in over half the shingles' hashes.

    Shingles are runs of lower-cased words joined by spaces, repeats included;
    a shorter text is one shingle, a text without words has fingerprint 0.
    """
    words = spaced_words(text.lower() if text else None)
    if not words:
        return 0
    length = min(shingle, len(words))
    count, total = len(words) - length + 1, np.zeros(64, "i8")
    for start in range(0, count, CHUNK):
        part = words[start : start + CHUNK + length - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(length))))
        hashes = np.fromiter((xxh64_intdigest(item, SEED) for item in joined), "<u8")
        bits = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype="i4")
    return int(np.packbits(2 * total > count, bitorder="little").view("<i8")[0])


def fingerprints(shingle: int):
    """A column function from text, cast to binary, to its fingerprint."""
    return per_value(lambda: lambda text: fingerprint(text, shingle), "bigint")


def _place(block: int, bits: Column):
    """From a mask of bits to flip to the (block, anchor) that the flipped ``bits`` name."""
    return lambda mask: F.struct(F.lit(block).alias("block"), bits.bitwiseXOR(mask).alias("anchor"))


def _anchors(max_bits: int) -> tuple[list[Column], Column]:
    """For a column ``print``: each block's own anchor, and every (block, anchor) within two bits."""
    blocks = max_bits // 2 + 1
    width = 64 // blocks
    checks = (width + 1).bit_length() - 1  # a Hamming code of 2^checks - 1 bits
    size = (1 << checks) - 1
    # Flipping the bit numbered by the syndrome gives the nearest code word;
    # flipping two bits whose numbers make the syndrome gives those two bits away.
    flips = [[0]] + [
        [1 << (s - 1)] + [(1 << (i - 1)) | (1 << (j - 1)) for i, j in combinations(range(1, size + 1), 2) if i ^ j == s]
        for s in range(1, size + 1)
    ]
    table = F.array(*[F.array(*[F.lit(mask).cast("bigint") for mask in masks]) for masks in flips])
    own, near = [], []
    for block in range(blocks):
        bits = F.shiftrightunsigned("print", block * width).bitwiseAND(F.lit((1 << size) - 1))
        syndrome = F.lit(0)
        for check in range(checks):
            mask = sum(1 << (i - 1) for i in range(1, size + 1) if i >> check & 1)
            odd = F.bit_count(bits.bitwiseAND(F.lit(mask).cast("bigint"))) % 2
            syndrome = syndrome + odd * (1 << check)
        masks = F.element_at(table, syndrome.cast("int") + 1)
        own.append(_place(block, bits)(masks[0]))
        near.append(F.transform(masks, _place(block, bits)))
    return own, F.flatten(F.array(*near))


def near_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """The pairs (a, b) of ids, a < b, whose fingerprints differ in at most ``max_bits`` bits.

    ``prints`` has columns id and print, with every fingerprint once.
    """
    own, near = _anchors(max_bits)
    home = prints.select(F.col("id").alias("a"), F.col("print").alias("print_a"), F.inline(F.array(*own)))
    visits = prints.select(F.col("id").alias("b"), F.col("print").alias("print_b"), F.inline(near))
    differ = F.bit_count(F.col("print_a").bitwiseXOR(F.col("print_b")))
    close = (F.col("a") < F.col("b")) & (differ <= max_bits)
    return home.join(visits, ["block", "anchor"]).where(close).select("a", "b")


def near_duplicates(documents: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """The group of each document: doc_id, print (its fingerprint) and component_id, the smallest id in the group.

    Null and empty texts have fingerprint 0 and link like others. Repeated rows
    are each returned; rows whose id is null get the group of their fingerprint,
    or null where no other row has one.
    """
    prints = documents.select("doc_id", fingerprints(shingle)(F.col("text").cast("binary")).alias("print")).checkpoint()
    first = prints.groupBy("print").agg(F.min("doc_id").alias("id")).checkpoint()
    groups = connected_components(near_pairs(first.dropna(), max_bits))
    labelled = first.join(groups, F.col("id") == F.col("node"), "left")
    labelled = labelled.select("print", F.coalesce("component", "id").alias("component_id"))
    return prints.join(labelled, "print").select("doc_id", "print", "component_id")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, for shingles of 3 words and at most 2 differing bits."""
    found = near_duplicates(read_input(spark, folder, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")

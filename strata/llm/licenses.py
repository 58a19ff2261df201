"""Find short license notices, also with small changes to their wording.

A notice that may differ in k characters is cut into k + 1 pieces: whatever
the k edits are, one piece stays as it is. So a fast search for the pieces
finds every place worth a look, and fuzzy matching with a bounded number of
errors verifies just these places. A phrase that must stand exactly has k = 0.
Texts are compared as lower-cased words joined by single spaces.
"""

from __future__ import annotations

from dataclasses import dataclass

import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.rows import letter_words, per_process, per_value
from strata.sources.tables import read_input


@dataclass(frozen=True)
class Notice:
    """Words that show a license; ``edits`` characters may be inserted, deleted or replaced.

    The words found must also match the expression ``name``: a short name with
    a few letters changed is that of another license.
    """

    label: str
    text: str
    edits: int = 0
    name: str = ""


PHRASES = (
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
)

# Other names of licenses, as they stand in texts and in the SPDX lines of source files.
NAMES = (
    Notice("mit", "mit licence"),
    Notice("apache", "apache licence"),
    Notice("bsd", "bsd 2 clause"),
    Notice("bsd", "bsd 3 clause"),
    Notice("isc", "isc license"),
    Notice("isc", "isc licence"),
    Notice("mpl", "mozilla public license"),
    Notice("mit", "spdx license identifier mit"),
    Notice("apache", "spdx license identifier apache"),
    Notice("gpl", "spdx license identifier gpl"),
    Notice("gpl", "spdx license identifier lgpl"),
    Notice("gpl", "spdx license identifier agpl"),
    Notice("bsd", "spdx license identifier bsd"),
    Notice("isc", "spdx license identifier isc"),
    Notice("mpl", "spdx license identifier mpl"),
    Notice("cc", "spdx license identifier cc"),
)

NOTICES = (
    *PHRASES,
    *NAMES,
    Notice("mit", "released under the mit license", 3, name=r"\b(?:the)?mit(?:licen[cs]e)?\b"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", 8),
    Notice("apache", "licensed under the apache license version 2", 4),
    Notice("gpl", "licensed under the gnu general public license", 4),
    Notice("cc", "licensed under cc by", 1),
    Notice("cc", "licensed under a creative commons attribution", 4),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", 8),
    Notice("mpl", "subject to the terms of the mozilla public license", 4),
)


class NoticeSearch:
    """Searches UTF-8 texts for notices."""

    def __init__(self, notices: tuple[Notice, ...]):
        self.notices = []
        for notice in notices:
            whole = f" {notice.text} ".encode()
            cuts = [len(whole) * i // (notice.edits + 1) for i in range(notice.edits + 2)]
            seeds = {(whole[a:b], a) for a, b in zip(cuts, cuts[1:])}
            fuzzy = regex.compile(rb"(?b)(?:%b){e<=%d}" % (regex.escape(whole, literal_spaces=True), notice.edits))
            self.notices.append((notice, len(whole), seeds, fuzzy))

    def find(self, text: bytes | None) -> tuple[int, list[tuple[str, str, int, int, int, float]]]:
        """The number of words, and the places of notices (see :func:`find_notices`).

        Places of one notice that allows edits don't overlap; of several at a place the closest is given.
        """
        words = letter_words(text)
        joined = b" %b " % b" ".join(words)
        found = []
        for notice, size, seeds, fuzzy in self.notices:
            done = 0
            for start in self._candidates(joined, seeds, notice.edits):
                if start + size + 2 * notice.edits <= done:
                    continue
                if not notice.edits:
                    found.append((notice, start, start + size, 0))
                    continue
                match = fuzzy.search(joined, max(start, done), min(start + size + 2 * notice.edits, len(joined)))
                if match and regex.search(notice.name.encode(), match.group()):
                    done = match.end() - 1
                    found.append((notice, match.start(), match.end(), sum(match.fuzzy_counts)))
        found.sort(key=lambda place: place[1])
        return len(words), [*self._in_words(joined, found)]

    @staticmethod
    def _candidates(joined: bytes, seeds: set[tuple[bytes, int]], edits: int) -> list[int]:
        """Where a notice may start at the earliest, for every place of one of its pieces."""
        starts = set()
        for seed, offset in seeds:
            at = joined.find(seed)
            while at >= 0:
                starts.add(max(0, at - offset - edits))
                at = joined.find(seed, at + 1)
        return sorted(starts)

    @staticmethod
    def _in_words(joined: bytes, found: list[tuple[Notice, int, int, int]]):
        at = spaces = 0
        for notice, start, end, edits in found:
            spaces += joined.count(b" ", at, start)
            at = start
            first = spaces - (joined[start] != 32)  # a match may start inside a word
            similarity = max(0.0, 1 - edits / len(notice.text))
            yield notice.label, notice.text, first, first + len(joined[start:end].split()), edits, similarity


def find_notices(documents: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """The license notices in each document (doc_id, text): doc_id, n_words and places.

    A place has the label and text of the notice, the number of its first word
    (from 0) and of the word after it, the edits and the similarity from 0 to
    1. Null and empty text have no words and no places; repeated rows are each
    returned.
    """
    find = per_value(
        lambda: per_process(NoticeSearch, notices).find,
        "struct<n_words:bigint,places:array<struct<"
        "label:string,notice:string,start:bigint,end:bigint,edits:int,similarity:double>>>",
    )
    return documents.select("doc_id", find(F.col("text").cast("binary")).alias("found")).select("doc_id", "found.*")


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names, by exact phrases (base) and by notices with small changes.

    The score is the similarity of the closest notice, 0 without any.
    """
    found = find_notices(read_input(spark, folder, "documents"))
    exact = F.filter("places", lambda place: place["notice"].isin([notice.text for notice in PHRASES]))

    def labels(places: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(places["label"])))

    return found.withColumn("exact", exact).select(
        "doc_id",
        "n_words",
        F.size("exact").cast("bigint").alias("n_base"),
        F.array_min("exact.start").alias("first_word"),
        F.array_max("exact.start").alias("last_word"),
        labels(F.col("exact")).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max("places.similarity"), F.lit(0.0)).alias("score"),
    )

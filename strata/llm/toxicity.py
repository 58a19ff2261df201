"""Toxic passages by maximum-scoring segments over token log-odds.

Training compares how often words, and the first letters of words, occur in
toxic and in clean documents: log-odds with a Dirichlet prior that follows the
words' overall frequency, so rare words stay near zero. Tokens with clear
evidence score their log-odds; every other token costs a little. A linear scan
of a document finds all segments whose score can't be raised by moving an end
or joining a neighbour. Scores of the best segment of clean text of n words
follow an extreme-value distribution: beyond x with probability about
n * exp(-x), as scores are log-odds; the number of segments beyond x follows a
Poisson distribution with that mean, so several segments count together. This
makes documents of all lengths comparable; the last step, fitted on the training
documents, turns it into a score from 0 to 1.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.samples import different_rows
from strata.llm.rows import Memo, letter_words, per_value
from strata.sources.tables import read_input

# Documents that a model is fitted on, at most: those with the lowest hashes of their ids.
TRAINING_DOCUMENTS = 20_000

# Lengths in bytes of word beginnings that count as tokens of their own.
BEGINNINGS = (4, 5, 6)
LEAST_DOCUMENTS = 3
PRIOR_DOCUMENTS = 50.0
CLEAR_EVIDENCE = 3.0
PLAIN_COST = 0.05
REMEMBERED_WORDS = 400_000
SIGNATURE_WORDS = 5


def _tokens(word: bytes) -> list[bytes]:
    """The word and its beginnings, from specific to general; beginnings end with a space."""
    return [word, *(word[:size] + b" " for size in reversed(BEGINNINGS) if len(word) > size)]


def _described(text: bytes | None) -> tuple[int, list[bytes]]:
    """A number that near copies mostly share, and the distinct tokens of a text."""
    words = letter_words(text)
    runs = (b" ".join(words[i : i + SIGNATURE_WORDS]) for i in range(max(1, len(words) - SIGNATURE_WORDS + 1)))
    return min(map(xxh64_intdigest, runs)) >> 1, list({token for word in set(words) for token in _tokens(word)})


@dataclass
class ToxicityModel:
    """Scores of tokens, and the evidence from which a document counts as toxic."""

    scores: dict[bytes, float]
    middle: float = 0.0

    def segments(self, text: bytes | None) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of words, and all maximal-scoring segments as (first word, end word, score)."""
        if not hasattr(self, "memo"):
            self.memo = Memo(self._score, REMEMBERED_WORDS)
        words = letter_words(text)
        scores = np.fromiter(map(self.memo.__getitem__, words), "f8", len(words))
        total = np.concatenate([[0.0], np.cumsum(scores)])
        return len(words), [
            (start, end, float(total[end] - total[start]))
            for start, end in _maximal_segments(total, np.flatnonzero(scores > 0).tolist())
        ]

    def evidence(self, n_words: int, segments: list[tuple[int, int, float]]) -> float:
        """How far the best segments are beyond what clean text of this length holds, as a negative log-probability.

        With a mean of m segments that score as much as the r-th best, r of them
        have a probability of at most m^r / r!. The r that says most counts; each
        further segment costs a factor of 2, as r is chosen after the fact.
        """
        ranked = sorted((score for *_, score in segments), reverse=True) or [0.0]
        usual = math.log(max(n_words, 1))
        return max(
            r * (score - usual) + math.lgamma(r + 1) - (r - 1) * math.log(2) for r, score in enumerate(ranked, start=1)
        )

    def judge(self, text: bytes | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The score of a document from 0 to 1, and the segments that are significant by themselves."""
        n_words, segments = self.segments(text)
        passages = [part for part in segments if self._squash(self.evidence(n_words, [part])) >= 0.5]
        return self._squash(self.evidence(n_words, segments)), passages

    def _squash(self, evidence: float) -> float:
        return 1 / (1 + math.exp(min(700.0, self.middle - evidence)))

    def _score(self, word: bytes) -> float:
        return next((self.scores[token] for token in _tokens(word) if token in self.scores), -PLAIN_COST)

    def __getstate__(self):
        return {key: value for key, value in vars(self).items() if key != "memo"}


def _maximal_segments(total: np.ndarray, gains: list[int]) -> list[tuple[int, int]]:
    """All maximal-scoring segments of a sequence, given its running total and the places that add to it.

    Each gain starts as a segment. A new segment is joined to the nearest
    earlier one that starts lower, if the total has since risen above that
    one's end; else it stays for now.
    """
    kept: list[tuple[int, int, int]] = []  # start, end, place in kept of the nearest one that starts lower
    for at in gains:
        start, end = at, at + 1
        while True:
            lower = len(kept) - 1
            while lower >= 0 and total[kept[lower][0]] >= total[start]:
                lower = kept[lower][2]
            if lower < 0 or total[kept[lower][1]] >= total[end]:
                kept.append((start, end, lower))
                break
            start = kept[lower][0]
            del kept[lower:]
    return [(start, end) for start, end, _ in kept]


def train(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit a model on documents (doc_id, text) and labels (doc_id, toxic: 0 or 1), on ``most`` labelled rows at most.

    Rows with a null id or label are left out. Near copies count once. Without
    documents of both kinds the model finds nothing toxic.
    """
    chosen = different_rows(labels, most, "doc_id", "toxic")
    known = documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    described = per_value(lambda: _described, "struct<signature:bigint,tokens:array<binary>>")
    known = known.select("toxic", "text", described("text").alias("found")).checkpoint()
    single = known.select("toxic", "found.*").dropDuplicates(["toxic", "signature"])
    sizes = {row.toxic: row["count"] for row in single.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({}, middle=math.inf)

    # Log-odds of a token against its complement, with a prior of its overall share.
    share = (F.col("bad") + F.col("good")) / (toxic + clean) * PRIOR_DOCUMENTS
    bad, good = F.col("bad") + share, F.col("good") + share
    odds = F.log(bad / (toxic + PRIOR_DOCUMENTS - bad)) - F.log(good / (clean + PRIOR_DOCUMENTS - good))
    tokens = (
        single.select("toxic", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
        .where(F.col("bad") >= LEAST_DOCUMENTS)
        .select("token", "good", odds.alias("odds"), F.sqrt(1 / bad + 1 / good).alias("error"))
        .where(F.col("odds") >= CLEAR_EVIDENCE * F.col("error"))
        .where(F.col("odds") > 1)
        .collect()
    )
    model = ToxicityModel({bytes(row.token): row.odds for row in tokens})

    evidence = per_value(lambda: lambda text: model.evidence(*model.segments(text)), "double")
    rows = known.select("toxic", evidence("text").alias("evidence")).collect()
    model.middle = _boundary(np.array([row.evidence for row in rows]), np.array([row.toxic for row in rows]))
    return model


def _boundary(evidence: np.ndarray, toxic: np.ndarray) -> float:
    """The value that separates toxic from clean documents with the fewest errors, midway between neighbours."""
    order = np.argsort(evidence, kind="stable")
    ranked, bad = evidence[order], toxic[order]
    errors = np.concatenate([[0], np.cumsum(bad)]) + np.concatenate([np.cumsum((1 - bad)[::-1])[::-1], [0]])
    edges = np.concatenate([[ranked[0] - 1], (ranked[1:] + ranked[:-1]) / 2, [ranked[-1] + 1]])
    best = edges[errors == errors.min()]
    return float((best[0] + best[-1]) / 2)


def judged(text: Column, model: ToxicityModel) -> Column:
    """Score a text column: struct of score (0 to 1) and passages (first word, end word, score).

    Null and empty text score near 0 and have no passages.
    """
    returns = "struct<score:double,passages:array<struct<start:int,end:int,score:double>>>"
    return per_value(lambda: model.judge, returns)(text.cast("binary"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity by a model fitted on four fifths of the labels.

    Labelled documents whose id's CRC-32 is divisible by 5 are held out.
    """
    documents = read_input(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(documents, read_input(spark, folder, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), judged(F.col("text"), model)["score"].alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

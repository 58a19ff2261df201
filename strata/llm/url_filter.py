"""Judge URLs by site rules and, where none fits, by gradient-boosted trees over lexical features.

The trees see only the text of a URL: its length and depth, shares of digits
and hyphens, the entropy of its characters, the number of parameters, and how
often labelled URLs with the same host suffix were bad. Everything is built
from DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.samples import different_rows

# Different labelled URLs that a model is fitted on, at most.
TRAINING_URLS = 20_000
TREES, DEPTH = 12, 4

# A suffix is judged as if this many URLs of average badness had been seen as well.
PRIOR_URLS = 20.0

FEATURES = ("length", "host_length", "depth", "digits", "hyphens", "entropy", "parameters", "suffix_bad")


@dataclass(frozen=True)
class SiteRule:
    """A verdict (allow or block) for a host with its subdomains, from a path on."""

    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class UrlModel:
    """Trees, and the share of bad URLs by host suffix (at most one row per training URL)."""

    trees: GBTClassificationModel
    suffixes: DataFrame
    share: float


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path of a URL; both empty for null or without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _described(urls: DataFrame, *kept: str) -> DataFrame:
    """Columns ``kept``, host, path, suffix (the host's last two labels) and the lexical features of column url."""
    text = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    count = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    letters = F.array_distinct(F.split(text, ""))
    share = lambda letter: (F.length(text) - F.length(F.replace(text, letter, F.lit("")))) / size
    plogp = lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0)
    host, path = host_and_path(F.col("url"))
    return urls.select(
        *kept,
        host.alias("host"),
        path.alias("path"),
        F.substring_index(host, ".", -2).alias("suffix"),
        F.length(text).cast("double").alias("length"),
        F.length(host).cast("double").alias("host_length"),
        (F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))).cast("double").alias("depth"),
        (count("[0-9]") / size).alias("digits"),
        (count("-") / size).alias("hyphens"),
        F.aggregate(F.transform(letters, share), F.lit(0.0), plogp).alias("entropy"),
        count("=").cast("double").alias("parameters"),
    )


def _with_features(described: DataFrame, suffixes: DataFrame, share: float) -> DataFrame:
    joined = described.join(F.broadcast(suffixes), "suffix", "left").fillna(share, ["suffix_bad"])
    return VectorAssembler(inputCols=[*FEATURES], outputCol="features").transform(joined)


def train(labelled: DataFrame, most: int = TRAINING_URLS) -> UrlModel | None:
    """Fit trees on labelled URLs (url, bad: 0 or 1), on ``most`` rows at most; None unless there are rows of both kinds."""
    chosen = different_rows(labelled, most, "url", "bad")
    described = _described(chosen, "bad").checkpoint()
    share = described.agg(F.avg("bad")).first()[0]
    if share is None or share in (0, 1):
        return None
    smoothed = (F.sum("bad") + PRIOR_URLS * share) / (F.count("*") + PRIOR_URLS)
    suffixes = described.groupBy("suffix").agg(smoothed.alias("suffix_bad")).checkpoint()
    trees = GBTClassifier(labelCol="bad", maxIter=TREES, maxDepth=DEPTH, seed=1)
    return UrlModel(trees.fit(_with_features(described, suffixes, share)), suffixes, share)


def _rule(rules: list[SiteRule], value) -> Column:
    """``value`` of the longest rule that fits columns host and path; null without one."""

    def fits(rule: SiteRule) -> Column:
        host = (F.col("host") == rule.host) | F.endswith("host", F.lit(f".{rule.host}"))
        return host & F.startswith("path", F.lit(rule.path))

    by_length = sorted(rules, key=lambda rule: len(rule.host) + len(rule.path))
    return reduce(lambda rest, rule: F.when(fits(rule), value(rule)).otherwise(rest), by_length, F.lit(None))


def judge_urls(urls: DataFrame, id_column: str, rules: list[SiteRule], model: UrlModel | None) -> DataFrame:
    """Allow or block every URL: ``id_column``, host, path, rule (host and path of the one that decided) and verdict.

    Of the rules that fit, the longest decides; other URLs are blocked if the
    model finds them bad, and allowed without a model. Null and malformed URLs
    have an empty host and path, which no rule fits. Repeated rows are each
    returned.
    """
    described = _described(urls.select(F.col(id_column).alias("id"), "url"), "id")
    if model:
        scored = model.trees.transform(_with_features(described, model.suffixes, model.share))
        found = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    else:
        scored, found = described, F.lit("allow")
    return scored.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        _rule(rules, lambda rule: F.lit(rule.host + rule.path)).cast("string").alias("rule"),
        F.coalesce(_rule(rules, lambda rule: F.lit(rule.verdict)), found).alias("verdict"),
    )

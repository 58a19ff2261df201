"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it reaches: columns node and component.

    ``links`` has columns a and b; each row joins two nodes of an ordered type.
    Rows with a null, self-links and repeated links change nothing. Each round
    ties every node's larger neighbours to its smallest one, then does the same
    among the smaller ones, until every component is a star around its smallest
    node; the number of rounds grows with the logarithm of the longest path.
    Rounds are kept by checkpoint(), so a lost executor doesn't lose them.
    """
    shared_dir(links.sparkSession)
    low, high = F.least("a", "b"), F.greatest("a", "b")
    stars = links.dropna().where("a != b").select(high.alias("node"), low.alias("parent")).distinct().checkpoint()
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.unionAll(stars.select("parent", "parent").distinct()).toDF("node", "component")
        before = state
        both = stars.unionAll(stars.select("parent", "node"))
        smallest = both.groupBy("node").agg(F.least(F.min("parent"), F.col("node")).alias("smallest"))
        larger = (
            both.where("parent > node").join(smallest, "node").select(F.col("parent").alias("node"), F.col("smallest"))
        ).distinct()
        parents = larger.toDF("node", "parent")
        root = parents.groupBy("node").agg(F.min("parent").alias("root"))
        stars = (
            parents.join(root, "node")
            .select(F.explode(F.array(F.struct("node", "root"), F.struct(F.col("parent").alias("node"), "root"))))
            .select("col.node", F.col("col.root").alias("parent"))
            .where("node != parent")
            .distinct()
            .checkpoint()
        )

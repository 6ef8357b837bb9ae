"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.sinks import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    `links` has two columns a and b of ids, numbers or text; order, repeats and loops don't matter. Returns
    node and component, for the nodes that have a link to another one. Each round hooks every
    node's neighbours to the smallest of them (first those above the node, then those below),
    which keeps components whole and turns them into stars in a few rounds. Only minima are
    grouped, so a node with very many links is summed up in every task before the shuffle.
    """
    links = stored(links.where("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).selectExpr("a", "least(a, low) AS low")
        above = both.where("b > a").join(least, "a").selectExpr("b AS a", "low AS b").distinct()
        least = above.groupBy("a").agg(F.min("b").alias("low"))
        links = stored(
            above.join(least, "a").where("b != low").selectExpr("b AS a", "low AS b").union(least).distinct(), "links"
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.selectExpr("a AS node", "b AS component").union(links.selectExpr("b", "b").distinct())
        before = now

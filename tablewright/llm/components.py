"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.storage import landed


def _to_smallest(links: DataFrame) -> DataFrame:
    """Tie each vertex's larger neighbours to the smallest vertex among it and its neighbours."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _from_larger(links: DataFrame) -> DataFrame:
    """Tie each vertex and its smaller neighbours to the smallest of them (``b < a`` in every link)."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    others = links.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.union(smallest)


def connected_components(links: DataFrame) -> DataFrame:
    """``vertex`` and ``component``, its smallest reachable vertex, for every vertex larger than that one.

    ``links`` has two long columns. Links from a vertex to itself and links with a null are
    left out. The two steps alternate until every link leads to a smallest vertex; a vertex
    with very many links is reduced before any shuffle, and no step gathers a component.
    """
    a, b = (F.col(c).cast("long") for c in links.columns)
    stars = landed(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "components")
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return stars.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
        seen = state
        stars = landed(_from_larger(_to_smallest(stars).distinct()).distinct(), "components")

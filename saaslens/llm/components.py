"""Connected components of a link table, computed by joins and grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saaslens.llm.textops import stored


def components(links: DataFrame) -> DataFrame:
    """``(id, root)`` for every id in ``links(a, b)``; the root is the smallest id reachable.

    In each pass an id takes the smallest root among its neighbours. Its old
    root is attached to that too, which brings along all ids below it, and
    then each id takes the root of its root, so the passes grow with the
    logarithm of the longest chain. A link from an id to itself is allowed; an empty table gives
    an empty result. Smallest values combine before the shuffle, so an id with
    very many links doesn't gather them in one task.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("root")))
    while True:
        near = (
            both.join(roots.withColumnRenamed("id", "b"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("root").alias("near"))
        )
        lower = roots.join(near, "id").select("id", F.col("root").alias("old"), F.least("root", "near").alias("mid"))
        attached = lower.where("mid < old").groupBy(F.col("old").alias("id")).agg(F.min("mid").alias("above"))
        jump = roots.join(attached, "id", "left").select(F.col("id").alias("mid"), F.least("root", "above").alias("far"))
        new = stored(lower.join(jump, "mid").select("id", "old", F.col("far").alias("root")))
        roots = new.select("id", "root")
        if new.where("old != root").isEmpty():
            return roots

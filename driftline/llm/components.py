"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each ``a`` to the smallest of them and ``a``: only the larger ones, or all and ``a`` itself."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    rows = links.join(smallest, "a")
    if larger_only:
        rows = rows.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        rows = rows.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b"))))
                           .alias("l")).select("l.a", "l.b").where("a <> b")
    return rows.distinct()


def components(links: DataFrame) -> DataFrame:
    """``member`` and ``component`` (the smallest member) for every end of the links ``a``, ``b``.

    The number of passes grows with the logarithm of the graph's size, and every pass
    moves each link once, however large a component is. Ids must not be null.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _to_smallest(_to_smallest(both, True), False).checkpoint()
        state = links.select(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("member"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct().toDF("member", "component"))

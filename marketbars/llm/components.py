"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each node reaches, for links between integers ``a`` and ``b``.

    Returns (node, component) for every node that reaches one smaller than itself.
    Every round ties each node's neighbours to the smallest of them (first those
    above it, then those below), so a chain of n links needs about log n rounds.
    Rounds end in a checkpoint in shared storage, so that a lost executor costs
    one round and plans stay short.  Links with a null are ignored.
    """
    checkpoint_root(links.sparkSession)
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        above = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = above.groupBy("a").agg(F.min("b").alias("m"))
        below = above.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        links = below.select("l.a", "l.b").where("a <> b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now

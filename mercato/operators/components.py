"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """One row (``id``, ``root``) for each id in the links (``a``, ``b``); equal roots mean connected.

    Each round points every id to the neighbour with the least hash, itself included,
    and contracts the links along these pointers. The hash order keeps rounds
    logarithmic for long chains too. Each round is written to the checkpoint folder.
    """
    links = links.select("a", "b").where("a != b").distinct().checkpoint()
    found = links.select(F.col("a").alias("id")).union(links.select("b")).distinct().withColumn("root", F.col("id"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        order = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("id"))
        least = both.groupBy("a").agg(F.min(order("b")).alias("other"))
        to = least.select(F.col("a").alias("root"), F.least(order("a"), "other")["id"].alias("to")).checkpoint()
        found = found.join(to, "root", "left").select("id", F.coalesce("to", "root").alias("root")).checkpoint()
        ends = lambda c: to.select(F.col("root").alias(c), F.col("to").alias(f"to_{c}"))
        moved = links.join(ends("a"), "a").join(ends("b"), "b")
        links = moved.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).where("a != b").distinct().checkpoint()
    return found

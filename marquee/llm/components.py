"""Connected groups of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """``id, group`` for every id in ``links`` (``a, b``): the smallest id it is connected to.

    Each round takes the smallest group among an id's neighbours and then the group of
    that group, so the distance covered doubles.  Rounds are stored, and end when
    nothing changes.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    groups = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("group")), "groups")
    while True:
        near = both.join(groups.select(F.col("id").alias("b"), "group"), "b").groupBy(F.col("a").alias("id"))
        nearest = near.agg(F.min("group").alias("near"))
        joined = groups.join(nearest, "id").select("id", F.col("group").alias("old"), F.least("group", "near").alias("via"))
        onward = groups.select(F.col("id").alias("via"), F.col("group").alias("onward"))
        following = joined.join(onward, "via", "left").select(
            "id", F.least("via", "onward").alias("group"), (F.least("via", "onward") != F.col("old")).alias("moved")
        )
        following = stored(following, "groups")
        groups = following.select("id", "group")
        if following.where("moved").isEmpty():
            return groups

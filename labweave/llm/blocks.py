"""Compare all members of groups of any size, in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_blocks(members: DataFrame, group: str, member: str, weight: str, most: int) -> DataFrame:
    """Deal the members of each group to blocks so that any two members meet in a block.

    A group whose ``weight`` sums to ``most`` or less is one block. A larger one is cut into parts of half that weight
    by a hash of ``member``, and every two parts are a block: any pair still meets, and a block stays bounded whatever
    the size of the group. Adds ``part`` and ``block``, the two parts that meet in it, to the rows; a member of a larger group
    gets a row for each of its blocks.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.sum(weight) * 2 / most).cast("int").alias("_parts"))
    dealt = members.join(sizes, group)
    part = F.pmod(F.xxhash64(member), F.col("_parts")).cast("int")
    small = dealt.where("_parts <= 2").withColumns({"part": F.lit(0), "block": F.array(F.lit(0), F.lit(0))})
    large = (
        dealt.where("_parts > 2")
        .withColumns({"part": part, "_other": F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))})
        .where("part <> _other")
        .withColumn("block", F.array(F.least("part", "_other"), F.greatest("part", "_other")))
    )
    return small.drop("_parts").unionByName(large.drop("_parts", "_other"))

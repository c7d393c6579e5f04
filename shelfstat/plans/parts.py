"""Split products that have very many sale lines, and no others.

A join on the product brings all lines of one product to one task. Here a
product's lines are counted first. Those of a busy product, such as the checkout
bag, are dealt to as many parts as they fill, and what they are joined with is
copied to each. All other products stay whole, and are copied nowhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lines in one part. Tables with more than BUSY times as many lines have larger parts instead, so that
#: fewer than BUSY products are ever split and their list can be sent to every task.
PART_LINES, BUSY = 1_000_000, 100_000


def busy_products(selling: DataFrame) -> DataFrame:
    """Products with more lines than fit into a part: busy_id, and parts, how many they fill."""
    size = max(PART_LINES, selling.count() // BUSY)
    counted = selling.groupBy(F.col("sel_g_id").alias("busy_id")).agg(F.count("*").alias("n")).filter(F.col("n") > size)
    return counted.select("busy_id", F.ceil(F.col("n") / size).cast("int").alias("parts"))


def join_in_parts(lines: DataFrame, products: DataFrame, busy: DataFrame, key: str = "g_id", spread: str = "sel_t_id") -> DataFrame:
    """`lines` joined with `products` on `key`, busy products part by part.

    A line's part follows from its `spread` column.
    """
    few = F.broadcast(busy)
    parts = F.coalesce("parts", F.lit(1))
    dealt = lines.join(few, F.col(key) == F.col("busy_id"), "left").withColumn("part", F.pmod(F.xxhash64(spread), parts).cast("int")).drop("busy_id", "parts")
    copied = products.join(few, F.col(key) == F.col("busy_id"), "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("busy_id", "parts")
    return dealt.join(copied, [key, "part"]).drop("part")

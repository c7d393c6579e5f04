"""Compare large sets of whole-number ids by block instead of one by one.

Ids rise with entry order, so consecutive ones mostly lie in one file. A block of
neighbouring ids is combined into one row where it is read, and only that
row is shuffled. Ids with large gaps between them make a row each, as they would
without blocks. All results are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ids counted together, and ids that share the bits of one number, as powers of two.
COUNTED, MARKED = 3, 6


def _place(key: Column, bits: int) -> Column:
    """Where an id is in its block."""
    return key.bitwiseAND((1 << bits) - 1).cast("int")


def repeated_ids(rows: DataFrame, column: str) -> DataFrame:
    """Ids that more than one row has: value, and rows, how many. Null is no id."""
    key = F.col(column).cast("long")
    counts = [F.count_if(_place(key, COUNTED) == at).alias(f"n{at}") for at in range(1 << COUNTED)]
    blocks = rows.filter(key.isNotNull()).groupBy(F.shiftright(key, COUNTED).alias("block")).agg(*counts)
    each = F.array(*(F.struct((F.shiftleft("block", COUNTED) + at).alias("value"), F.col(f"n{at}").alias("rows")) for at in range(1 << COUNTED)))
    return blocks.select(F.inline(F.filter(each, lambda one: one["rows"] > 1)))


def id_block(column: str) -> Column:
    """The block of an id, whose ids share the bits of one number."""
    return F.shiftright(F.col(column).cast("long"), MARKED)


def id_marks(column: str) -> Column:
    """Aggregate of the ids of one block: a number with a bit for each."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _place(F.col(column).cast("long"), MARKED)))


def is_marked(marks: str, column: str) -> Column:
    """Whether an id has its bit in the marks of its block."""
    return F.getbit(F.col(marks), _place(F.col(column).cast("long"), MARKED)) == 1


def _marked(rows: DataFrame, column: str, name: str) -> DataFrame:
    """block, and `name`: a number with a bit for each id of the block that `rows` has."""
    return rows.filter(F.col(column).cast("long").isNotNull()).groupBy(id_block(column).alias("block")).agg(id_marks(column).alias(name))


def missing_ids(children: DataFrame, column: str, parents: DataFrame, parent_column: str) -> DataFrame:
    """The distinct non-null values of a reference that no parent has, as `missing`."""
    both = _marked(children, column, "used").join(_marked(parents, parent_column, "known"), "block", "left")
    missing = F.col("used").bitwiseAND(F.bitwise_not(F.coalesce("known", F.lit(0).cast("long"))))
    bits = F.filter(F.sequence(F.lit(0), F.lit((1 << MARKED) - 1)), lambda at: F.getbit("lost", at) == 1)
    ids = F.transform(bits, lambda at: F.shiftleft("block", MARKED) + at)
    return both.withColumn("lost", missing).filter("lost != 0").select(F.explode(ids).alias("missing"))

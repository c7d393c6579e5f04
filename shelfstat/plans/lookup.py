"""Sale lines of a few receipts, without moving all the others.

Reports about one receipt, one instant or the newest sales first find out
which receipts they need. The ids of these then go into the scan of the sale
lines, where they prune files and row groups, since lines are stored in about
the order of their receipts. Only lines that pass are de-duplicated and joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstat.sources.tables import StoreTables

#: Receipts that are sent to every task at most: about 32 MB.
FEW_RECEIPTS = 1_000_000
#: Newest receipts looked at first, how many times as many come next, and the most that are sorted out.
NEWEST, WIDER, MOST = 1000, 30, 1_000_000


def moment(at: dt.datetime) -> Column:
    """A wall-clock time as a literal that filters can carry into a scan."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def lines_of(t: StoreTables, receipts: DataFrame) -> DataFrame:
    """The distinct sale lines of some rows of `receipts`, with the columns of `line_times`."""
    wanted = receipts.select("t_id", "t_date_time", "t_dc_id", "t_w_id")
    count, first, last = wanted.agg(F.count("t_id"), F.min("t_id"), F.max("t_id")).first()
    if count <= FEW_RECEIPTS:
        wanted = F.broadcast(wanted)
    between = F.col("sel_t_id").between(first, last) if count else F.lit(False)
    lines = t.selling.filter(between).join(wanted.select("t_id"), F.col("sel_t_id") == F.col("t_id"), "left_semi").dropDuplicates(["sel_id"])
    return lines.join(wanted, lines.sel_t_id == wanted.t_id).drop("t_id")


def newest_receipts(t: StoreTables):
    """Ever larger sets of the newest receipts, each with all receipts of its oldest instant; the last one has all."""
    size = NEWEST
    while size <= MOST:
        oldest, count = t.receipts.select("t_date_time").orderBy(F.desc("t_date_time")).limit(size).agg(F.min("t_date_time"), F.count("*")).first()
        if count < size or oldest is None:
            break
        yield t.receipts.filter(F.col("t_date_time") >= moment(oldest))
        size *= WIDER
    yield t.receipts

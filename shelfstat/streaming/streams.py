"""Structured Streaming jobs over arriving table files.

Each job reads a folder of arriving Parquet files with the table's declared
schema, keeps its progress in a checkpoint folder and writes its result to
an output folder. Re-sent sale lines are dropped across batches, by Spark's
stateful `dropDuplicates` or, for stock levels, by a table of the ids seen. Sinks go through `foreachBatch`, and every write
of batch N lands in a folder named for N in overwrite mode, so a batch
replayed after a stop rewrites the same files instead of adding rows again.
State kept between batches (lines per hour, receipts already seen, alerts
raised) lives in Parquet tables partitioned so that each batch reads only
the months or id ranges it touches. Spark's own state, such as the id of every
line seen, lives in RocksDB on the executors' disks, so it may outgrow their
memory. A stream that began with another state store keeps that one.

Run a job to the end of its input with `trigger(availableNow=True)` (the
default here) or continuously with a processing-time trigger.
"""

from __future__ import annotations

import contextlib
import datetime as dt
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfstat.functions.columns import day_start
from shelfstat.operators.maintenance import upsert
from shelfstat.plans.keys import id_block, id_marks, is_marked
from shelfstat.sources.schema import EARLIEST_DATE, TABLE_SCHEMAS

# Width of the receipt id ranges that partition the seen-receipts state, and how many partitions they are dealt to.
ID_BUCKET, BUCKETS = 1 << 20, 1024
#: Batches after which an output table is written as a whole again.
MERGE_EVERY = 20
#: Files of sale lines that a batch writes for each month at most.
MONTH_FILES = 4
#: Stands for a missing id, so that rows without one count as copies of each other.
NO_ID = -(1 << 63)
#: Settings of streams that keep every sale line's id: state on disk, in bounded memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def file_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files arriving in `folder`, read with `table`'s declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(folder)


def _bucket(t_id: str) -> Column:
    """The partition of a receipt id; there are BUCKETS of them at most, so lists of them stay short."""
    return F.pmod(F.expr(f"{t_id} div {ID_BUCKET}"), F.lit(BUCKETS)).cast("bigint")


@contextlib.contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Start streams with STATE_ON_DISK. A stream keeps the settings that it starts with; the session gets its own back."""
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    try:
        for name, value in STATE_ON_DISK.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _start(df: DataFrame, sink, checkpoint: str, name: str, mode: str, continuous: str | None) -> StreamingQuery:
    writer = df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(processingTime=continuous) if continuous else writer.trigger(availableNow=True)
    with _state_on_disk(df.sparkSession):
        return writer.start()


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _batches_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows of a batch-partitioned state table written by batches before `batch_id`."""
    df = _read_or_none(spark, path)
    return None if df is None else df.filter(F.col("batch_id") < F.lit(int(batch_id)))


def _write_batch(df: DataFrame, path: str, batch_id: int, partition: str | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(f"{path}/batch_id={int(batch_id)}")


def _read_batch(spark: SparkSession, path: str, batch_id: int, like: DataFrame) -> DataFrame:
    """Read back what batch `batch_id` wrote to `path`, with the schema it was written with.

    The explicit schema keeps an empty batch readable: a partitioned write of
    no rows leaves no files to infer a schema from.
    """
    return spark.read.schema(like.schema).parquet(f"{path}/batch_id={int(batch_id)}")


def _commit(spark: SparkSession, path: str, batch_id: int, key: str | None, whole: bool) -> None:
    mark = spark.createDataFrame([(int(batch_id), key, whole)], "batch_id bigint, key string, whole boolean")
    mark.coalesce(1).write.mode("append").parquet(f"{path}/_committed")


def _publish_whole(spark: SparkSession, table: DataFrame, path: str, batch_id: int) -> None:
    """Write an output table anew as of batch `batch_id`."""
    _write_batch(table, f"{path}/whole", batch_id)
    _commit(spark, path, batch_id, None, True)


def _publish_changes(spark: SparkSession, changed: DataFrame, key: str, path: str, batch_id: int) -> None:
    """Write the rows of an output table that batch `batch_id` has changed or added, one for each `key`.

    The whole table is written only with every MERGE_EVERY-th batch, so that
    readers never merge more than that many sets of changes.
    """
    _write_batch(changed, f"{path}/changes", batch_id)
    whole = batch_id % MERGE_EVERY == MERGE_EVERY - 1
    if whole:
        changed = _read_batch(spark, f"{path}/changes", batch_id, changed)
        current = _output(spark, path, batch_id)
        _write_batch(changed if current is None else upsert(current, changed, key), f"{path}/whole", batch_id)
    _commit(spark, path, batch_id, key, whole)


def _output(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """An output table as of its newest committed batch (below `before`): the last whole table and all changes since."""
    marks = _read_or_none(spark, f"{path}/_committed")
    if marks is None:
        return None
    marks = marks if before is None else marks.filter(F.col("batch_id") < before)
    last, whole, key = marks.agg(F.max("batch_id"), F.max(F.when(F.col("whole"), F.col("batch_id"))), F.max("key")).first()
    if last is None:
        return None
    batches = [(f"{path}/whole", whole)] if whole is not None else []
    batches += [(f"{path}/changes", n) for n in range(0 if whole is None else whole + 1, last + 1)] if key else []
    table = None
    for folder, number in batches:
        rows = spark.read.parquet(f"{folder}/batch_id={number}").withColumn("_batch", F.lit(number))
        table = rows if table is None else table.unionByName(rows)
    if key is None:
        return table.drop("_batch")
    columns = [c for c in table.columns if c not in (key, "_batch")]
    newest = table.groupBy(key).agg(F.max_by(F.struct(*columns), "_batch").alias("row"))
    return newest.select(key, "row.*")


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed state of a stream's output table."""
    table = _output(spark, path)
    if table is None:
        raise FileNotFoundError(f"no stream has published to {path} yet")
    return table


def _not_seen(spark: SparkSession, rows: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """The rows of a batch whose kind and id no earlier batch had, once each.

    Each batch adds its ids to the table at `seen`: one row for a block of
    neighbouring ids, with a bit for each. So there are far fewer rows than ids,
    and a batch reads those between its own lowest and highest block only.
    """
    if batch_id and _read_or_none(spark, f"{seen}/batch_id={int(batch_id) - 1}") is None:
        raise RuntimeError(f"the stream began without a table of seen ids at {seen}; start it anew with an empty checkpoint and output folder")
    rows = rows.withColumn("id", F.coalesce("id", F.lit(NO_ID))).withColumn("block", id_block("id"))
    _write_batch(rows.groupBy("kind", "block").agg(id_marks("id").alias("marks")).orderBy("block"), seen, batch_id)
    earlier = _batches_before(spark, seen, batch_id)
    first, last = spark.read.parquet(f"{seen}/batch_id={int(batch_id)}").agg(F.min("block"), F.max("block")).first()
    once = rows.dropDuplicates(["kind", "block", "id"])
    if first is None or batch_id == 0:
        return once
    marks = earlier.filter(F.col("block").between(first, last)).groupBy("kind", "block").agg(F.bit_or("marks").alias("marks"))
    return once.join(marks, ["kind", "block"], "left").filter(F.col("marks").isNull() | ~is_marked("marks", "id"))


def stream_stock_levels(
    spark: SparkSession,
    supplies_dir: str,
    selling_dir: str,
    checkpoint: str,
    output: str,
    files_per_batch: int | None = None,
    continuous: str | None = None,
) -> StreamingQuery:
    """Running received, sold and stock per product from arriving lots and sale lines.

    Lots and lines form one stream of movements; a line re-sent in any later
    batch is dropped by sel_id. Each batch adds its movements to the totals
    that earlier ones left, and writes its updated products to the stock
    table at `output`. Ids seen so far are kept beside Spark's own progress in
    `checkpoint`.
    """
    lots = file_stream(spark, supplies_dir, "supplies", files_per_batch).select(
        F.lit("lot").alias("kind"),
        F.col("s_id").alias("id"),
        F.col("s_g_id").alias("g_id"),
        F.coalesce(F.col("s_units_amount"), F.lit(0)).cast("bigint").alias("received"),
        F.lit(0).cast("bigint").alias("sold"),
    )
    lines = file_stream(spark, selling_dir, "selling", files_per_batch).select(
        F.lit("line").alias("kind"),
        F.col("sel_id").alias("id"),
        F.col("sel_g_id").alias("g_id"),
        F.lit(0).cast("bigint").alias("received"),
        F.coalesce(F.col("sel_units_amount"), F.lit(0)).cast("bigint").alias("sold"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        moves = _not_seen(spark, batch, f"{checkpoint}/seen", batch_id).select("g_id", "received", "sold", F.lit(True).alias("moved"))
        before = _output(spark, output, batch_id)
        if before is not None:
            moves = moves.unionByName(before.select("g_id", "received", "sold", F.lit(False).alias("moved")))
        totals = moves.groupBy("g_id").agg(F.sum("received").alias("received"), F.sum("sold").alias("sold"), F.max("moved").alias("moved"))
        updated = totals.filter("moved").select("g_id", "received", "sold", (F.col("received") - F.col("sold")).alias("stock"))
        _publish_changes(spark, updated, "g_id", output, batch_id)

    return _start(lots.unionByName(lines), sink, checkpoint, "stock_levels", "append", continuous)


def stream_top_products(
    spark: SparkSession, selling_dir: str, checkpoint: str, output: str, n: int = 20, files_per_batch: int | None = None, continuous: str | None = None
) -> StreamingQuery:
    """The n products with the most sale lines so far, for the display at the checkout.

    A line counts once, in whichever batches it is sent again. Lines are counted
    exactly, as a count per product is smaller than a sketch of the same error
    for all products but few. Each batch publishes n rows: g_id and lines. Equal
    counts are ordered by product.
    """
    lines = file_stream(spark, selling_dir, "selling", files_per_batch).select("sel_id", F.col("sel_g_id").alias("g_id")).dropDuplicates(["sel_id"])
    counts = lines.groupBy("g_id").agg(F.count("*").alias("lines"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        _publish_whole(spark, batch.orderBy(F.desc("lines"), "g_id").limit(n), output, batch_id)

    return _start(counts, sink, checkpoint, "top_products", "complete", continuous)


def stream_hourly_sales(
    spark: SparkSession,
    selling_dir: str,
    receipts: DataFrame,
    checkpoint: str,
    state: str,
    output: str,
    latest: dt.date = dt.date(2017, 12, 31),
    files_per_batch: int | None = None,
    continuous: str | None = None,
) -> StreamingQuery:
    """Hourly lines, units and receipts by receipt time, however late lines arrive.

    Distinct new lines are joined to the receipts lookup and kept per month
    in `state`; each batch recomputes only the hours it touched, reading
    only their months, and writes them to the hourly table at `output`.
    """
    low = day_start(EARLIEST_DATE)
    high = day_start(latest + dt.timedelta(days=1))
    r = receipts.select("t_id", "t_date_time")
    lines = (
        file_stream(spark, selling_dir, "selling", files_per_batch)
        .dropDuplicates(["sel_id"])
        .join(r, F.col("sel_t_id") == r.t_id)
        .filter((F.col("t_date_time") >= low) & (F.col("t_date_time") < high))
        .select(
            "sel_id",
            "t_id",
            F.date_trunc("hour", F.col("t_date_time")).alias("hour_start"),
            F.trunc(F.to_date("t_date_time"), "month").alias("month"),
            F.coalesce(F.col("sel_units_amount"), F.lit(0)).cast("bigint").alias("units"),
        )
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        # A month goes to a few tasks, so that a batch makes a few files for each, not one in every task.
        _write_batch(batch.repartition("month", F.dayofmonth("hour_start") % MONTH_FILES), state, batch_id, partition="month")
        # Read back what was written: later steps reuse the batch without recomputing it.
        batch = _read_batch(spark, state, batch_id, batch)
        # Months touched by this batch: at most one per calendar month of the business span.
        months = [row.month for row in batch.select("month").distinct().collect()]
        hours = F.broadcast(batch.select("hour_start").distinct())  # at most every hour of the business span
        kept = spark.read.parquet(state).filter(F.col("month").isin(months) & (F.col("batch_id") <= F.lit(int(batch_id))))
        fresh = (
            kept.join(hours, "hour_start", "left_semi")
            .groupBy("hour_start")
            .agg(
                F.count(F.lit(1)).alias("lines"),
                F.sum("units").cast("bigint").alias("units"),
                F.countDistinct("t_id").alias("receipts"),
            )
        )
        _publish_changes(spark, fresh, "hour_start", output, batch_id)

    return _start(lines, sink, checkpoint, "hourly_sales", "append", continuous)


def stream_receipt_alerts(
    spark: SparkSession,
    receipts_dir: str,
    workers: DataFrame,
    checkpoint: str,
    state: str,
    alerts: str,
    files_per_batch: int | None = None,
    continuous: str | None = None,
) -> StreamingQuery:
    """Alerts for arriving receipts that break the cashier or sequence rules.

    Cashier rules are a join with the workers lookup. Sequence rules need
    receipts that arrived earlier, in either order: every receipt is kept
    in `state` twice, partitioned by id range (for the predecessor rule)
    and by month (for the same-instant rule), and each batch reads only the
    ranges and months it touches. New alerts are those not raised before
    (looked up in the id ranges of the batch's alerts only); they are
    appended to `alerts` in the batch's own folder, partitioned by id range.
    """
    w = workers.select(F.col("w_id").alias("_w"), "w_job", "w_employment_date", "w_firing_date").dropDuplicates(["_w"])
    by_id, by_month, candidates = f"{state}/by_id", f"{state}/by_month", f"{state}/candidates"
    stream = file_stream(spark, receipts_dir, "receipts", files_per_batch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.select("t_id", "t_date_time", "t_w_id").dropDuplicates(["t_id"])
        # Id ranges holding an incoming receipt, its predecessor or its successor.
        buckets = [
            row.b
            for row in incoming.select(F.explode(F.array(F.col("t_id") - 1, F.col("t_id"), F.col("t_id") + 1)).alias("x"))
            .select(_bucket("x").alias("b"))
            .distinct()
            .collect()
        ]
        seen = _batches_before(spark, by_id, batch_id)
        if seen is not None:
            incoming = incoming.join(seen.filter(F.col("bucket").isin(buckets)).select("t_id"), "t_id", "left_anti")
        new = incoming.withColumn("bucket", _bucket("t_id")).withColumn(
            "month", F.trunc(F.to_date("t_date_time"), "month")
        )
        _write_batch(new, by_id, batch_id, partition="bucket")
        new = _read_batch(spark, by_id, batch_id, new)
        _write_batch(new, by_month, batch_id, partition="month")
        mine = new.select("t_id", "t_date_time", "t_w_id")

        day = F.to_date(F.col("t_date_time"))
        cashier = (
            new.join(w, new.t_w_id == w._w, "left")
            .select(
                "t_id",
                F.explode(
                    F.filter(
                        F.array(
                            F.when(F.col("_w").isNull(), F.lit("unknown_worker")),
                            F.when(F.coalesce(F.col("w_job") != F.lit("cashier"), F.lit(False)), F.lit("not_cashier")),
                            F.when(
                                F.coalesce(
                                    (day < F.col("w_employment_date")) | (F.col("w_firing_date").isNotNull() & (day > F.col("w_firing_date"))),
                                    F.lit(False),
                                ),
                                F.lit("not_employed"),
                            ),
                        ),
                        lambda x: x.isNotNull(),
                    )
                ).alias("rule"),
            )
        )

        months = [row.month for row in new.select("month").distinct().collect()]
        near = (
            spark.read.parquet(by_id).filter(F.col("bucket").isin(buckets) & (F.col("batch_id") <= F.lit(int(batch_id))))
            if buckets
            else None
        )
        sequence = None
        if near is not None:
            receipts_near = near.select("t_id", "t_date_time")
            new_ids = mine.select("t_id")
            # The later receipt of a pair (t, t + 1) is checked when either of the two is new.
            later = receipts_near.join(
                new_ids.unionByName(new_ids.select((F.col("t_id") + 1).alias("t_id"))).distinct(), "t_id", "left_semi"
            )
            prev = receipts_near.select((F.col("t_id") + 1).alias("t_id"), F.col("t_date_time").alias("_prev"))
            sequence = later.join(prev, "t_id").filter(F.col("t_date_time") < F.col("_prev")).select(
                "t_id", F.lit("out_of_sequence").alias("rule")
            )
        same = None
        if months:
            groups = mine.select("t_w_id", "t_date_time").distinct()
            members = (
                spark.read.parquet(by_month)
                .filter(F.col("month").isin(months) & (F.col("batch_id") <= F.lit(int(batch_id))))
                .select("t_id", "t_w_id", "t_date_time")
                .join(groups, ["t_w_id", "t_date_time"], "left_semi")
            )
            lowest = members.groupBy("t_w_id", "t_date_time").agg(F.min("t_id").alias("_first"))
            same = members.join(lowest, ["t_w_id", "t_date_time"]).filter(F.col("t_id") > F.col("_first")).select(
                "t_id", F.lit("same_instant").alias("rule")
            )
        raised = cashier
        for part in (sequence, same):
            if part is not None:
                raised = raised.unionByName(part)
        # The batch's candidate alerts are computed once, written, and read back for the steps below.
        _write_batch(raised.distinct().withColumn("bucket", _bucket("t_id")), candidates, batch_id)
        raised = spark.read.schema("t_id bigint, rule string, bucket bigint").parquet(f"{candidates}/batch_id={int(batch_id)}")
        earlier = _batches_before(spark, alerts, batch_id)
        if earlier is not None:
            # Only the id ranges of this batch's alerts can hold an alert raised before.
            ranges = [row.bucket for row in raised.select("bucket").distinct().collect()]
            earlier = earlier.filter(F.col("bucket").isin(ranges)).select("t_id", "rule")
            raised = raised.join(earlier, ["t_id", "rule"], "left_anti")
        _write_batch(raised, alerts, batch_id, partition="bucket")

    return _start(stream, sink, checkpoint, "receipt_alerts", "append", continuous)


ALERT_SCHEMA = "t_id bigint, rule string"


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """All alerts raised so far (one row per receipt and rule); empty when none was raised."""
    found = _read_or_none(spark, alerts)
    if found is None:
        return spark.createDataFrame([], ALERT_SCHEMA)
    return found.select("t_id", "rule")

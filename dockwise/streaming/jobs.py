"""Structured Streaming jobs: journey ingest and live trip reports.

Each job reads a stream, keeps its progress in ``checkpoint`` and is run with
an available-now trigger: it processes everything that has landed and stops,
so a scheduler can run it as often as files arrive, and a stop at any point
resumes from the checkpoint without loss or double counting.  Every job
returns its current result as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwise.operators.clean import type_journeys
from dockwise.operators.movements import trip_movements
from dockwise.operators.repair import earliest_loads
from dockwise.plans.analytics import stations_listed_once
from dockwise.plans.quality import hour_start
from dockwise.plans.reports import station_activity
from dockwise.schemas import JOURNEY_FIELDS, text_schema
from dockwise.sources.deliveries import number_lines, text_blocks
from dockwise.sources.delimited import parse_journey_lines
from dockwise.streaming.sources import (
    journey_row_stream,
    latest_batch,
    read_batches,
    run_available,
    write_batch,
)

LINEAGE = ["source_file", "file_row", "loaded_at"]


def _typed(batch: DataFrame, *columns: str) -> DataFrame:
    """The named trip columns and the lineage of a batch: what a job does not use is neither typed nor shuffled."""
    return type_journeys(batch, keep=LINEAGE).select(*columns, *LINEAGE)


# ------------------------------------------------------------------ ingest ----


_INGESTED = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()), *text_schema(JOURNEY_FIELDS).fields]
)


def ingest_journey_files(spark: SparkSession, inbox: str, names_relative_to: str, table: str, checkpoint: str) -> DataFrame:
    """Continuously load ';' journey files landing in ``inbox`` into the raw
    journey table at ``table`` (Parquet), each file exactly once.

    Files are read in blocks, and their lines numbered and parsed exactly like
    a batch load.  ``source_file`` is the file's path relative to
    ``names_relative_to``.  Each micro-batch has its own folder in the table,
    which a rerun of the same batch replaces, so no file counts twice.
    """
    blocks = text_blocks(spark.readStream, inbox, names_relative_to)
    run_available(
        blocks.writeStream.foreachBatch(
            lambda batch, batch_id: write_batch(parse_journey_lines(number_lines(batch)), table, batch_id)
        ),
        checkpoint,
    )
    return read_batches(spark, table, _INGESTED).drop("batch")


# -------------------------------------------------------- station activity ----


_ACTIVITY = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("zona_horaria", T.StringType()),
        T.StructField("bike_color", T.StringType()),
        T.StructField("activity_type", T.StringType()),
        T.StructField("numero_bicicletas", T.LongType()),
    ]
)


def _activity_batch(batch: DataFrame, batch_id: int, root: str, stations: DataFrame, bikes: DataFrame) -> None:
    spark = batch.sparkSession
    typed = _typed(batch, "bike_id", "start_station_id", "start_timestamp", "end_station_id", "end_timestamp")
    with _received_once(typed, spark, root, batch_id) as fresh:
        delta = station_activity(fresh, stations, bikes)
        previous = latest_batch(spark, f"{root}/counts", _ACTIVITY, batch_id)
        keys = [f.name for f in _ACTIVITY.fields if f.name != "numero_bicicletas"]
        counts = previous.unionByName(delta).groupBy(*keys).agg(F.sum("numero_bicicletas").cast("long").alias("numero_bicicletas"))
        write_batch(counts, f"{root}/counts", batch_id)


def station_activity_stream(
    spark: SparkSession, inbox: str, stations: DataFrame, bikes: DataFrame, state: str, checkpoint: str
) -> DataFrame:
    """Station activity kept up to date as trip rows stream in.

    A row whose (source_file, file_row) was already received is ignored; the
    earliest load of a file row is the one counted, also when several loads
    land in one micro-batch.  Nothing is dropped for lateness.  Each batch adds
    its counts (bounded by stations x day parts x colours x directions) to the
    previous ones and writes the result to ``state/counts``.
    """
    rows = journey_row_stream(spark, inbox)
    run_available(
        rows.writeStream.foreachBatch(lambda df, batch_id: _activity_batch(df, batch_id, state, stations, bikes)),
        checkpoint,
    )
    return latest_batch(spark, f"{state}/counts", _ACTIVITY)


# ------------------------------------------------------- bike last station ----


def bike_last_station_stream(spark: SparkSession, inbox: str, output: str, checkpoint: str) -> DataFrame:
    """Each bike's last known station, maintained from the trip stream.

    The last trip is the one with the latest end (ties: later start, larger
    journey id, larger end station), whatever the arrival order, so late rows
    are applied too.  The per-bike state is a streaming max over a struct led
    by those fields; each batch upserts the bikes it changed into the state
    table (``output``), one row per bike.
    """
    # Filters do not move below inline(), so each trip is typed once and not again for every condition.
    trip = F.struct("bike_id", "end_timestamp", "start_timestamp", "journey_id", "end_station_id")
    rows = type_journeys(journey_row_stream(spark, inbox)).select(F.inline(F.array(trip))).where(
        F.col("bike_id").isNotNull() & F.col("end_timestamp").isNotNull() & F.col("end_station_id").isNotNull()
    )
    last = rows.groupBy("bike_id").agg(
        F.max(F.struct("end_timestamp", "start_timestamp", "journey_id", "end_station_id")).alias("__last")
    ).select(
        "bike_id",
        F.col("__last.end_station_id").alias("last_station"),
        F.col("__last.end_timestamp").alias("last_end"),
        F.col("__last").alias("__order"),
    )
    run_available(
        last.writeStream.outputMode("update").foreachBatch(lambda df, batch_id: write_batch(df, output, batch_id)),
        checkpoint,
    )
    return bike_last_station_table(spark, output, last.schema)


def bike_last_station_table(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """The state table: for every bike, its row from the newest batch that updated it."""
    updates = read_batches(spark, output, schema)
    newest = F.max(F.struct("batch", "__order", "last_station", "last_end"))
    return updates.groupBy("bike_id").agg(newest.alias("__n")).select(
        "bike_id", F.col("__n.last_station").alias("last_station"), F.col("__n.last_end").alias("last_end")
    )


# -------------------------------------------------------- hourly departures ----

_COUNTS = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("departures", T.LongType()),
    ]
)
_KEYS = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("file_row", T.LongType())])
_HIGH = T.StructType([T.StructField("loaded_at", T.TimestampNTZType()), T.StructField("max_start", T.TimestampNTZType())])


def _received_keys(spark: SparkSession, root: str, before: int, files: list[str]) -> DataFrame:
    """Keys received before batch ``before`` from the given export files only
    (a filter pushed into the Parquet scan of the key log)."""
    return read_batches(spark, f"{root}/keys", _KEYS, before).where(F.col("source_file").isin(files)).drop("batch")


@contextmanager
def _received_once(rows: DataFrame, spark: SparkSession, root: str, batch_id: int) -> Iterator[DataFrame]:
    """:func:`_first_copies` of a batch, with the batch's new keys recorded
    under ``root/keys`` for the batches after it.

    The rows are kept while the block runs, so they are typed and compared once.
    """
    fresh = _first_copies(rows, spark, root, batch_id).persist()
    try:
        # Sorted by export file, so that a later read skips the pages of other files.
        write_batch(fresh.select("source_file", "file_row").sortWithinPartitions("source_file"), f"{root}/keys", batch_id)
        yield fresh
    finally:
        fresh.unpersist()


def _first_copies(rows: DataFrame, spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """Rows of this batch whose (source_file, file_row) was not received before;
    among copies inside the batch the earliest load is kept."""
    # The export files one batch touches: bounded by the files delivered, not by rows.
    files = [r["source_file"] for r in rows.select("source_file").distinct().collect()]
    received = _received_keys(spark, root, batch_id, files).withColumn("__received", F.lit(True))
    # A key received before counts as the earliest load of its row, so one shuffle finds both kinds of repeats.
    both = rows.withColumn("__received", F.lit(False)).unionByName(received, allowMissingColumns=True)
    return earliest_loads(both).where("NOT __received").drop("__received")


def _passed(high: DataFrame, delay_hours: int) -> DataFrame:
    """One row with ``mark``: no row still to come starts before it and is kept.

    The latest load may go on in further files, so only the loads before it count.
    """
    latest = Window.orderBy(F.col("loaded_at").desc())
    settled = high.withColumn("__nth", F.row_number().over(latest)).where("__nth > 1")  # one row per load
    return settled.agg((F.max("max_start") - F.make_interval(hours=F.lit(delay_hours))).alias("mark"))


@contextmanager
def _kept_rows(rows: DataFrame, batch_id: int, root: str, delay_hours: int) -> Iterator[tuple[DataFrame, DataFrame, DataFrame]]:
    """Typed rows of a batch that are neither repeated nor late, and the marks before and after the batch.

    The watermark a load meets is the latest start of all earlier loads minus ``delay_hours``.
    """
    spark = rows.sparkSession
    # The latest start of every load so far, one row per load: a load can come in several files and micro-batches.
    known = latest_batch(spark, f"{root}/high", _HIGH, batch_id)
    new = rows.groupBy(F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at")).agg(F.max("start_timestamp").alias("max_start"))
    write_batch(known.unionByName(new).groupBy("loaded_at").agg(F.max("max_start").alias("max_start")), f"{root}/high", batch_id)
    high = spark.read.parquet(f"{root}/high/batch={batch_id}")
    earlier = F.max("max_start").over(Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1))
    loads = high.select("loaded_at", (earlier - F.make_interval(hours=F.lit(delay_hours))).alias("__watermark"))
    with _received_once(rows, spark, root, batch_id) as fresh:
        fresh = fresh.withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz")).join(loads, "loaded_at", "left")
        in_time = F.col("__watermark").isNull() | (F.col("start_timestamp") >= F.col("__watermark"))
        kept = fresh.where(F.col("start_timestamp").isNotNull() & in_time)
        yield kept, _passed(known, delay_hours), _passed(high, delay_hours)


def _hourly_batch(batch: DataFrame, batch_id: int, root: str, delay_hours: int) -> None:
    spark = batch.sparkSession
    with _kept_rows(_typed(batch, "start_station_id", "start_timestamp"), batch_id, root, delay_hours) as (kept, before, now):
        delta = (
            kept.where(F.col("start_station_id").isNotNull())
            .groupBy(F.col("start_station_id").alias("station_id"), hour_start("start_timestamp").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("departures"))
        )
        previous = latest_batch(spark, f"{root}/counts", _COUNTS, batch_id)
        counts = previous.unionByName(delta).groupBy("station_id", "window_start").agg(F.sum("departures").cast("long").alias("departures"))
        write_batch(counts, f"{root}/counts", batch_id)
        # Windows whose end has come to lie at or before the mark with this batch.
        marks = now.withColumnRenamed("mark", "now").join(before.withColumnRenamed("mark", "before"))
        end = F.col("window_start") + F.make_interval(hours=F.lit(1))
        became_final = (end <= F.col("now")) & (F.col("before").isNull() | (end > F.col("before")))
        final = spark.read.parquet(f"{root}/counts/batch={batch_id}").join(F.broadcast(marks)).where(became_final)
        write_batch(final.drop("now", "before"), f"{root}/emitted", batch_id)


def emitted_windows(spark: SparkSession, state: str, ended: bool = False, delay_hours: int = 48) -> DataFrame:
    """Windows emitted so far, each once with its full count; those still open too if the stream has ``ended``."""
    emitted = read_batches(spark, f"{state}/emitted", _COUNTS).drop("batch")
    if not ended:
        return emitted
    mark = _passed(latest_batch(spark, f"{state}/high", _HIGH), delay_hours)
    end = F.col("window_start") + F.make_interval(hours=F.lit(1))
    still_open = latest_batch(spark, f"{state}/counts", _COUNTS).join(F.broadcast(mark)).where(F.col("mark").isNull() | (end > F.col("mark")))
    return emitted.unionByName(still_open.drop("mark"))


def hourly_departures_stream(spark: SparkSession, inbox: str, state: str, checkpoint: str, delay_hours: int = 48) -> DataFrame:
    """Departures per station in one-hour windows from the trip stream.

    The watermark a load meets is the latest start time of all earlier loads
    minus ``delay_hours``; rows starting before it, or without start or
    station, are dropped, and a repeated (source_file, file_row) is ignored.
    Loads are handled in arrival order even when several land in one
    micro-batch.  Each batch emits the windows that became final (see
    :func:`emitted_windows`); the returned table holds every window counted so far.
    """
    rows = journey_row_stream(spark, inbox)
    run_available(
        rows.writeStream.foreachBatch(lambda df, batch_id: _hourly_batch(df, batch_id, state, delay_hours)),
        checkpoint,
    )
    return latest_batch(spark, f"{state}/counts", _COUNTS)


# ------------------------------------------------------------ overdue bikes ----

_STARTS = T.StructType(
    [T.StructField("bike_id", T.LongType()), T.StructField("last_start", T.TimestampNTZType()), T.StructField("last_station", T.LongType())]
)


def _overdue(starts: DataFrame, mark: DataFrame, days: int) -> DataFrame:
    """``starts`` with ``decided`` (the mark is more than ``days`` later) and ``overdue`` (and the bike had no trip since)."""
    wait = F.make_interval(days=F.lit(days))
    following = F.lead("last_start").over(Window.partitionBy("bike_id").orderBy("last_start"))
    limit = F.col("last_start") + wait
    decided = F.coalesce(F.col("mark") > limit, F.lit(False))
    later = starts.withColumn("__next", following).join(F.broadcast(mark)).withColumn("decided", decided)
    return later.withColumn("overdue", F.col("decided") & (F.col("__next").isNull() | (F.col("__next") > limit))).drop("__next", "mark")


def _overdue_batch(batch: DataFrame, batch_id: int, root: str, days: int, delay_hours: int) -> None:
    spark = batch.sparkSession
    with _kept_rows(_typed(batch, "bike_id", "start_timestamp", "end_station_id"), batch_id, root, delay_hours) as (kept, _, now):
        delta = kept.where(F.col("bike_id").isNotNull()).select("bike_id", F.col("start_timestamp").alias("last_start"), F.col("end_station_id").alias("last_station"))
        waiting = latest_batch(spark, f"{root}/starts", _STARTS, batch_id).unionByName(delta)
        starts = waiting.groupBy("bike_id", "last_start").agg(F.max("last_station").alias("last_station"))
        write_batch(_overdue(starts, now, days), f"{root}/judged", batch_id)
        judged = spark.read.parquet(f"{root}/judged/batch={batch_id}")
        # A decided start is raised or forgotten, so the state holds about the last ``days`` of starts.
        write_batch(judged.where("overdue").select(*_STARTS.names), f"{root}/alerts", batch_id)
        write_batch(judged.where("NOT decided").select(*_STARTS.names), f"{root}/starts", batch_id)


def overdue_bikes_stream(spark: SparkSession, inbox: str, state: str, checkpoint: str, days: int = 14, delay_hours: int = 48) -> DataFrame:
    """Bikes without a new trip for more than ``days`` after a start, from the trip stream.

    Rows are dropped as in :func:`hourly_departures_stream`.  An alert is raised
    once, in the batch in which the watermark passes the wait, whether or not
    the bike appears in it (see :func:`raised_overdue_bikes`).  The returned
    table also judges the waiting starts by the latest load, as if it were whole.
    """
    run_available(
        journey_row_stream(spark, inbox).writeStream.foreachBatch(
            lambda df, batch_id: _overdue_batch(df, batch_id, state, days, delay_hours)
        ),
        checkpoint,
    )
    high = latest_batch(spark, f"{state}/high", _HIGH).agg((F.max("max_start") - F.make_interval(hours=F.lit(delay_hours))).alias("mark"))
    waiting = _overdue(latest_batch(spark, f"{state}/starts", _STARTS), high, days).where("overdue")
    return raised_overdue_bikes(spark, state).unionByName(waiting.select(*_STARTS.names))


def raised_overdue_bikes(spark: SparkSession, state: str) -> DataFrame:
    """Every alert raised by the batches so far."""
    return read_batches(spark, f"{state}/alerts", _STARTS).drop("batch")


# --------------------------------------------------------- stock-out alerts ----

_NETS = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("net", T.LongType()),
    ]
)
_ALERTS = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("alert_hour", T.IntegerType()),
        T.StructField("balance", T.LongType()),
        T.StructField("capacity", T.LongType()),
    ]
)


def daily_stockouts(nets: DataFrame, stations: DataFrame) -> DataFrame:
    """First hour of each station-day at which the balance, reset to capacity
    at midnight, is zero or below after the hour's movements."""
    known = stations_listed_once(stations).where(F.col("capacity").isNotNull())
    running = Window.partitionBy("station_id", "day").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balances = nets.join(known, "station_id", "inner").withColumn(
        "balance", F.col("capacity") + F.sum("net").over(running)
    )
    first = balances.where(F.col("balance") <= 0).groupBy("station_id", "day").agg(
        F.min(F.struct("hour", "balance", "capacity")).alias("__a")
    )
    return first.select(
        "station_id",
        "day",
        F.col("__a.hour").cast("int").alias("alert_hour"),
        F.col("__a.balance").cast("long").alias("balance"),
        F.col("__a.capacity").cast("long").alias("capacity"),
    )


def _current_nets(spark: SparkSession, root: str, before: int | None = None, days: list | None = None) -> DataFrame:
    """Net change per (station, day, hour): the sum of the per-batch changes in
    the log, optionally only for ``days`` (a filter pushed into the Parquet scan)."""
    log = read_batches(spark, f"{root}/nets", _NETS, before)
    if days is not None:
        log = log.where(F.col("day").isin(days))
    return log.groupBy("station_id", "day", "hour").agg(F.sum("net").cast("long").alias("net"))


def _stockout_batch(batch: DataFrame, batch_id: int, root: str, stations: DataFrame) -> None:
    spark = batch.sparkSession
    typed = _typed(batch, "start_station_id", "start_timestamp", "end_station_id", "end_timestamp")
    with _received_once(typed, spark, root, batch_id) as fresh:
        moves = trip_movements(fresh, carry=()).where(F.col("station_id").isNotNull() & F.col("activity_timestamp").isNotNull())
        changes = moves.groupBy(
            "station_id",
            F.col("activity_timestamp").cast("date").alias("day"),
            F.hour("activity_timestamp").alias("hour"),
        ).agg(F.sum("bike_change").cast("long").alias("net"))
        # Sorted by day, so the Parquet statistics let a read of a few days skip
        # the rest of each batch's file.
        write_batch(changes.repartitionByRange("day").sortWithinPartitions("day"), f"{root}/nets", batch_id)
    touched = spark.read.schema(_NETS).parquet(f"{root}/nets/batch={batch_id}").select("station_id", "day").distinct()
    # The calendar days one batch touches (bounded by the calendar, not by trips).
    days = [r["day"] for r in touched.select("day").distinct().collect()]
    nets = _current_nets(spark, root, days=days).join(touched, ["station_id", "day"], "left_semi")
    alerts = daily_stockouts(nets, stations)
    raised = read_batches(spark, f"{root}/alerts", _ALERTS, batch_id).select("station_id", "day")
    # An alert once raised is not raised again.
    write_batch(alerts.join(raised, ["station_id", "day"], "left_anti"), f"{root}/alerts", batch_id)


def stockout_alerts_stream(spark: SparkSession, inbox: str, stations: DataFrame, state: str, checkpoint: str) -> DataFrame:
    """Stock-out alerts per station and day from the trip stream.

    A repeated (source_file, file_row) is ignored (the earliest load counts);
    nothing is dropped as late.  Each batch logs its net changes per (station,
    day, hour), re-evaluates only the station-days it touches and raises the
    alerts not raised before.  The returned table is the alert state over all
    data received: one row per station-day that reaches zero.
    """
    rows = journey_row_stream(spark, inbox)
    run_available(
        rows.writeStream.foreachBatch(lambda df, batch_id: _stockout_batch(df, batch_id, state, stations)),
        checkpoint,
    )
    return daily_stockouts(_current_nets(spark, state), stations)


def raised_alerts(spark: SparkSession, state: str) -> DataFrame:
    """Every alert as first raised, with the batch that raised it."""
    return read_batches(spark, f"{state}/alerts", _ALERTS)


__all__ = [
    "bike_last_station_stream",
    "daily_stockouts",
    "emitted_windows",
    "hourly_departures_stream",
    "ingest_journey_files",
    "overdue_bikes_stream",
    "raised_alerts",
    "raised_overdue_bikes",
    "station_activity_stream",
    "stockout_alerts_stream",
]

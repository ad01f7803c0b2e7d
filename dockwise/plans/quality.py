"""Data-quality checks over the raw and typed tables.

The raw data is known to be dirty (repeated rental ids, repeated loads, unknown
stations, impossible dates), so these checks report rather than repair: no
check deletes or rewrites a row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwise.operators.movements import hour_key
from dockwise.schemas import JOURNEY_FIELDS


def duplicate_keys(df: DataFrame, keys: list[str], include_null: bool = True) -> DataFrame:
    """Key values that occur in more than one row, with ``row_count``.

    Together with :func:`null_keys` this stands in for a primary-key constraint.
    """
    src = df
    if not include_null:
        for k in keys:
            src = src.where(F.col(k).isNotNull())
    return src.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def null_keys(df: DataFrame, key: str) -> DataFrame:
    """Number of rows whose ``key`` is NULL, as one row."""
    return df.agg(F.count_if(F.col(key).isNull()).alias("null_count"))


def assert_key(df: DataFrame, key: str) -> None:
    """Raise if the numbers in ``key`` repeat or are NULL anywhere in ``df``.

    Every number sets a bit; a number that repeats sets no new one.  The
    bitmaps are combined before the shuffle, so the keys themselves stay put.
    """
    per_bitmap = df.groupBy(F.bitmap_bucket_number(key)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(key).alias("filled"),
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(key))).alias("different"),
    )
    row = per_bitmap.agg(
        F.coalesce(F.sum(F.col("filled") - F.when(F.col("filled") > 0, F.col("different")).otherwise(0)), F.lit(0)).alias("repeats"),
        F.coalesce(F.sum(F.col("rows") - F.col("filled")), F.lit(0)).alias("nulls"),
    ).first()
    if row["repeats"] or row["nulls"]:
        raise ValueError(f"{key} is not a key: {row['repeats']} repeats, {row['nulls']} NULL rows")


def load_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each named table, NULL-only and repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value of ``column`` (exact value, NULL a group), in value order."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count")).orderBy(F.col(column).asc_nulls_last())


def capacity_anomalies(j: DataFrame, s: DataFrame) -> DataFrame:
    """Station-hours in which more distinct bikes departed than the station holds.

    One row per station listing and hour, so a station id listed twice with two
    capacities can give two rows.  The distinct count runs per
    (station, date, hour), so even the hub's departures spread over many groups.
    Few departures repeat a bike, so nothing is counted before the shuffle, where
    a task would hold the departures of a whole input file in memory.
    """
    deps = j.where(
        F.col("start_station_id").isNotNull() & F.col("start_timestamp").isNotNull() & F.col("bike_id").isNotNull()
    ).select(
        F.col("start_station_id").alias("station_id"),
        *hour_key("start_timestamp", "activity"),
        "bike_id",
    )
    hour = ["station_id", "activity_date", "activity_hour"]
    per_hour = deps.repartition(*hour).groupBy(*hour).agg(
        F.size(F.collect_set("bike_id")).cast("long").alias("distinct_bikes")
    )
    listed = per_hour.join(s.where(F.col("capacity").isNotNull()).select("station_id", "capacity"), "station_id", "inner")
    return listed.where(F.col("distinct_bikes") > F.col("capacity")).select(
        "station_id", "activity_date", "activity_hour", "distinct_bikes", "capacity"
    )


def orphan_references(j: DataFrame, s: DataFrame, b: DataFrame) -> DataFrame:
    """Per reference (start_station, end_station, bike): trip rows whose id is NULL,
    rows whose id is unknown to the dimension, and distinct unknown ids.

    The three references are read in one pass over the trips and counted per id
    before meeting the dimension key sets, so the join sees distinct ids only.
    """
    refs = j.select(
        F.inline(
            F.array(
                F.struct(F.lit("start_station").alias("reference"), F.lit("station").alias("kind"), F.col("start_station_id").alias("id")),
                F.struct(F.lit("end_station").alias("reference"), F.lit("station").alias("kind"), F.col("end_station_id").alias("id")),
                F.struct(F.lit("bike").alias("reference"), F.lit("bike").alias("kind"), F.col("bike_id").alias("id")),
            )
        )
    )
    per_id = refs.groupBy("reference", "kind", "id").agg(F.count(F.lit(1)).alias("__rows"))
    known = (
        s.select(F.lit("station").alias("kind"), F.col("station_id").alias("id"))
        .unionByName(b.select(F.lit("bike").alias("kind"), F.col("bike_id").alias("id")))
        .where(F.col("id").isNotNull())
        .distinct()
        .withColumn("__known", F.lit(True))
    )
    flagged = per_id.join(known, ["kind", "id"], "left")
    unknown = F.col("id").isNotNull() & F.col("__known").isNull()
    return flagged.groupBy("reference").agg(
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("__rows"))), F.lit(0)).cast("long").alias("null_rows"),
        F.coalesce(F.sum(F.when(unknown, F.col("__rows"))), F.lit(0)).cast("long").alias("unknown_rows"),
        F.count_if(unknown).alias("unknown_ids"),
    )


def duration_mismatch(j: DataFrame, tolerance_s: int = 120) -> DataFrame:
    """Trips whose stated duration differs from end minus start by more than
    ``tolerance_s`` seconds; ``gap_seconds`` = (end - start) - stated."""
    elapsed = F.timestamp_diff("SECOND", F.col("start_timestamp"), F.col("end_timestamp"))
    return (
        j.where(
            F.col("journey_duration_seconds").isNotNull()
            & F.col("start_timestamp").isNotNull()
            & F.col("end_timestamp").isNotNull()
        )
        .select(
            "journey_id",
            "start_timestamp",
            "end_timestamp",
            "journey_duration_seconds",
            (elapsed - F.col("journey_duration_seconds")).cast("long").alias("gap_seconds"),
        )
        .where(F.abs(F.col("gap_seconds")) > tolerance_s)
    )


def journey_exact_duplicates(raw: DataFrame) -> DataFrame:
    """File rows (source_file, file_row) received more than once: copies, distinct
    contents of the fifteen fields (NULL equal to NULL) and distinct load times.

    Contents are compared by their MD5 digests, so the fields themselves are not
    shuffled, and only among repeated rows.
    """
    keys = ["source_file", "file_row"]
    # JSON leaves NULL fields out, which tells them from empty ones.
    content = F.unhex(F.md5(F.to_json(F.struct(*JOURNEY_FIELDS)))).alias("content")
    copies = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return (
        raw.select(*keys, "loaded_at", content)
        .withColumn("copies", copies)
        .where(F.col("copies") > 1)
        .groupBy(*keys)
        .agg(
            F.first("copies").alias("copies"),
            F.size(F.collect_set("content")).cast("long").alias("texts"),
            F.size(F.collect_set("loaded_at")).cast("long").alias("loads"),
        )
    )


def raw_column_profile(raw: DataFrame, columns: list[str] = JOURNEY_FIELDS) -> DataFrame:
    """Per text column: NULLs, blank values, distinct values and value lengths.

    The columns are unpivoted into (column_name, value) and counted per value
    first, so fifteen exact distinct counts cost two shuffles with map-side
    combining instead of fifteen distinct aggregations.
    """
    long = raw.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    )
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("__n"))
    nonnull = F.col("value").isNotNull()
    return per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(~nonnull, F.col("__n"))), F.lit(0)).cast("long").alias("null_count"),
        F.coalesce(F.sum(F.when(nonnull & (F.trim(F.col("value")) == ""), F.col("__n"))), F.lit(0))
        .cast("long")
        .alias("blank_count"),
        F.count("value").alias("distinct_count"),
        F.min(F.char_length("value")).cast("int").alias("min_length"),
        F.max(F.char_length("value")).cast("int").alias("max_length"),
    )


def late_journey_rows(typed_with_lineage: DataFrame) -> DataFrame:
    """Raw rows per whole days between trip start date and load date, with the
    number of export files involved."""
    late = typed_with_lineage.where(F.col("start_timestamp").isNotNull()).select(
        F.datediff(F.col("loaded_at").cast("date"), F.col("start_timestamp").cast("date")).cast("int").alias("days_late"),
        "source_file",
    )
    return late.groupBy("days_late").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("source_file").alias("file_count")
    )


def hour_start(ts) -> F.Column:
    """Start of the hour of a zoneless timestamp, still zoneless."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def weather_gaps(j: DataFrame, w: DataFrame) -> DataFrame:
    """Hours of the trip period without a weather reading (readings 0) or with
    more than one.  The period runs from the hour of the first to the hour of the
    last trip start; its hours are generated from those two bounds, so the work
    grows with the length of the period, not with the number of trips."""
    bounds = j.agg(
        F.min(hour_start("start_timestamp")).alias("__lo"), F.max(hour_start("start_timestamp")).alias("__hi")
    ).where(F.col("__lo").isNotNull())
    hours = bounds.select(
        F.explode(F.sequence("__lo", "__hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    readings = (
        w.where(F.col("weather_timestamp").isNotNull())
        .groupBy(hour_start("weather_timestamp").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    return (
        hours.join(readings, "hour_start", "left")
        .select("hour_start", F.coalesce("readings", F.lit(0)).cast("long").alias("readings"))
        .where(F.col("readings") != 1)
    )


QUARANTINE_REASONS = [
    "bad_duration",
    "bad_start",
    "bad_end",
    "end_before_start",
    "no_start_station",
    "no_end_station",
    "no_bike",
]


def quarantine_journeys(typed_with_lineage: DataFrame) -> DataFrame:
    """Raw journey rows that fail validation, with every reason that applies, in order.

    Unknown stations or bikes are not reasons: the dimension tables lag the
    trips, and the orphan check reports them.
    """
    conds = [
        F.col("journey_duration_seconds").isNull() | (F.col("journey_duration_seconds") < 0),
        F.col("start_timestamp").isNull(),
        F.col("end_timestamp").isNull(),
        F.col("start_timestamp").isNotNull()
        & F.col("end_timestamp").isNotNull()
        & (F.col("end_timestamp") < F.col("start_timestamp")),
        F.col("start_station_id").isNull(),
        F.col("end_station_id").isNull(),
        F.col("bike_id").isNull(),
    ]
    reasons = F.filter(
        F.array(*[F.when(c, F.lit(r)) for c, r in zip(conds, QUARANTINE_REASONS)]), lambda x: x.isNotNull()
    )
    return (
        typed_with_lineage.select("source_file", "file_row", "loaded_at", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )


__all__ = [
    "assert_key",
    "capacity_anomalies",
    "duplicate_keys",
    "duration_mismatch",
    "journey_exact_duplicates",
    "late_journey_rows",
    "load_row_counts",
    "null_keys",
    "orphan_references",
    "quarantine_journeys",
    "raw_column_profile",
    "value_frequencies",
    "weather_gaps",
]

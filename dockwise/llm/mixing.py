"""Mixing sources to target weights along a curriculum that shifts during training.

Every source gets a target number of words.  Its documents stand in a fixed
random order and are read round after round until the target is reached.
During training a source's weight rises or falls along a straight line; the
integral of that line is its demand for words up to any moment, and the
inverse of the demand turns a document's place in its source into the moment
at which training reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwise.llm.text import count_words, durable, same_document, unnamed, whole_text

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_ROUNDS = 2
# Change of a source's weight over training, for each weight: heavy sources lead, light ones come late.
SLOPES = (-0.5, 0.0, 0.5)
_DOCS_PER_RUN = 50_000


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from every source: (source, source_size, weight_no, target).

    ``sizes`` has source and size.  Sources in code-point order, null last,
    weigh 5, 2, 1 and again; together they get one and a half times all words.
    A source gives at most two times its words and the others share the rest
    by weight.
    """
    sources = durable(
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn(
            "weight_no", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(WEIGHTS)
        )
        .withColumn("weight", F.get(F.array(*map(F.lit, WEIGHTS)), "weight_no"))
        .withColumn("most", F.col("source_size") * MAX_ROUNDS)
    )
    # Raising all targets together fills sources up one after the other, in
    # the order of their limit per weight.  A source is full if the level at
    # which it fills up leaves words for those after it.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * TOTAL_SHARE
    level = (total - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(after)
    full = F.col("level") * F.col("weight") >= F.col("most")
    shared = F.max(F.when(~full, F.col("level"))).over(Window.partitionBy())
    return sources.withColumn("level", level).withColumn("shared", shared).select(
        "source",
        "source_size",
        "weight_no",
        F.when(full, F.col("most")).otherwise(F.col("shared") * F.col("weight")).cast("double").alias("target"),
    )


def reading_moment(place: Column, slope: Column) -> Column:
    """Moment of training (0 to 1) by which a source has given the share ``place`` of its words.

    The weight 1 + slope * (2t - 1) has the integral t + slope * (t^2 - t); this is its inverse.
    """
    falling = 1 - slope
    curved = (F.sqrt(falling * falling + 4 * slope * place) - falling) / (2 * slope)
    return F.when(slope == 0, place).otherwise(curved)


def _readings(docs: DataFrame, seed: int) -> DataFrame:
    """The columns of :func:`mix_sources` and ``unnamed``, in no order."""
    counted = docs.select("doc_id", unnamed().alias("unnamed"), "source", count_words(whole_text()).alias("size"))
    sized = durable(counted.withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "unnamed")))
    targets = source_targets(sized)
    # Running totals in two steps, so that a source of any size is spread over
    # many tasks: whole runs of the order first, then documents inside a run.
    runs = sized.count() // _DOCS_PER_RUN + 1
    in_runs = sized.withColumn("run", F.floor((F.col("order") / F.lit(2.0**64) + 0.5) * runs).cast("int"))
    earlier = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        in_runs.groupBy("source", "run")
        .agg(F.sum("size").alias("run_size"))
        .select("source", "run", F.coalesce(F.sum("run_size").over(earlier), F.lit(0)).alias("run_start"))
    )
    plan = starts.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source")).select("s.*", "source_size", "weight_no", "target")
    inside = Window.partitionBy("source", "run").orderBy("order", "doc_id", "unnamed", "size").rowsBetween(Window.unboundedPreceding, -1)
    offsets = in_runs.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = offsets.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source AND d.run = p.run")).select(
        "doc_id", "unnamed", "size", "source_size", "weight_no", "target", (F.col("run_start") + F.col("inside")).alias("start")
    )
    slope = F.get(F.array(*map(F.lit, SLOPES)), "weight_no")
    taken, reads = [], []
    for number in range(MAX_ROUNDS):
        start = F.col("start") + number * F.col("source_size")
        words = F.greatest(F.least(F.col("size"), F.floor("target") - start), F.lit(0))
        taken.append(words)
        reads.append(F.when(words > 0, reading_moment(start / F.col("target"), slope)))
    return placed.select(
        "doc_id",
        "unnamed",
        "size",
        "source_size",
        "target",
        sum(taken[1:], taken[0]).cast("long").alias("taken"),
        reads[0].alias("first_read"),
        reads[1].alias("second_read"),
    )


def mix_sources(docs: DataFrame, seed: int = 7) -> DataFrame:
    """Words that the mix takes from every document, ordered by the moment at which training first reads it.

    ``docs`` has doc_id, text and source.  Returns doc_id, size, source_size,
    target, taken (words, those of a second round included), first_read and
    second_read (moments from 0 to 1, null where the document is not read).
    The words taken from a source are its target, rounded down: the last
    document is read as far as the target goes.  Null texts have size 0 and
    are not taken; a null source is a source; repeated rows count each,
    and so do rows without an id.
    """
    return _readings(docs, seed).orderBy(F.col("first_read").asc_nulls_last(), "doc_id", "unnamed").drop("unnamed")


def mixed_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The training mix: ``docs`` with their own columns, once per reading, in the order of reading.

    A reading that the target cuts short counts if it covers half of the
    document.  Rows that share an id are read as often as the first of them;
    so are rows without an id that share their text.
    """
    plan = _readings(docs, seed).groupBy("doc_id", "unnamed").agg(
        F.first("size").alias("size"), F.max("taken").alias("taken"), F.min("first_read").alias("one"), F.min("second_read").alias("two")
    )
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    readings = plan.where("taken > 0").select(
        "doc_id", "unnamed", F.explode(F.slice(F.array("one", "two"), F.lit(1), times)).alias("moment")
    )
    rows = docs.select(F.struct("*").alias("row"), "doc_id", unnamed().alias("unnamed"))
    joined = rows.alias("d").join(readings.alias("r"), same_document("d", "r"))
    return joined.orderBy("moment", "d.doc_id", "d.unnamed").select("row.*")

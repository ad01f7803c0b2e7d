"""Published tables survive a failed write and keep their comments through a rebuild."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import folder
from dockwise.plans import jobs
from dockwise.plans.publish import publish_table


def test_a_write_that_fails_leaves_the_old_table(spark):
    old = publish_table(spark.range(3), "scratch", "numbers", "Some numbers.")
    broken = spark.range(0, 100, 1, 4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish_table(broken, "scratch", "numbers", "Some numbers.")
    assert spark.table("scratch.numbers").count() == 3
    # A new version may be made from the old one, which stays readable for whoever has it open.
    assert publish_table(old.union(old), "scratch", "numbers", "Some numbers.").count() == 6
    assert spark.table("scratch.numbers").count() == 6 and old.count() == 3
    assert publish_table(spark.range(2).withColumn("more", F.lit("x")), "scratch", "numbers").columns == ["id", "more"]


def test_comments_survive_a_rebuild(spark):
    jobs.clean_stations(spark, folder("sf0.001"))
    for _ in range(2):
        structure = jobs.published_structure(spark, folder("sf0.001")).collect()
    assert all((row.column_comment or "").strip() for row in structure)
    for name in {row.table_name for row in structure}:
        assert spark.catalog.getTable(f"processed.{name}").description
        fields = [row for row in structure if row.table_name == name]
        assert [row.column_name for row in fields] == spark.table(f"processed.{name}").columns
        assert [row.position for row in fields] == list(range(1, len(fields) + 1))
    about_ids = next(row.column_comment for row in structure if row.column_name == "journey_id")
    assert "not unique per trip" in about_ids

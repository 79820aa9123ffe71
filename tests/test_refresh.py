"""The refresh of stage tables: versions, missing sources, and agreement with the single jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from roomcast.plans.stages import read_current, replace_table
from roomcast.sources import sinks
from roomcast.sources.sinks import write_table


def test_a_failed_write_leaves_the_table_in_force(spark, tmp_path):
    path = str(tmp_path / "t")
    with pytest.raises(FileNotFoundError):
        read_current(spark, path)
    for n in (3, 4, 5):
        assert replace_table(spark, path, spark.range(n)).count() == read_current(spark, path).count() == n
    with pytest.raises(Exception, match="made up"):
        replace_table(spark, path, spark.range(9).select(F.raise_error(F.lit("made up")).cast("long").alias("id")))
    assert read_current(spark, path).count() == 5
    # A table may be rebuilt from itself.
    assert replace_table(spark, path, read_current(spark, path).where("id > 1")).count() == 3


def test_exports_are_files_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "CSV_FILE_ROWS", 10)
    write_table(spark.range(25).coalesce(1), str(tmp_path / "t"), fmt="csv")
    assert len(list((tmp_path / "t").glob("*.csv"))) == 3
    assert spark.read.option("header", True).csv(str(tmp_path / "t")).count() == 25


@pytest.fixture
def smallest(data_root):
    return os.path.join(data_root, "sf0.001")

"""Preview and catalog sweep: laws checked on hand-built tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from roomcast.operators import profiling
from roomcast.sources.catalog import source_catalog_scan
from roomcast.sources.schemas import SCHEMAS

D = dt.date


def test_preview_first_rows_per_key_nulls_last(spark):
    rows = [(1, D(2024, 1, d), d, f"C{d}", 100.0) for d in range(9, 0, -1)]
    rows += [(1, None, 0, "CX", 1.0), (2, D(2024, 5, 1), 7, None, None)]
    df = spark.createDataFrame(rows, "property_id bigint, stay_date date, row_number bigint, confirmation_number string, rate double")
    out = profiling.preview(df, ["property_id"], ["stay_date", "row_number", "confirmation_number"]).collect()
    first = sorted((r for r in out if r.property_id == 1), key=lambda r: r.stay_date)
    assert [r.stay_date.day for r in first] == [1, 2, 3, 4, 5]
    assert [r.property_id for r in out].count(2) == 1
    assert {(r.n_rows, r.n_cols) for r in out} == {(11, 5)}


def test_catalog_sweep_reports_and_continues(spark, tmp_path):
    root = str(tmp_path)
    good = spark.createDataFrame([], SCHEMAS["compset_reports"])
    good.write.parquet(os.path.join(root, "compset_reports.parquet"))
    # A made-up export whose revenue arrives as text.
    spark.createDataFrame([(1, "2024-01-01", "12.5")], "property_id bigint, period string, revenue string").write.parquet(
        os.path.join(root, "segment_stats.parquet")
    )
    out = {r.source: r for r in source_catalog_scan(spark, root, ["bookings", "segment_stats", "compset_reports"]).collect()}
    assert out["bookings"].status == "error" and out["bookings"].row_count is None and out["bookings"].error
    assert out["segment_stats"].status == "error" and "missing column" in out["segment_stats"].error
    assert (out["compset_reports"].status, out["compset_reports"].row_count, out["compset_reports"].error) == ("ok", 0, None)


def test_catalog_sweep_finds_one_odd_file(spark, tmp_path):
    path = os.path.join(str(tmp_path), "segment_stats.parquet")
    good = spark.createDataFrame([], SCHEMAS["segment_stats"])
    good.write.parquet(path)
    # A made-up second file whose revenue arrives as text.
    row = good.withColumn("room_revenue", F.col("room_revenue").cast("string")).schema
    spark.createDataFrame([tuple("12.5" if f.name == "room_revenue" else None for f in row)], row).write.mode("append").parquet(path)
    found = source_catalog_scan(spark, str(tmp_path), ["segment_stats"]).first()
    assert found.status == "error" and found.row_count is None


def test_catalog_sweep_reads_every_landed_table(spark, sf001):
    from roomcast.plans.report_jobs import run_source_catalog_scan

    rows = run_source_catalog_scan(spark, sf001).collect()
    assert len(rows) == 8 and all(r.status == "ok" and r.row_count > 0 for r in rows)

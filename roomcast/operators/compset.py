"""Competitive-set benchmark: own and comp KPIs, market indices and the leading-gap fill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.functions import day_range, parse_day, round_half_even, safe_ratio

MEASURES = ["demand", "supply", "revenue", "comp_set_demand", "comp_set_supply", "comp_set_revenue"]
KPI_COLUMNS = ["str_occ", "str_adr", "str_revpar", "comp_occ", "comp_adr", "comp_revpar"]
INDEX_COLUMNS = ["mpi", "ari", "rgi"]

# Layouts in which comp-set reports write the reported day.
PERIOD_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd-MMM-yyyy")


def parse_period(period: str = "period", strict: bool = False) -> F.Column:
    """The reported day from ``period`` text; with ``strict`` an unparseable period fails the job."""
    parsed = parse_day(period, PERIOD_FORMATS)
    if strict:
        parsed = F.when(
            parsed.isNotNull() | F.col(period).isNull(), parsed
        ).otherwise(F.raise_error(F.concat(F.lit("unparseable comp-set period: "), F.col(period))).cast("date"))
    return parsed


def compset_kpi_columns() -> dict[str, F.Column]:
    """Own and comp occupancy (4 places), ADR and RevPAR (2 places); zero denominators give null."""
    return {
        "str_occ": round_half_even(safe_ratio("demand", "supply"), 4),
        "str_adr": round_half_even(safe_ratio("revenue", "demand"), 2),
        "str_revpar": round_half_even(safe_ratio("revenue", "supply"), 2),
        "comp_occ": round_half_even(safe_ratio("comp_set_demand", "comp_set_supply"), 4),
        "comp_adr": round_half_even(safe_ratio("comp_set_revenue", "comp_set_demand"), 2),
        "comp_revpar": round_half_even(safe_ratio("comp_set_revenue", "comp_set_supply"), 2),
    }


def index_columns() -> dict[str, F.Column]:
    """MPI, ARI and RGI = own / comp x 100 from the rounded KPIs, 2 places."""
    return {
        "mpi": round_half_even(safe_ratio("str_occ", "comp_occ") * 100, 2),
        "ari": round_half_even(safe_ratio("str_adr", "comp_adr") * 100, 2),
        "rgi": round_half_even(safe_ratio("str_revpar", "comp_revpar") * 100, 2),
    }


def with_compset_metrics(df: DataFrame) -> DataFrame:
    """Adds the six KPIs, then the three indices computed from them."""
    return df.withColumns(compset_kpi_columns()).withColumns(index_columns())


def reported_days(compset_reports: DataFrame, strict: bool = False) -> DataFrame:
    """Comp-set rows with ``business_date`` parsed from ``period``, measures kept."""
    extra = [c for c in ("_source_file", "_source_row") if c in compset_reports.columns]
    return compset_reports.select(
        "property_id", parse_period("period", strict).alias("business_date"), *MEASURES, *extra
    )


def first_per_day(days: DataFrame) -> DataFrame:
    """One row per property and day; the first in export order when a day repeats.

    Uses a grouped ``min`` of ``(file, row, measures)``, which is partially
    aggregated and needs no sort of a whole property.
    """
    order = [c for c in ("_source_file", "_source_row") if c in days.columns]
    first = F.min(F.struct(*order, *MEASURES)).alias("_first")
    return days.groupBy("property_id", "business_date").agg(first).select(
        "property_id", "business_date", *[F.col(f"_first.{m}").alias(m) for m in MEASURES]
    )


def backfill_from_next_year(days: DataFrame, full_start: str) -> DataFrame:
    """Rows for each property's leading gap, copied from the same day one year later.

    For a property whose first reported day ``F`` is after ``full_start``, every day
    ``d`` in ``[full_start, F)`` takes the row of ``d`` plus one year (Feb 29 maps
    to Feb 28).  Days without such a row get nothing; copies are not copied again.
    Returns only the added rows, with ``source_date`` the copied day.

    The gap spine is at most one row per calendar day and property, and the copy is
    an equi-join on ``(property_id, source_date)``.
    """
    unique = first_per_day(days.filter(F.col("business_date").isNotNull()))
    start = F.lit(full_start).cast("date")
    firsts = unique.groupBy("property_id").agg(F.min("business_date").alias("_first"))
    gaps = firsts.filter(F.col("_first") > start).select(
        "property_id", F.explode(day_range(start, F.date_sub("_first", 1))).alias("business_date")
    ).withColumn("source_date", F.add_months("business_date", 12))
    source = unique.withColumnRenamed("business_date", "source_date")
    return gaps.join(source, ["property_id", "source_date"], "inner").select(
        "property_id", "business_date", "source_date", *MEASURES
    )


def clean_compset(compset_reports: DataFrame, full_start: str) -> DataFrame:
    """Daily benchmark per property with KPIs, indices and the leading gap filled.

    Periods are validated: one that parses in none of the accepted layouts fails
    the job.
    """
    days = reported_days(compset_reports, strict=True)
    unique = first_per_day(days)
    filled = backfill_from_next_year(days, full_start).drop("source_date")
    return with_compset_metrics(unique.unionByName(filled)).select(
        "property_id", "business_date", *MEASURES, *KPI_COLUMNS, *INDEX_COLUMNS
    )


def compset_kpis(compset_reports: DataFrame) -> DataFrame:
    """Own and comp-set occupancy, ADR and RevPAR per reported row."""
    return reported_days(compset_reports).withColumns(compset_kpi_columns()).select(
        "property_id", "business_date", *KPI_COLUMNS
    )


def market_indices(compset_reports: DataFrame) -> DataFrame:
    """MPI, ARI and RGI per reported row, from the rounded KPIs."""
    return with_compset_metrics(reported_days(compset_reports)).select(
        "property_id", "business_date", *INDEX_COLUMNS
    )


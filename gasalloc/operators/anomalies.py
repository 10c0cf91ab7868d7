"""Find point-days whose volume could not be computed and calculate a run's anomaly KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gasalloc.functions.volumes import total
from gasalloc.operators.allocation import DETAIL_COLUMNS, Allocation


def find_anomalies(days: DataFrame) -> DataFrame:
    """Return the point-days with a null volume or factor, including their ``month``."""
    return days.where("smc IS NULL OR wkr IS NULL").selectExpr(*DETAIL_COLUMNS, "month")


def anomalous_months(allocation: Allocation) -> DataFrame:
    """Return the monthly rows with at least one anomaly; see ``Allocation.months``."""
    return allocation.months().where("anomaly_rows > 0")


def anomaly_kpis(anomalies: DataFrame) -> DataFrame:
    """Compute monthly counts of anomalous rows and points, and those points' total annual volume.

    Each point is counted once per month, using the mean annual volume of its anomalous rows. Accepts
    either monthly rows from :func:`anomalous_months` or point-days from :func:`find_anomalies`.
    """
    weight = "anomaly_rows" if "anomaly_rows" in anomalies.columns else "1L"
    per_point = anomalies.groupBy("month", "point_id").agg(
        expr(f"sum({weight}) AS anomaly_rows"),
        expr(
            f"sum(annual_volume * {weight}) / sum(IF(annual_volume IS NULL, NULL, {weight})) AS anomalous_volume"
        ),
    )
    return per_point.groupBy("month").agg(
        total("anomaly_rows"),
        expr("count(*) AS anomalous_points"),
        total("anomalous_volume"),
    )


def run_anomaly_total(kpis: DataFrame) -> DataFrame:
    """Sum the monthly anomalous volumes into a single row, both unweighted and weighted by row count."""
    weighted = kpis.withColumn(
        "anomalous_volume_row_weighted", expr("anomalous_volume * anomaly_rows")
    )
    return weighted.agg(
        total("anomalous_volume"), total("anomalous_volume_row_weighted")
    )

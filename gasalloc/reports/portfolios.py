"""Reports on seller portfolios and points switching between sellers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, struct

from gasalloc.execution import checkpoint, pin
from gasalloc.functions.days import month_label
from gasalloc.functions.volumes import total
from gasalloc.operators.intervals import (
    active_in_period,
    clip_to_window,
    fill_missing_days,
    count_interval_boundaries,
    merge_intervals,
    point_timelines,
)
from gasalloc.periods import Period


def aggregate_seller_switches(points: DataFrame) -> DataFrame:
    """Count seller switches and sum their annual volume per month and pair of sellers."""
    starts = (
        point_timelines(points)
        .groupBy("point_id", "valid_from")
        .agg(expr("max(struct(valid_to, vat_id, annual_volume)) AS kept"))
        .selectExpr(
            "point_id", "valid_from", "kept.vat_id AS to_vat_id", "kept.annual_volume"
        )
    )
    return (
        starts.withColumn(
            "from_vat_id",
            lag("to_vat_id").over(Window.partitionBy("point_id").orderBy("valid_from")),
        )
        .where("from_vat_id != to_vat_id")
        .groupBy(month_label("valid_from").alias("month"), "from_vat_id", "to_vat_id")
        .agg(expr("count(*) AS switches"), total("annual_volume"))
    )


def compute_daily_portfolios(points: DataFrame, window: Period) -> DataFrame:
    """Count the points supplied, gained and lost per seller and day.

    Counts only the starts and ends of supply intervals, then derives the daily totals with
    a running sum to avoid exploding the data into one row per point and day.
    """
    padded_window = Period(window.start - timedelta(days=1), window.end)
    supply_intervals = merge_intervals(
        clip_to_window(point_timelines(points), padded_window), ["point_id", "vat_id"]
    )
    by_seller = Window.partitionBy("vat_id")
    return (
        fill_missing_days(
            count_interval_boundaries(supply_intervals, ["vat_id"]),
            ["vat_id"],
            padded_window,
        )
        .fillna({"opened": 0, "closed": 0})
        .withColumn(
            "points", F.sum(expr("opened - closed")).over(by_seller.orderBy("gas_day"))
        )
        .where(window.contains("gas_day"))
        .withColumn("most_points", F.max("points").over(by_seller))
        .where("most_points > 0")
        .selectExpr("vat_id", "gas_day", "points", "opened AS gained", "closed AS lost")
    )


def count_monthly_transitions(
    points: DataFrame, observation_period: Period
) -> DataFrame:
    """Count point transitions from seller ``source`` to seller ``target`` between consecutive month starts.

    Either seller is null if the point had none. The ``closing`` rows have no target: they
    count each seller's points at the last month start.
    """
    month_starts = [period.start for period in observation_period.months()]
    seller_exprs = ", ".join(
        f"max(holder) FILTER (WHERE DATE '{day}' BETWEEN valid_from AND valid_to).vat_id"
        for day in month_starts
    )
    return (
        active_in_period(point_timelines(points), observation_period)
        .withColumn("holder", struct("valid_from", "vat_id"))
        .groupBy("point_id")
        .agg(expr(f"array({seller_exprs}) AS sellers"))
        .selectExpr("sellers", "posexplode(sellers) AS (index, source)")
        .groupBy(
            "source",
            expr("get(sellers, index + 1) AS target"),
            expr(f"index = {len(month_starts) - 1} AS closing"),
        )
        .agg(expr("count(*) AS points"))
    )


def project_portfolios(
    points: DataFrame, observation_period: Period, num_months: int
) -> DataFrame:
    """Project each seller's point count over ``num_months`` months, assuming the observed switching rates hold.

    Each iteration multiplies by the sparse transition matrix using a join and a sum. It advances all
    earlier steps at once, so the query plan grows by one join per step and no subplan is evaluated twice.
    """
    transitions = checkpoint(
        count_monthly_transitions(points, observation_period).where(
            "source IS NOT NULL"
        )
    )
    sellers = checkpoint(
        transitions.groupBy("source").agg(
            expr("sum(IF(target IS NULL, 0, points)) AS observed"),
            expr("sum(IF(closing, points, 0D)) AS step_0"),
        )
    )
    # Add a self-transition for every seller, with rate 1 if no retention or outgoing switch was observed.
    self_rates = sellers.selectExpr(
        "source", "source AS target", "IF(observed = 0, 1D, 0D) AS rate"
    )
    observed_rates = (
        transitions.where("target IS NOT NULL")
        .join(sellers, "source")
        .selectExpr("source", "target", "points / observed AS rate")
    )
    rates = pin(
        observed_rates.unionByName(self_rates).join(
            sellers.selectExpr("source AS target", "step_0 AS start"), "target"
        )
    )

    projection = sellers.select("source", "step_0")
    for horizon in range(1, num_months + 1):
        next_step_exprs = (
            expr(f"sum(step_{step} * rate) AS step_{step + 1}")
            for step in range(horizon)
        )
        projection = (
            projection.join(rates.for_join(), "source")
            .groupBy(col("target").alias("source"))
            .agg(expr("max(start) AS step_0"), *next_step_exprs)
        )
    step_columns = ", ".join(f"step_{step}" for step in range(num_months + 1))
    return projection.selectExpr(
        "source AS vat_id",
        f"posexplode(array({step_columns})) AS (step, expected_points)",
    )

"""Estimate an annual volume from a point's profile and metering class.

The model is the median log volume at four grouping levels. Medians are robust to unit errors.
Prediction runs from the coarsest level to the finest, weighting each median by its row count and
shrinking it towards the previous estimate, so rare and unseen combinations need no special case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, struct, to_json

from gasalloc.execution import prepare_lookup

_GROUPING_LEVELS = ((), ("treatment",), ("profile",), ("profile", "treatment"))
_BINS_PER_LOG_UNIT = 100
# Weight of the coarser estimate, as a pseudo-count of rows.
_PRIOR_ROWS = 1


def _group_key(features: tuple[str, ...]) -> Column:
    return to_json(struct(lit(",".join(features)).alias("level"), *features))


def fit(training: DataFrame) -> DataFrame:
    """Compute the row count (``rows``) and histogram-based median ``log_volume`` of each group (``cell``)."""
    return (
        training.groupBy(
            *_GROUPING_LEVELS[-1],
            expr(f"floor(ln(annual_volume) * {_BINS_PER_LOG_UNIT}) AS bin"),
        )
        .agg(expr("count(*) AS rows"))
        .withColumn("cell", explode(array(*map(_group_key, _GROUPING_LEVELS))))
        .groupBy("cell")
        .agg(
            expr("sum(rows) AS rows"),
            expr(f"percentile(bin, 0.5, rows) / {_BINS_PER_LOG_UNIT} AS log_volume"),
        )
    )


def predict(points: DataFrame, model: DataFrame) -> DataFrame:
    """Add a positive ``predicted_volume`` to every row."""
    group_stats = prepare_lookup(model)
    [(global_median,)] = (
        model.where(col("cell") == _group_key(_GROUPING_LEVELS[0]))
        .selectExpr("coalesce(max(log_volume), 0)")
        .collect()
    )
    smoothed_estimate = expr(
        f"coalesce((rows * log_volume + {_PRIOR_ROWS} * estimate) / (rows + {_PRIOR_ROWS}), estimate)"
    )
    scored = points.withColumn("estimate", lit(global_median))
    for level in _GROUPING_LEVELS[1:]:
        scored = scored.withColumn("cell", _group_key(level)).join(
            group_stats, "cell", "left"
        )
        scored = scored.select(*points.columns, smoothed_estimate.alias("estimate"))
    return scored.selectExpr(*points.columns, "exp(estimate) AS predicted_volume")

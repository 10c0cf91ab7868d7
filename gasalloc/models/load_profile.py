"""Predict a load profile from a point's size, metering class and station using naive Bayes.

Size and metering class indicate the type of gas usage, and the station indicates the climate.
Each feature's distribution over profiles is smoothed towards the prior. Unseen feature-profile
pairs then contribute nothing to the score, so the model is a sparse table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gasalloc.execution import checkpoint, prepare_lookup

_BINS_PER_LOG_UNIT = 4
# Pseudo-count, in rows, for smoothing each feature towards the prior distribution.
_SMOOTHING_ROWS = 2
_PRIOR_FEATURE = "prior"
_FEATURE_EXPRESSIONS = {
    "size_feature": f"concat_ws(':', 'size', floor(ln(annual_volume) * {_BINS_PER_LOG_UNIT}), 'metered', treatment)",
    "station_feature": "concat_ws(':', 'station', station)",
}
_EXPLODE_FEATURES_SQL = (
    f"explode(array('{_PRIOR_FEATURE}', {', '.join(_FEATURE_EXPRESSIONS)})) AS feature"
)


def _with_features(points: DataFrame) -> DataFrame:
    return points.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _FEATURE_EXPRESSIONS.items())
    )


def fit(training: DataFrame) -> DataFrame:
    """Compute the log-score contribution (``evidence``) of each observed ``feature`` and profile pair."""
    exploded = (
        _with_features(training)
        .groupBy("profile", *_FEATURE_EXPRESSIONS)
        .count()
        .selectExpr("*", _EXPLODE_FEATURES_SQL)
    )
    counts = checkpoint(
        exploded.groupBy("feature", "profile").agg(F.sum("count").alias("rows"))
    )
    probability = col("rows") / F.sum("rows").over(Window.partitionBy("feature"))
    priors = counts.where(col("feature") == _PRIOR_FEATURE).select(
        "profile", probability.alias("prior")
    )
    evidence_sql = f"IF(feature = '{_PRIOR_FEATURE}', ln(prior), log1p(rows / ({_SMOOTHING_ROWS} * prior)))"
    return counts.join(priors, "profile").selectExpr(
        "feature", "profile", f"{evidence_sql} AS evidence"
    )


def predict(points: DataFrame, model: DataFrame) -> DataFrame:
    """Add the most likely ``predicted_profile``; each distinct combination of features is scored once."""
    featurized = _with_features(points)
    predictions = (
        featurized.select(*_FEATURE_EXPRESSIONS)
        .distinct()
        .selectExpr("*", _EXPLODE_FEATURES_SQL)
        .join(prepare_lookup(model), "feature")
        .groupBy(*_FEATURE_EXPRESSIONS, "profile")
        .agg(F.expr("round(sum(evidence), 9) AS score"))
        .groupBy(*_FEATURE_EXPRESSIONS)
        .agg(F.expr("max(struct(score, profile)).profile AS predicted_profile"))
    )
    return featurized.join(
        prepare_lookup(predictions), list(_FEATURE_EXPRESSIONS), "left"
    ).select(*points.columns, "predicted_profile")

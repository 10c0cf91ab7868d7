"""Estimate missing weather factors as a zone effect plus a day effect, fitted by least squares.

At the optimum, a day's effect is the mean of its observations minus their zone effects. Substituting
this leaves one linear equation per climate zone. The conjugate gradient method solves the system in
about one iteration per zone, usually far fewer. Each iteration is one aggregation over the
observations and collects only one value per zone to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_set,
    expr,
    get,
    isnan,
    lit,
    when,
)

from gasalloc.execution import pin

# Convergence tolerance, relative to the initial residual.
_TOLERANCE = 1e-13
_STEPS_PER_ZONE = 10


def estimate_missing(observations: DataFrame) -> DataFrame:
    """Return an ``estimated_wkr`` for each missing combination of an observed zone and an observed day.

    ``observations`` has one ``wkr`` per zone and day. The estimate is null if the zone and day are in
    different connected components, because their offset is then unidentifiable. It is also null if
    their component contains an infinite observation, because no best fit exists.
    """
    observations = pin(observations.select("zone", "gas_day", "wkr")).rows
    zones = sorted(row.zone for row in observations.select("zone").distinct().collect())
    if not zones:
        return observations.withColumnRenamed("wkr", "estimated_wkr")

    indexed = observations.withColumn(
        "index", (array_position(lit(zones), col("zone")) - 1).cast("int")
    )
    components = _find_connected_components(indexed, len(zones))
    zone_effect = _lookup_zone_value(_fit_zone_effects(indexed, components))
    component = _lookup_zone_value(components)

    day_effects = indexed.groupBy("gas_day").agg(
        avg(col("wkr") - zone_effect).alias("day_effect"),
        F.min(component).alias("day_group"),
        collect_set("index").alias("observed"),
    )
    missing = day_effects.withColumn(
        "index", expr(f"explode(array_except(sequence(0, {len(zones) - 1}), observed))")
    )
    estimate = when(
        (component == col("day_group")) & ~isnan(zone_effect),
        zone_effect + col("day_effect"),
    )
    return missing.select(
        get(lit(zones), "index").alias("zone"),
        "gas_day",
        estimate.alias("estimated_wkr"),
    )


def _lookup_zone_value(values: np.ndarray) -> Column:
    return get(lit(values.tolist()), "index")


def _aggregate_by_zone(
    indexed: DataFrame, value: Column, agg_func: Callable[[str], Column]
) -> np.ndarray:
    rows = (
        indexed.withColumn("value", value)
        .groupBy("index")
        .agg(agg_func("value"))
        .collect()
    )
    return np.array([aggregate for _, aggregate in sorted(rows)])


def _find_connected_components(indexed: DataFrame, n_zones: int) -> np.ndarray:
    """Label each zone with the lowest index in its component, where zones are connected by shared days."""
    components = np.arange(n_zones)
    while True:
        min_labels = _aggregate_by_zone(
            indexed,
            F.min(_lookup_zone_value(components)).over(Window.partitionBy("gas_day")),
            F.min,
        )
        if np.array_equal(min_labels, components):
            return components
        components = min_labels[min_labels]


def _fit_zone_effects(indexed: DataFrame, components: np.ndarray) -> np.ndarray:
    """Solve for the effects that reproduce each zone's total observed deviation from the daily means.

    Each connected component has its own step size, so its values cannot affect other components.
    A component with an infinite observation has no best fit, and its effects are NaN.
    """

    def sum_by_component(values: np.ndarray) -> np.ndarray:
        return np.bincount(components, values)[components]

    def masked_divide(
        numerators: np.ndarray, denominators: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        return np.divide(
            numerators, denominators, out=np.zeros(len(components)), where=mask
        )

    def sum_daily_deviations(value: Column) -> np.ndarray:
        sums = _aggregate_by_zone(
            indexed, value - avg(value).over(Window.partitionBy("gas_day")), F.sum
        )
        # Each component should sum to zero; subtracting the rounding error keeps the solver stable.
        return sums - sum_by_component(sums) / sum_by_component(
            np.ones(len(components))
        )

    rhs = sum_daily_deviations(col("wkr"))
    scale = np.maximum(sum_by_component(np.abs(rhs)), 1.0)
    effects = np.zeros(len(components))
    direction = residual = masked_divide(rhs, scale, np.isfinite(scale))
    squared_norm = sum_by_component(residual**2)
    for _ in range(_STEPS_PER_ZONE * len(components)):
        unconverged = ~(squared_norm <= _TOLERANCE**2)
        if not unconverged.any():
            return effects * np.where(np.isfinite(scale), scale, np.nan)
        matvec = sum_daily_deviations(_lookup_zone_value(direction))
        step_size = masked_divide(
            squared_norm, sum_by_component(direction * matvec), unconverged
        )
        effects = effects + step_size * direction
        residual = residual - step_size * matvec
        squared_norm, previous_squared_norm = (
            sum_by_component(residual**2),
            squared_norm,
        )
        direction = (
            residual
            + masked_divide(squared_norm, previous_squared_norm, unconverged)
            * direction
        )
    raise ArithmeticError("the least-squares fit of the zone effects does not converge")

"""Daily aggregates published by a run.

``annual_volume`` and the coefficients are semi-additive: they are summed across points within
a day, but repeat every day, so they must not be summed across days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gasalloc.execution import materialize_to_parquet
from gasalloc.functions.volumes import total
from gasalloc.operators.allocation import Allocation, pool
from gasalloc.operators.intervals import clip_to_window

SNAPSHOT_MEASURES = ("smc", "smc_no_wkr", "k", "k_no_wkr", "annual_volume")
MEASURES = (*SNAPSHOT_MEASURES, "c_const", "c_wkr")

_DAY_FACTOR_COLUMNS = ("gas_day", "year_month", "wkr")
COMPANY_KEY = ("company", "treatment_group", "usage_type", *_DAY_FACTOR_COLUMNS)
STATION_KEY = ("company", "treatment", "usage_type", "station", *_DAY_FACTOR_COLUMNS)
SELLER_PROFILE_KEY = (
    "treatment",
    "profile",
    "company",
    "vat_id",
    "station",
    *_DAY_FACTOR_COLUMNS,
)


def sum_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Sum the measures by ``keys``. Accepts point-days, pools or previously aggregated rows."""
    return df.groupBy(*keys).agg(*map(total, measures))


def materialize_shared_pools(allocation: Allocation) -> Allocation:
    """Pre-aggregate and materialize the registry at the coarsest grain that all three aggregates can reuse."""
    keys = ["company", "vat_id", "treatment", "treatment_group", "station", "profile"]
    return allocation.of(
        materialize_to_parquet(
            pool(clip_to_window(allocation.points, allocation.window), keys), "pools"
        )
    )


def aggregate_by_company(allocation: Allocation) -> DataFrame:
    """Compute daily totals by company class, treatment group and usage type.

    Rows with a null factor or treatment group are excluded.
    """
    pooled = allocation.where("treatment_group IS NOT NULL").pooled(
        "company", "treatment_group", per_factor=True
    )
    return sum_measures(pooled.where("wkr IS NOT NULL"), COMPANY_KEY)


def aggregate_by_station(allocation: Allocation, per_company: bool = True) -> DataFrame:
    """Compute daily totals by station, treatment and usage type, optionally per company class."""
    keys = STATION_KEY if per_company else STATION_KEY[1:]
    pooled = allocation.pooled(
        *(name for name in keys if name in allocation.points.columns), per_factor=True
    )
    return sum_measures(pooled.where("wkr IS NOT NULL"), keys)


def aggregate_by_seller_profile(allocation: Allocation) -> DataFrame:
    """Compute daily totals by seller, station, profile and treatment, the finest-grained aggregate."""
    pooled = allocation.pooled(
        "treatment",
        "profile",
        "company",
        "vat_id",
        "station",
        per_factor=True,
        for_files=True,
    )
    return sum_measures(pooled.where("wkr IS NOT NULL"), SELLER_PROFILE_KEY)


def aggregate_snapshot(allocation: Allocation) -> DataFrame:
    """Compute the single aggregate published by a snapshot run.

    The factor is not a grouping key, so rows without one still contribute to weather-independent measures.
    """
    keys = ("company", "treatment_group", "usage_type", "gas_day")
    totals = sum_measures(
        allocation.pooled("company", "treatment_group"),
        (*keys, "month"),
        SNAPSHOT_MEASURES,
    )
    return totals.selectExpr(*keys, *SNAPSHOT_MEASURES, "month")

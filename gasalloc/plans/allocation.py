"""Jobs that each publish one allocation output, using the best available weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gasalloc.operators import aggregates
from gasalloc.periods import Period
from gasalloc.plans.defaults import WINDOW, destination
from gasalloc.runs.allocation import OUTPUTS
from gasalloc.runs.loading import load_allocation, load_company_allocation
from gasalloc.sources.inputs import InputSource, Inputs
from gasalloc.sources.sinks import read_csv, write_csv


def _write_output(
    spark: SparkSession,
    data: InputSource,
    window: Period,
    output: str | None,
    name: str,
) -> DataFrame:
    dataset = OUTPUTS[name]
    allocation = load_company_allocation(Inputs.of(spark, data), window)
    df = dataset.rows(allocation)
    path = destination(spark, output, name)
    write_csv(
        df,
        path,
        dataset.split_by,
        expected_rows=allocation.expected_rows() if dataset.bulky else 0,
    )
    # Expanding the registry again is several times cheaper than parsing the detail CSV files.
    return df if name == "detail" else read_csv(spark, path, df.schema)


def allocation_detail(
    spark: SparkSession,
    data: InputSource,
    window: Period = WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Write each point's volume on each of its valid days, partitioned by month, company and bucket."""
    return _write_output(spark, data, window, output, "detail")


def aggregate_by_company(
    spark: SparkSession,
    data: InputSource,
    window: Period = WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Write daily volume by company class, treatment group and usage type, partitioned by month."""
    return _write_output(spark, data, window, output, "by_company").drop("month")


def aggregate_by_station(
    spark: SparkSession,
    data: InputSource,
    window: Period = WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Write daily volume by station, treatment and usage type within each company class, partitioned by month."""
    return _write_output(spark, data, window, output, "by_station").drop("month")


def aggregate_by_station_merged(
    spark: SparkSession, data: InputSource, window: Period = WINDOW
) -> DataFrame:
    """Return network-level daily volume by station, treatment and usage type across all company classes."""
    allocation = load_allocation(Inputs.of(spark, data), window)
    return aggregates.aggregate_by_station(allocation, per_company=False)


def aggregate_by_seller_profile(
    spark: SparkSession,
    data: InputSource,
    window: Period = WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Write daily volume by seller, station, profile and treatment, partitioned by month."""
    return _write_output(spark, data, window, output, "by_seller_profile").drop("month")


def anomaly_detail(
    spark: SparkSession,
    data: InputSource,
    window: Period = WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Write the point-days whose volume could not be computed, partitioned by month."""
    return _write_output(spark, data, window, output, "anomalies").drop("month")

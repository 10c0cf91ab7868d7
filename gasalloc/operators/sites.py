"""Link recoded points: codes that share a meter, directly or transitively, belong to one site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from gasalloc.execution import measure, pin, materialize_to_parquet
from gasalloc.functions.codes import has_point_id
from gasalloc.operators.components import connected_components
from gasalloc.operators.skew import skew_join


def link_point_codes(readings: DataFrame) -> DataFrame:
    """Return one row per ``point_id`` with its site's smallest code, code count and meter count.

    Each of a meter's codes is linked to its smallest one, giving a star graph instead of all pairs.
    Only meters with several codes enter the graph, so it is far smaller than the registry.
    """
    readings = readings.where(has_point_id())
    meters = materialize_to_parquet(
        readings.where("meter IS NOT NULL")
        .groupBy("meter")
        .agg(
            expr("min(point_id) AS anchor"),
            expr("min(point_id) != max(point_id) AS shared"),
        ),
        "meters",
    )
    edges = skew_join(readings, measure(meters.where("shared")), ["meter"]).selectExpr(
        "point_id AS a", "anchor AS b"
    )
    components = pin(
        connected_components(edges).selectExpr("node AS point_id", "component")
    )

    # Attribute each meter to its smallest code so that it is counted once per site.
    meter_counts = meters.selectExpr("anchor AS point_id", "1L AS meters")
    members = components.rows.withColumn("codes", lit(1)).unionByName(
        skew_join(meter_counts, components, ["point_id"]), allowMissingColumns=True
    )
    sites = members.groupBy("component").agg(
        F.min("point_id").alias("site_id"),
        F.sum("codes").alias("site_codes"),
        F.sum("meters").alias("site_meters"),
    )
    point_sites = skew_join(components.rows, pin(sites), ["component"])
    codes = readings.selectExpr("point_id", "0L AS meters").unionByName(meter_counts)
    return (
        codes.groupBy("point_id")
        .agg(F.sum("meters").alias("meters"))
        .join(point_sites, "point_id", "left")
        .selectExpr(
            "point_id",
            "coalesce(site_id, point_id) AS site_id",
            "coalesce(site_codes, 1L) AS site_codes",
            "coalesce(site_meters, meters) AS site_meters",
        )
    )

"""DuckDB reference queries for the jobs in ``allocation``."""

from gasalloc.plans import common_sql as sql

_DETAIL = "company, vat_id, treatment, usage_type, profile, zone, station, point_id, gas_day, wkr, smc, annual_volume"


def _aggregate_sql(point_days: str, group_by: str, condition: str = "true") -> str:
    return f"""
        SELECT {group_by}, gas_day, year_month, wkr,
               {sql.sums("smc", "smc_no_wkr", "k", "k_no_wkr", "annual_volume", "c_const", "c_wkr")}
        FROM ({point_days}) WHERE wkr IS NOT NULL AND {condition} GROUP BY ALL"""


def build_output_queries(point_days: str) -> dict[str, str]:
    """Build the queries for a run's five outputs from the given point-day query."""
    return {
        "detail": f"SELECT {_DETAIL}, bucket, month FROM ({point_days})",
        "by_company": _aggregate_sql(
            point_days,
            "company, treatment_group, usage_type",
            "treatment_group IS NOT NULL",
        ),
        "by_station": _aggregate_sql(
            point_days, "company, treatment, usage_type, station"
        ),
        "by_seller_profile": _aggregate_sql(
            point_days, "treatment, profile, company, vat_id, station"
        ),
        "anomalies": f"SELECT {_DETAIL} FROM ({point_days}) WHERE smc IS NULL OR wkr IS NULL",
    }


_OUTPUTS = build_output_queries(sql.POINT_DAYS)

ALLOCATION_DETAIL = _OUTPUTS["detail"]
AGGREGATE_BY_COMPANY = _OUTPUTS["by_company"]
AGGREGATE_BY_STATION = _OUTPUTS["by_station"]
AGGREGATE_BY_STATION_MERGED = _aggregate_sql(
    sql.POINT_DAYS, "treatment, usage_type, station"
)
AGGREGATE_BY_SELLER_PROFILE = _OUTPUTS["by_seller_profile"]
ANOMALY_DETAIL = _OUTPUTS["anomalies"]

"""DuckDB reference queries for the jobs in ``registry``."""

from gasalloc.plans import common_sql as sql

_ATTRIBUTES = ("station", "vat_id", "treatment", "profile", "annual_volume")
_VERSION_COLUMNS = ", ".join(_ATTRIBUTES)

REGISTRY_FIELD_AUDIT = f"""
    SELECT source, vat_id, count(*) AS row_count, count(*) FILTER (NOT {sql.HAS_ID}) AS no_point_id,
           count(*) - count(station) AS no_station, count(*) FILTER (treatment NOT IN ('Y', 'M', 'G')) AS odd_treatment,
           count(*) - count(annual_volume) AS no_volume, count(*) FILTER (annual_volume <= 0) AS low_volume,
           count(*) - count(*) FILTER (valid_from <= valid_to) AS bad_validity,
           count(*) - count(DISTINCT ({sql.REGISTRY_COLUMNS})) AS repeats
    FROM (SELECT 'primary' AS source, * FROM ({sql.POINTS}) UNION ALL SELECT 'fallback', * FROM ({sql.FALLBACK_POINTS}))
    GROUP BY ALL"""

PROFILE_YEAR_CHECK = f"""
    SELECT *, missing_days = 0 AND repeated_days = 0 AND null_rows = 0 AND abs(total_percent - 100) <= 0.01 AS sound,
           (SELECT count(*) FROM ({sql.POINTS}) p WHERE p.profile = checked.profile) AS registry_rows
    FROM (SELECT profile, 366 - count(DISTINCT gas_day) AS missing_days,
                 count(DISTINCT gas_day) FILTER (day_rows > 1) AS repeated_days,
                 count(*) FILTER (c_wkr IS NULL OR c_const IS NULL) AS null_rows,
                 coalesce(sum(c_wkr + c_const), 0) AS total_percent
          FROM (SELECT *, count(*) OVER (PARTITION BY profile, gas_day) AS day_rows FROM ({sql.PROFILES}))
          WHERE profile IS NOT NULL AND gas_day BETWEEN {sql.GAS_YEAR[0]} AND {sql.GAS_YEAR[1]}
          GROUP BY ALL) checked"""


def unallocated_rows_sql(points_query: str, columns: str) -> str:
    return f"""
        WITH profiles AS ({sql.PROFILES})
        SELECT * FROM (
            SELECT {columns},
                   CASE WHEN valid_from IS NULL OR valid_to IS NULL THEN 'no_validity'
                        WHEN valid_from > valid_to THEN 'reversed'
                        WHEN valid_to < {sql.WINDOW[0]} OR valid_from > {sql.WINDOW[1]} THEN NULL
                        WHEN profile IS NULL THEN 'no_profile'
                        WHEN NOT EXISTS (FROM profiles f WHERE f.profile = p.profile) THEN 'unknown_profile'
                        WHEN NOT EXISTS (FROM profiles f WHERE f.profile = p.profile
                                         AND gas_day BETWEEN valid_from AND valid_to
                                         AND gas_day BETWEEN {sql.WINDOW[0]} AND {sql.WINDOW[1]})
                             THEN 'no_profile_days' END AS reason
            FROM ({points_query}) p)
        WHERE reason IS NOT NULL"""


UNALLOCATED_POINTS = unallocated_rows_sql(sql.POINTS, sql.REGISTRY_COLUMNS)

ANNUAL_VOLUME_OUTLIERS = f"""
    WITH centred AS (
        SELECT *, median(ln(annual_volume)) OVER (PARTITION BY profile) AS centre
        FROM ({sql.POINTS}) WHERE profile IS NOT NULL AND annual_volume > 0 AND isfinite(annual_volume)
        QUALIFY count(*) OVER (PARTITION BY profile) >= 20),
    spread AS (SELECT *, median(abs(ln(annual_volume) - centre)) OVER (PARTITION BY profile) AS deviation FROM centred)
    SELECT point_id, vat_id, profile, valid_from, annual_volume, exp(centre) AS typical_volume,
           (ln(annual_volume) - centre) / (1.4826 * deviation) AS score
    FROM spread WHERE deviation > 0 AND abs(score) > 3.5"""


def _coverage_intervals(key_columns: str) -> str:
    """Build a query that splits each key's timeline at interval boundaries; ``depth`` counts the active rows."""
    return f"""
        WITH keyed AS (SELECT *, struct_pack({key_columns}) AS owner FROM ({sql.TIMELINES})),
        ends AS (SELECT DISTINCT owner, unnest([valid_from, valid_to + 1]) AS first_day FROM keyed)
        SELECT e.owner, first_day, lead(first_day) OVER (PARTITION BY e.owner ORDER BY first_day) - 1 AS last_day,
               count(valid_from) AS depth, count(*) FILTER (valid_from = first_day) AS starting,
               max(vat_id) AS seller
        FROM ends e LEFT JOIN keyed k
          ON k.owner IS NOT DISTINCT FROM e.owner AND first_day BETWEEN valid_from AND valid_to
        GROUP BY e.owner, first_day"""


def _runs_with_min_depth(key_columns: str, min_depth: int) -> str:
    return f"""
        SELECT *, count(*) FILTER (depth < {min_depth}) OVER (PARTITION BY owner ORDER BY first_day) AS run
        FROM ({_coverage_intervals(key_columns)}) QUALIFY depth >= {min_depth}"""


REGISTRY_OVERLAPS = f"""
    SELECT owner.point_id AS point_id, min(first_day) AS overlap_from, max(last_day) AS overlap_to,
           max(depth) AS max_depth
    FROM ({_runs_with_min_depth("point_id", 2)}) GROUP BY owner, run"""

REGISTRY_GAPS = f"""
    SELECT owner.point_id AS point_id, first_day AS gap_from, last_day AS gap_to,
           (last_day - first_day + 1)::INT AS days,
           lag(seller) OVER by_day AS vat_before, lead(seller) OVER by_day AS vat_after
    FROM ({_coverage_intervals("point_id")})
    WINDOW by_day AS (PARTITION BY owner ORDER BY first_day) QUALIFY depth = 0 AND last_day IS NOT NULL"""

REGISTRY_COMPACTION = f"""
    SELECT owner.*, valid_from, valid_to, merged_rows
    FROM (SELECT owner, min(first_day) AS valid_from, max(last_day) AS valid_to, sum(starting)::BIGINT AS merged_rows
          FROM ({_runs_with_min_depth(f"point_id, {_VERSION_COLUMNS}", 1)}) GROUP BY owner, run)"""


def _versions_as_of(points_query: str, as_of_date: str) -> str:
    return f"""
        SELECT point_id, count(*) AS versions, any_value(struct_pack({_VERSION_COLUMNS})) AS content
        FROM (SELECT DISTINCT point_id, {_VERSION_COLUMNS} FROM ({points_query})
              WHERE {sql.HAS_ID} AND DATE '{as_of_date}' BETWEEN valid_from AND valid_to)
        GROUP BY ALL"""


_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN f.content.{name} IS DISTINCT FROM p.content.{name} THEN '{name}' END"
    for name in _ATTRIBUTES
)

REGISTRY_RECONCILIATION = f"""
    SELECT point_id,
           CASE WHEN p.versions IS NULL THEN 'only_fallback' WHEN f.versions IS NULL THEN 'only_primary'
                WHEN p.versions > 1 OR f.versions > 1 THEN 'ambiguous'
                WHEN concat_ws(',', {_CHANGED_COLUMNS}) = '' THEN 'same' ELSE 'changed' END AS status,
           CASE WHEN status = 'changed' THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_fields
    FROM ({_versions_as_of(sql.FALLBACK_POINTS, "2023-12-31")}) f
    FULL JOIN ({_versions_as_of(sql.POINTS, "2024-01-01")}) p USING (point_id)"""

RESOLVE_STATION_ALIASES = f"""
    WITH RECURSIVE listed AS (
        SELECT station, count(*) FILTER (station = physical_station) > 0 AS physical, min(physical_station) AS link,
               min(zone) FILTER (station = physical_station) AS zone
        FROM ({sql.STATIONS}) WHERE station IS NOT NULL GROUP BY ALL),
    walk(station, here, visited) AS (
        SELECT station, station, []::VARCHAR[] FROM listed
        UNION ALL
        SELECT w.station, l.link, list_append(visited, here) FROM walk w JOIN listed l ON l.station = w.here
        WHERE NOT physical AND NOT list_contains(visited, here)),
    ended AS (SELECT * FROM walk QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY station))
    SELECT e.station,
           CASE WHEN physical AND len(visited) = 0 THEN 'physical' WHEN physical THEN 'resolved'
                WHEN l.station IS NULL THEN 'dangling' ELSE 'loop' END AS status,
           CASE WHEN physical THEN here END AS physical_station, CASE WHEN physical THEN len(visited)::INT END AS hops,
           l.zone, (SELECT count(*) FROM ({sql.POINTS}) p WHERE p.station = e.station) AS registry_rows
    FROM ended e LEFT JOIN listed l ON l.station = e.here"""

LINKED_POINT_CODES = f"""
    WITH RECURSIVE readings AS (
        SELECT DISTINCT {sql.normalize_identifier("pdr", 14)} AS point_id, {sql.text("matricola")} AS meter
        FROM (SELECT pdr, matricola FROM delivery_points UNION ALL SELECT pdr, matricola FROM fallback_points)
        WHERE {sql.HAS_ID}),
    edges AS (
        SELECT unnest(['p' || point_id, 'm' || meter]) AS node, unnest(['m' || meter, 'p' || point_id]) AS neighbour
        FROM readings WHERE meter IS NOT NULL),
    labels(node, site_id) USING KEY (node) AS (
        SELECT DISTINCT 'p' || point_id, point_id FROM readings
        UNION ALL
        SELECT neighbour, min(l.site_id) FROM labels l JOIN edges e USING (node)
        LEFT JOIN recurring.labels known ON known.node = neighbour
        WHERE known.site_id IS NULL OR l.site_id < known.site_id GROUP BY neighbour),
    members AS (SELECT point_id, meter, site_id FROM readings JOIN labels ON node = 'p' || point_id)
    SELECT point_id, site_id, site_codes, site_meters
    FROM (SELECT DISTINCT point_id, site_id FROM members)
    JOIN (SELECT site_id, count(DISTINCT point_id) AS site_codes, count(DISTINCT meter) AS site_meters
          FROM members GROUP BY ALL) USING (site_id)"""

_YEAR = ("DATE '2024-01-01'", "DATE '2024-12-31'")
_NUMBERED_ROWS = f"SELECT *, row_number() OVER () AS row_no FROM ({sql.POINTS}) WHERE valid_from <= valid_to"

SPLIT_VALIDITY_BY_MONTH = f"""
    SELECT point_id, vat_id, valid_from, valid_to, month, greatest(valid_from, month_from) AS piece_from,
           least(valid_to, month_to) AS piece_to, (piece_to - piece_from + 1)::INT AS days,
           (count(*) OVER (PARTITION BY row_no))::INT AS months_touched
    FROM ({sql.join_overlapping_months(_NUMBERED_ROWS, _YEAR)})"""

SELLER_SWITCHES = f"""
    WITH kept AS (
        SELECT * FROM ({sql.TIMELINES})
        QUALIFY row_number() OVER (PARTITION BY point_id, valid_from
                                   ORDER BY valid_to DESC, vat_id DESC, annual_volume DESC NULLS LAST) = 1)
    SELECT strftime(valid_from, '%Y%m') AS month, from_vat_id, vat_id AS to_vat_id, count(*) AS switches,
           {sql.sums("annual_volume")}
    FROM (SELECT *, lag(vat_id) OVER (PARTITION BY point_id ORDER BY valid_from) AS from_vat_id FROM kept)
    WHERE from_vat_id <> vat_id GROUP BY ALL"""

_SUPPLIED_DAY = sql.unnest_date_range(
    f"greatest(valid_from, {_YEAR[0]} - 1)", f"least(valid_to, {_YEAR[1]})"
)

PORTFOLIO_BY_DAY = f"""
    WITH supplied AS (SELECT DISTINCT vat_id, point_id, {_SUPPLIED_DAY} AS gas_day FROM ({sql.TIMELINES})),
    compared AS (
        SELECT * FROM (SELECT *, true AS today FROM supplied)
        FULL JOIN (SELECT vat_id, point_id, gas_day + 1 AS gas_day, true AS yesterday FROM supplied)
             USING (vat_id, point_id, gas_day))
    SELECT vat_id, gas_day, count(today) AS points, count(today) FILTER (yesterday IS NULL) AS gained,
           count(yesterday) FILTER (today IS NULL) AS lost
    FROM (SELECT vat_id, {sql.unnest_date_range(*_YEAR)} AS gas_day
          FROM (SELECT DISTINCT vat_id FROM supplied WHERE gas_day >= {_YEAR[0]}))
    LEFT JOIN compared USING (vat_id, gas_day) GROUP BY ALL"""

PORTFOLIO_PROJECTION = f"""
    WITH RECURSIVE holders AS (
        SELECT point_id, number, vat_id
        FROM ({sql.TIMELINES})
        JOIN range(1, 10) months(number) ON make_date(2024, number, 1) BETWEEN valid_from AND valid_to
        QUALIFY row_number() OVER (PARTITION BY point_id, number ORDER BY valid_from DESC, vat_id DESC) = 1),
    rates AS (
        SELECT a.vat_id, b.vat_id AS successor, count(*) / sum(count(*)) OVER (PARTITION BY a.vat_id) AS rate
        FROM holders a JOIN holders b ON a.point_id = b.point_id AND b.number = a.number + 1 GROUP BY 1, 2),
    walk(vat_id, step, points) AS (
        SELECT vat_id, 0, count(*)::DOUBLE FROM holders WHERE number = 9 GROUP BY vat_id
        UNION ALL
        SELECT coalesce(successor, vat_id), step + 1, sum(points * coalesce(rate, 1))
        FROM walk LEFT JOIN rates USING (vat_id) WHERE step < 12 GROUP BY 1, 2)
    SELECT vat_id, step, coalesce(points, 0) AS expected_points
    FROM (SELECT vat_id, unnest(range(13))::INT AS step FROM (SELECT DISTINCT vat_id FROM holders))
    LEFT JOIN walk USING (vat_id, step)"""

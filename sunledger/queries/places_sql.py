"""DuckDB SQL equivalents of the `places` jobs. They use all-pairs comparisons, so they only suit small tables."""

from __future__ import annotations

from sunledger.queries.common_sql import (
    LIVE_DAYS,
    HAS_VALID_LOCATION,
    HAS_VALID_SIZE,
    trim,
)

_HAS_COORDINATES = "isfinite(latitude) AND isfinite(longitude)"
_DEFAULT_SOURCE = f"""CASE WHEN ({_HAS_COORDINATES}) IS NOT TRUE THEN NULL
    WHEN longitude > 17 AND longitude < 51 AND latitude > 68.6 THEN 'pvgis-sarah2'
    WHEN longitude > 65 AND longitude < 120 AND latitude > -35 THEN 'pvgis-sarah'
    ELSE 'pvgis-era5' END"""

ASSIGN_RADIATION_SOURCE = f"""
SELECT sid, {_DEFAULT_SOURCE} AS radiation_source,
    CASE WHEN ({_HAS_COORDINATES}) IS NOT TRUE THEN NULL
        WHEN longitude > 17 AND longitude < 51 AND latitude > -17.6 AND latitude < 51 THEN 'pvgis-sarah2'
        WHEN longitude > 65 AND longitude < 120 AND latitude > -35 THEN 'pvgis-sarah'
        WHEN longitude > -140 AND longitude < -35 AND latitude > -20 AND latitude < 60 THEN 'pvgis-nsrdb'
        ELSE 'pvgis-era5' END AS corrected_source
FROM solar_systems
"""


def _format_decimal(column: str) -> str:
    return f"rtrim(rtrim(TRY_CAST({column}::VARCHAR AS DECIMAL(38, 6))::VARCHAR, '0'), '.')"


PLAN_YIELD_REQUESTS = f"""
SELECT sid,
    CASE WHEN isfinite(inverter_size_w) AND inverter_size_w <> 0 THEN 'PVcalc' ELSE 'SHScalc' END AS endpoint,
    {_DEFAULT_SOURCE} AS radiation_source,
    CASE lower({trim("orientation")})
        WHEN 'south' THEN 0 WHEN 'south west' THEN 45 WHEN 'west' THEN 90 WHEN 'north west' THEN 135
        WHEN 'north' THEN 180 WHEN 'north east' THEN -135 WHEN 'east' THEN -90 WHEN 'south east' THEN -45
    END AS aspect,
    'https://yield.example/api/' || endpoint || '?lat=' || {_format_decimal("latitude")} || '&lon=' || {_format_decimal("longitude")}
        || '&peakpower=' || {_format_decimal("size_w")} || '&raddatabase=' || radiation_source
        || coalesce('&angle=' || {_format_decimal("tilt_deg")}, '') || coalesce('&aspect=' || aspect, '')
        || '&outputformat=json' AS url
FROM solar_systems
"""

_DISTANCES = f"""located AS (
    SELECT sid, radians(latitude) AS phi, radians(longitude) AS theta, CASE WHEN {HAS_VALID_SIZE} THEN size_w / 1000 END AS kw
    FROM solar_systems WHERE {HAS_VALID_LOCATION}
), distances AS (
    SELECT a.sid, b.sid AS neighbour_sid, round(2 * 6371000 * asin(least(1, sqrt(
        sin((a.phi - b.phi) / 2) ^ 2 + cos(a.phi) * cos(b.phi) * sin((a.theta - b.theta) / 2) ^ 2
    ))))::BIGINT AS distance_m
    FROM located AS a JOIN located AS b ON a.sid <> b.sid AND b.phi BETWEEN a.phi - 0.004 AND a.phi + 0.004
)"""

NEAREST_SYSTEMS = f"""
WITH {_DISTANCES}
SELECT sid, (row_number() OVER (PARTITION BY sid ORDER BY distance_m, neighbour_sid))::INTEGER AS position,
    neighbour_sid, distance_m
FROM distances WHERE distance_m <= 25000 QUALIFY position <= 5
"""

PEER_UNDERPERFORMANCE = f"""
WITH readings AS (
    SELECT sid, gen_date, (efficiency_kwh_per_kw::DECIMAL(30, 6) * 1000000)::BIGINT AS reading FROM {LIVE_DAYS}
    WHERE efficiency_kwh_per_kw >= 0
), compared AS (
    SELECT own.sid, own.gen_date, own.reading, median(peer.reading) AS usual
    FROM readings AS own JOIN ({NEAREST_SYSTEMS}) USING (sid)
    JOIN readings AS peer ON peer.sid = neighbour_sid AND peer.gen_date = own.gen_date
    GROUP BY ALL HAVING count(*) >= 2 AND usual > 0
)
SELECT sid, year(gen_date)::INTEGER AS gen_year, month(gen_date)::INTEGER AS gen_month, count(*) AS days_compared,
    count(*) FILTER (reading < usual / 2) AS low_days, sum(reading) / sum(usual) AS peer_ratio
FROM compared GROUP BY ALL
"""

SITE_CLUSTERS = f"""
WITH RECURSIVE {_DISTANCES}, links AS MATERIALIZED (
    SELECT sid, neighbour_sid FROM distances WHERE distance_m <= 2000
), reached AS (
    SELECT sid, sid AS source FROM located
    UNION SELECT neighbour_sid, source FROM reached JOIN links USING (sid) WHERE source < neighbour_sid
)
SELECT sid, cluster_sid, count(*) OVER members AS cluster_size, coalesce(sum(kw) OVER members, 0) AS cluster_kw
FROM (SELECT sid, min(source) AS cluster_sid FROM reached GROUP BY sid) JOIN located USING (sid)
WINDOW members AS (PARTITION BY cluster_sid)
"""

# A point is inside the convex hull unless a line through two vertices separates it from all the vertices.
# Coordinates are scaled to integers, which is exact for magnitudes of at least 2 ** -48 degrees.
MISPLACED_SYSTEMS = f"""
WITH located AS (
    SELECT sid, country_sid, floor(longitude)::INTEGER AS whole_x,
        (whole_x + 180) % 360 - 180 AS cell_x, floor(latitude)::INTEGER AS cell_y,
        (longitude * 2 ** 100)::HUGEINT AS x, (latitude * 2 ** 100)::HUGEINT AS y, (2 ** 100)::HUGEINT AS unit
    FROM solar_systems WHERE {HAS_VALID_LOCATION}
), cells AS (
    SELECT country_sid, cell_x, cell_y, count(*) AS n FROM located GROUP BY ALL
), countries AS (
    SELECT country_sid, first(cell_x ORDER BY n DESC, cell_x) - 180 AS west, sum(n) AS total FROM cells GROUP BY ALL
), corners AS MATERIALIZED (
    SELECT DISTINCT country_sid AS area, west, west + (cell_x - west + 720) % 360 + dx AS cx, cell_y + dy AS cy
    FROM cells JOIN countries USING (country_sid), (VALUES (-1), (2)) AS across(dx), (VALUES (-1), (2)) AS up(dy)
    WHERE n >= 3 AND 95 * total > 100 * (
        SELECT coalesce(sum(n), 0) FROM cells AS more WHERE more.country_sid = cells.country_sid AND more.n > cells.n)
), edges AS (
    SELECT area, a.west, a.cx, a.cy, b.cx - a.cx AS dx, b.cy - a.cy AS dy
    FROM corners AS a JOIN corners AS b USING (area) JOIN corners AS c USING (area)
    GROUP BY ALL HAVING min((b.cx - a.cx) * (c.cy - a.cy) - (b.cy - a.cy) * (c.cx - a.cx)) >= 0
), held AS (
    SELECT sid, area FROM located, edges GROUP BY ALL
    HAVING bool_and(dx * (y - cy * unit) >= dy * (x + (west + (cell_x - west + 720) % 360 - whole_x - cx) * unit))
)
SELECT sid, country_sid, CASE
        WHEN bool_or(area = country_sid) THEN 'inside'
        WHEN country_sid IN (SELECT area FROM corners) THEN 'outside'
        ELSE 'no_area' END AS status,
    count(*) FILTER (area <> country_sid) AS other_count, min(area) FILTER (area <> country_sid) AS other_country_sid
FROM located LEFT JOIN held USING (sid) GROUP BY sid, country_sid
"""

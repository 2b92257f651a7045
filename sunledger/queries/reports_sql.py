"""DuckDB SQL equivalents of the `reports` jobs."""

from __future__ import annotations

from sunledger.queries.common_sql import (
    LIVE_DAYS,
    LIVE_MONTHS,
    HAS_VALID_LOCATION,
    NUMBER_PATTERN,
    HAS_VALID_SIZE,
    normalize_category,
    day,
    cast_to_doubles,
    live,
    parse_power,
    trim,
)
from sunledger.queries.records_sql import UPSERTED_DAYS

_COUNTRY_JOIN = "LEFT JOIN (SELECT sid AS country_sid, country_name FROM countries) USING (country_sid)"
_YEAR_COLUMN = "year(gen_date)::INTEGER AS gen_year"
_YEAR_MONTH_COLUMNS = f"{_YEAR_COLUMN}, month(gen_date)::INTEGER AS gen_month"
_ROLLUP_AGGREGATES = """
    count(generated_kwh) AS day_count, sum(generated_kwh)::DOUBLE AS generated_kwh,
    sum(exported_kwh)::DOUBLE AS exported_kwh,
    sum(efficiency_kwh_per_kw)::DOUBLE / count(efficiency_kwh_per_kw) AS efficiency_kwh_per_kw,
    min(generated_kwh)::DOUBLE AS low_kwh, max(generated_kwh)::DOUBLE AS high_kwh,
    sum(generated_kwh)::DOUBLE / count(generated_kwh) AS average_kwh"""

ROLLUP_WEEKLY = f"""
SELECT sid, isoyear(gen_date)::INTEGER AS gen_year, week(gen_date)::INTEGER AS gen_week, {_ROLLUP_AGGREGATES}
FROM {LIVE_DAYS} GROUP BY ALL
"""

ROLLUP_MONTHLY = f"SELECT sid, {_YEAR_MONTH_COLUMNS}, {_ROLLUP_AGGREGATES} FROM {LIVE_DAYS} GROUP BY ALL"

ROLLUP_YEARLY = (
    f"SELECT sid, {_YEAR_COLUMN}, {_ROLLUP_AGGREGATES} FROM {LIVE_DAYS} GROUP BY ALL"
)

REFRESH_MONTHLY_ROLLUP = f"""
SELECT sid, {_YEAR_MONTH_COLUMNS}, {_ROLLUP_AGGREGATES}, bool_or(action <> 'kept') AS refreshed FROM {UPSERTED_DAYS} GROUP BY ALL
"""

ROLLING_GENERATION = f"""
SELECT sid, gen_date,
    (sum(generated_kwh) OVER (days RANGE INTERVAL 6 DAYS PRECEDING))::DOUBLE AS kwh_7d,
    (sum(generated_kwh) OVER (days RANGE INTERVAL 29 DAYS PRECEDING))::DOUBLE AS kwh_30d,
    count(generated_kwh) OVER (days RANGE INTERVAL 29 DAYS PRECEDING) AS days_30d,
    (sum(generated_kwh) OVER (PARTITION BY sid, year(gen_date) ORDER BY gen_date))::DOUBLE AS kwh_year_to_date,
    (sum(generated_kwh) OVER days)::DOUBLE AS kwh_to_date
FROM {LIVE_DAYS} WINDOW days AS (PARTITION BY sid ORDER BY gen_date)
"""

OUTAGE_RUNS = f"""
WITH days AS {LIVE_DAYS}, runs AS (
    SELECT sid, min(gen_date) AS start_date, max(gen_date) AS end_date, count(*)::INTEGER AS outage_days
    FROM (
        SELECT *, gen_date - (row_number() OVER (PARTITION BY sid ORDER BY gen_date))::INTEGER AS island
        FROM days WHERE generated_kwh = 0
    ) GROUP BY sid, island HAVING count(*) >= 3
)
SELECT sid, start_date, end_date, outage_days, max(gen_date) = end_date AS is_ongoing,
    outage_days * avg(generated_kwh::DOUBLE) FILTER (generated_kwh > 0 AND start_date - gen_date BETWEEN 1 AND 30)
        AS lost_kwh
FROM runs JOIN days USING (sid) GROUP BY sid, start_date, end_date, outage_days
"""

COUNTRY_MONTHLY_YIELD = f"""
SELECT country_sid, country_name, {_YEAR_MONTH_COLUMNS}, count(DISTINCT sid) AS system_count, count(*) AS system_days,
    sum(generated_kwh)::DOUBLE AS generated_kwh, sum(kw) FILTER (day_no = 1) AS capacity_kw,
    sum(generated_kwh) / sum(kw) AS kwh_per_kw_day
FROM (
    SELECT sid, country_sid, gen_date, generated_kwh, size_w / 1000 AS kw,
        row_number() OVER (PARTITION BY sid, year(gen_date), month(gen_date)) AS day_no
    FROM {LIVE_DAYS} JOIN solar_systems USING (sid) WHERE generated_kwh >= 0 AND {HAS_VALID_SIZE}
) {_COUNTRY_JOIN} GROUP BY ALL
"""

COUNTRY_TOP_SYSTEMS = f"""
SELECT country_sid, country_name, gen_year,
    (row_number() OVER (contest ORDER BY efficiency_kwh_per_kw DESC, generated_kwh DESC NULLS LAST, sid))::INTEGER
        AS position,
    sid, system_name, {cast_to_doubles("efficiency_kwh_per_kw", "generated_kwh")}, count(*) OVER contest AS competitors
FROM {live("yearly_generation")} JOIN solar_systems USING (sid) {_COUNTRY_JOIN}
WHERE efficiency_kwh_per_kw IS NOT NULL
WINDOW contest AS (PARTITION BY country_sid, gen_year) QUALIFY position <= 10
"""

CAPACITY_GROWTH = f"""
SELECT country_sid, country_name, install_year, count(*) AS systems_added, sum(kw) AS kw_added,
    (sum(count(*)) OVER so_far)::BIGINT AS systems_total, sum(sum(kw)) OVER so_far AS kw_total
FROM (
    SELECT country_sid, size_w / 1000 AS kw, year({day("installation_date")})::INTEGER AS install_year
    FROM solar_systems WHERE {HAS_VALID_SIZE}
) {_COUNTRY_JOIN}
WHERE install_year IS NOT NULL GROUP BY country_sid, country_name, install_year
WINDOW so_far AS (PARTITION BY country_sid ORDER BY install_year)
"""

YIELD_BY_DESIGN = f"""
SELECT coalesce(half, 'ALL') AS hemisphere, coalesce(facing, 'ALL') AS orientation, coalesce(shade, 'ALL') AS shading,
    coalesce(brand, 'ALL') AS panel_brand, count(DISTINCT sid) AS system_count, count(*) AS month_count,
    avg(efficiency_kwh_per_kw::DOUBLE) AS mean_efficiency
FROM (
    SELECT sid, efficiency_kwh_per_kw, CASE WHEN latitude < 0 THEN 'south' ELSE 'north' END AS half,
        {normalize_category("orientation")} AS facing, {normalize_category("shading")} AS shade, {normalize_category("panel_brand")} AS brand
    FROM {LIVE_MONTHS} JOIN solar_systems USING (sid) WHERE efficiency_kwh_per_kw BETWEEN 0 AND 12 AND {HAS_VALID_LOCATION}
) GROUP BY CUBE (half, facing, shade, brand) HAVING count(*) > 0
"""

EXPORT_EARNINGS = f"""
SELECT country_sid, gen_year, coalesce(nullif(parts.sign, ''), 'none') AS currency,
    count(DISTINCT sid) AS system_count, count(*) AS month_count, sum(amount)::DOUBLE AS credit,
    sum(exported_kwh)::DOUBLE AS exported_kwh, sum(amount)::DOUBLE / sum(exported_kwh)::DOUBLE AS credit_per_kwh
FROM (
    SELECT *, regexp_extract({trim("fit_credit")}, '^([$€£¤]?)({NUMBER_PATTERN})$', ['sign', 'digits']) AS parts,
        TRY_CAST(replace(parts['digits'], ',', '') AS DECIMAL(18, 6)) AS amount
    FROM {LIVE_MONTHS}
) JOIN solar_systems USING (sid)
WHERE exported_kwh > 0 AND amount IS NOT NULL GROUP BY ALL
"""

DEGRADATION_RATES = f"""
WITH months AS (
    SELECT sid, gen_year, gen_month, efficiency_kwh_per_kw::DOUBLE AS efficiency FROM {LIVE_MONTHS}
    WHERE efficiency_kwh_per_kw > 0
), systems AS (
    SELECT sid, {normalize_category("panel_brand")} AS brand, count(*) AS pair_count,
        median(later.efficiency / earlier.efficiency) AS yearly_retention
    FROM months AS later JOIN months AS earlier USING (sid, gen_month) JOIN solar_systems USING (sid)
    WHERE later.gen_year = earlier.gen_year + 1 GROUP BY ALL HAVING count(*) >= 6
)
SELECT sid, brand AS panel_brand, pair_count, yearly_retention,
    median(yearly_retention) OVER (PARTITION BY brand) AS brand_retention
FROM systems
"""

INVERTER_CLIPPING = f"""
SELECT sid, {_YEAR_COLUMN}, limit_w, count(*) AS peak_days, count(*) FILTER (peak_w >= limit_w) AS clipped_days,
    max(peak_w) AS max_peak_w, CASE WHEN {HAS_VALID_SIZE} THEN size_w / limit_w END AS size_to_limit
FROM (SELECT sid, gen_date, {parse_power("peak_power")} AS peak_w FROM {LIVE_DAYS})
JOIN (
    SELECT sid, size_w, inverter_size_w * greatest(coalesce(number_of_inverters, 1), 1) AS limit_w
    FROM solar_systems WHERE isfinite(inverter_size_w) AND inverter_size_w > 0
) USING (sid)
WHERE peak_w > 0 GROUP BY ALL
"""

ESTIMATE_FLEET_GENERATION = f"""
WITH fleet AS (
    SELECT sid, country_sid, size_w, size_w / 1000 AS kw, {day("installation_date")} AS installed_on,
        CASE WHEN {HAS_VALID_LOCATION} THEN [floor(latitude)::INTEGER, floor(longitude)::INTEGER] END AS cell
    FROM solar_systems WHERE {HAS_VALID_SIZE}
), readings AS (
    FROM {LIVE_DAYS} JOIN fleet USING (sid)
    WHERE (generated_kwh::DECIMAL(28, 6) * 1000)::DOUBLE BETWEEN 0 AND 12 * size_w
), days AS (
    SELECT country_sid, gen_date, count(*) AS reporting_count, sum(generated_kwh)::DOUBLE AS measured_kwh,
        measured_kwh / sum(kw) AS country_yield
    FROM readings GROUP BY country_sid, gen_date
), cells AS (
    SELECT country_sid, gen_date, cell, sum(generated_kwh)::DOUBLE / sum(kw) AS cell_yield FROM readings GROUP BY ALL
), silent AS (
    SELECT country_sid, gen_date, kw, kw * coalesce(cell_yield, country_yield) AS kwh
    FROM days JOIN fleet USING (country_sid) ANTI JOIN readings USING (sid, gen_date)
    LEFT JOIN cells USING (country_sid, gen_date, cell)
    WHERE (installed_on > gen_date) IS NOT TRUE
)
SELECT country_sid, gen_date, reporting_count, measured_kwh, count(kw) AS silent_count,
    coalesce(sum(kw), 0) AS silent_kw, measured_kwh + coalesce(sum(kwh), 0) AS estimated_kwh
FROM days LEFT JOIN silent USING (country_sid, gen_date) GROUP BY country_sid, gen_date, reporting_count, measured_kwh
"""

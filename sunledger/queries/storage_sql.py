"""DuckDB SQL equivalents of the `storage` jobs, computed from their input tables."""

from __future__ import annotations

from sunledger.queries.common_sql import (
    PERIOD_MEASURES,
    SERIES_KEYS,
    WHITESPACE_PATTERN,
    parse_sid,
    union,
)

STORE_TABLES = """
SELECT table_name, gen_year::INTEGER AS gen_year, count(*) AS row_count, count(DISTINCT sid) AS sid_count,
    sum(generated_kwh)::DOUBLE AS generated_kwh
FROM (
    SELECT 'daily_generation' AS table_name, year(gen_date) AS gen_year, sid, generated_kwh FROM daily_generation
    UNION ALL SELECT 'weekly_generation', gen_year, sid, generated_kwh FROM weekly_generation
    UNION ALL SELECT 'monthly_generation', gen_year, sid, generated_kwh FROM monthly_generation
    UNION ALL SELECT 'yearly_generation', gen_year, sid, generated_kwh FROM yearly_generation
    UNION ALL SELECT 'countries', 0, sid, NULL FROM countries
    UNION ALL SELECT 'solar_systems', 0, sid, NULL FROM solar_systems
) GROUP BY ALL
"""

EXPORT_CSV = f"""
WITH series AS (
    SELECT sid, generated_kwh, true AS is_daily FROM daily_generation
    UNION ALL SELECT sid, generated_kwh, false FROM weekly_generation
    UNION ALL SELECT sid, generated_kwh, false FROM monthly_generation
    UNION ALL SELECT sid, generated_kwh, false FROM yearly_generation
)
SELECT coalesce(lower(country_name), '_unknown') AS folder, solar_systems.sid, system_name, post_code, comments, size_w,
    count(*) FILTER (is_daily) AS daily_rows, count(*) FILTER (NOT is_daily) AS period_rows,
    (sum(generated_kwh) FILTER (is_daily))::DOUBLE AS daily_kwh
FROM solar_systems LEFT JOIN series USING (sid) LEFT JOIN countries ON countries.sid = country_sid GROUP BY ALL
"""

READ_COUNTRY_LIST = f"""
SELECT pieces[1] AS country_name, pieces[2] AS id_text, {parse_sid("pieces[2]")} AS country_sid
FROM (SELECT line_no, string_split(regexp_replace(line_text, '{WHITESPACE_PATTERN}+$', ''), ':') AS pieces FROM country_lines)
WHERE len(pieces) > 1 QUALIFY line_no = max(line_no) OVER (PARTITION BY pieces[1])
"""


def _build_publish_summary_sql(
    table: str, accepted_predicate: str, generated_expr: str
) -> str:
    return f"""
    SELECT '{table}' AS table_name, count(*) FILTER (accepted) AS rows_written,
        count(*) FILTER (NOT accepted) AS rows_refused, (sum({generated_expr}) FILTER (accepted))::DOUBLE AS generated_kwh
    FROM (SELECT *, {accepted_predicate} AS accepted FROM {table})"""


_HAS_COUNTRY = "country_sid IN (SELECT sid FROM countries)"
_HAS_PUBLISHED_SYSTEM = f"sid IN (SELECT sid FROM solar_systems WHERE {_HAS_COUNTRY})"

WRITE_DATABASE = union(
    [
        _build_publish_summary_sql("countries", "true", "NULL::DOUBLE"),
        _build_publish_summary_sql("solar_systems", _HAS_COUNTRY, "NULL::DOUBLE"),
        *[
            _build_publish_summary_sql(table, _HAS_PUBLISHED_SYSTEM, "generated_kwh")
            for table in SERIES_KEYS
        ],
    ]
)

READ_DATABASE = (
    f"SELECT pk, sid, gen_year, gen_month, {PERIOD_MEASURES} FROM monthly_generation"
)

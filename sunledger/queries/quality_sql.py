"""DuckDB SQL equivalents of the `quality` jobs."""

from __future__ import annotations

from sunledger.queries.common_sql import (
    LIVE_DAYS,
    LIVE_PERIODS,
    SERIES_KEYS,
    HAS_VALID_SIZE,
    union,
)

FIND_ORPHANS = union(
    [
        """SELECT 'solar_systems' AS table_name, pk, 'countries' AS parent_table, country_sid AS missing_sid
        FROM solar_systems WHERE country_sid NOT IN (SELECT sid FROM countries)""",
        *[
            f"SELECT '{table}', pk, 'solar_systems', sid FROM {table} ANTI JOIN solar_systems USING (sid)"
            for table in SERIES_KEYS
        ],
    ]
)


def _build_violations_sql(table: str, required_columns: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, rule_name, violations, rows_checked FROM (
        UNPIVOT (
            SELECT count(*) AS rows_checked,
                count(*) - count(DISTINCT ({SERIES_KEYS.get(table, "sid")})) AS duplicate_key,
                count(*) - count(COLUMNS('.*')) AS "null_\\0"
            FROM (SELECT {required_columns} FROM {table})
        ) ON COLUMNS(* EXCLUDE (rows_checked)) INTO NAME rule_name VALUE violations
    )"""


CHECK_CONSTRAINTS = union(
    [
        _build_violations_sql("countries", "*"),
        _build_violations_sql("solar_systems", "pk, sid, country_sid"),
        _build_violations_sql("daily_generation", "* EXCLUDE (peak_time)"),
        _build_violations_sql("weekly_generation", "*"),
        _build_violations_sql("monthly_generation", "*"),
        _build_violations_sql("yearly_generation", "*"),
    ]
)

IMPLAUSIBLE_READINGS = f"""
SELECT * FROM (
    SELECT sid, gen_date, unnest([
        CASE WHEN generated_kwh < 0 OR exported_kwh < 0 THEN 'negative' END,
        CASE WHEN exported_kwh > generated_kwh THEN 'export_exceeds' END,
        CASE WHEN generated_kwh > 12 * kw THEN 'over_capacity' END,
        CASE WHEN abs(generated_kwh / kw - efficiency_kwh_per_kw) > 0.5 THEN 'efficiency_mismatch' END
    ]) AS rule_name, pk, generated_kwh::DOUBLE AS generated_kwh
    FROM {LIVE_DAYS} LEFT JOIN (SELECT sid, size_w / 1000 AS kw FROM solar_systems WHERE {HAS_VALID_SIZE}) USING (sid)
) WHERE rule_name IS NOT NULL
"""

RECONCILE_PERIODS = f"""
WITH days AS {LIVE_DAYS}, collected AS (
    SELECT grain, sid, gen_year::INTEGER AS gen_year, period_no::INTEGER AS period_no,
        count(generated_kwh) AS day_count, sum(generated_kwh) AS ours
    FROM (
        SELECT 'weekly' AS grain, isoyear(gen_date) AS gen_year, week(gen_date) AS period_no, * FROM days
        UNION ALL SELECT 'monthly', year(gen_date), month(gen_date), * FROM days
        UNION ALL SELECT 'yearly', year(gen_date), 0, * FROM days
    ) GROUP BY ALL
)
SELECT grain, sid, gen_year, period_no, coalesce(day_count, 0) AS day_count,
    ours::DOUBLE AS daily_kwh, generated_kwh::DOUBLE AS reported_kwh,
    CASE WHEN ours IS NULL AND generated_kwh IS NULL THEN 'no_data'
        WHEN generated_kwh IS NULL THEN 'daily_only'
        WHEN ours IS NULL THEN 'reported_only'
        WHEN abs(ours - generated_kwh) <= abs(generated_kwh::DECIMAL(30, 6)) * 0.01 THEN 'agrees'
        ELSE 'differs' END AS status
FROM collected FULL JOIN {LIVE_PERIODS} USING (grain, sid, gen_year, period_no)
"""

DAILY_GAPS = f"""
WITH covered AS (
    SELECT sid, gen_date FROM {LIVE_DAYS} WHERE generated_kwh IS NOT NULL
), spans AS (
    SELECT sid, min(gen_date) AS first_day, (SELECT max(gen_date) FROM daily_generation) AS last_day
    FROM covered GROUP BY sid
), calendar AS (
    SELECT sid, last_day, first_day + unnest(range(last_day - first_day + 1))::INTEGER AS gen_date FROM spans
), uncovered AS (
    SELECT *, gen_date - (row_number() OVER (PARTITION BY sid ORDER BY gen_date))::INTEGER AS island
    FROM calendar ANTI JOIN covered USING (sid, gen_date)
)
SELECT sid, min(gen_date) AS gap_start, max(gen_date) AS gap_end, count(*)::INTEGER AS gap_days,
    max(gen_date) = max(last_day) AS is_trailing
FROM uncovered GROUP BY sid, island
"""

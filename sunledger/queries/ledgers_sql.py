"""DuckDB SQL equivalents of the `ledgers` jobs."""

from __future__ import annotations

from sunledger.queries.common_sql import (
    LIVE_DAYS,
    LIVE_MONTHS,
    LIVE_PERIODS,
    HAS_VALID_SIZE,
)
from sunledger.schemas import SERIES

YEARLY_LEDGER = f"""
WITH figures AS (
    SELECT 'daily' AS grain, sid, year(gen_date)::INTEGER AS gen_year, generated_kwh FROM {LIVE_DAYS}
    UNION ALL SELECT grain, sid, gen_year, generated_kwh FROM {LIVE_PERIODS}
), years AS (
    SELECT sid, gen_year, country_sid, size_w,
        {", ".join(f"count(generated_kwh) FILTER (grain = '{grain}') AS {grain}_count" for grain in SERIES)},
        {", ".join(f"(sum(generated_kwh) FILTER (grain = '{grain}'))::DOUBLE AS {grain}_kwh" for grain in SERIES)}
    FROM figures JOIN solar_systems USING (sid) GROUP BY ALL
)
SELECT * EXCLUDE (size_w),
    CASE {" ".join(f"WHEN {grain}_count > 0 THEN '{grain}'" for grain in reversed(SERIES))} END AS source,
    CASE WHEN {HAS_VALID_SIZE} THEN coalesce(yearly_kwh, monthly_kwh, weekly_kwh, daily_kwh) / (size_w / 1000) END AS kwh_per_kw
FROM years
"""

ESTIMATE_UNREPORTED_DAYS = f"""
WITH readings AS (
    FROM {LIVE_DAYS} WHERE generated_kwh IS NOT NULL
), reported AS (
    SELECT sid, date_trunc('month', gen_date) AS start, sum(generated_kwh) AS reported_kwh FROM readings GROUP BY ALL
), calendar AS (
    SELECT reported.sid, start, (generated_kwh - reported_kwh)::DOUBLE AS unreported_kwh,
        unnest(generate_series(start, last_day(start), INTERVAL 1 DAY))::DATE AS gen_date
    FROM reported JOIN {LIVE_MONTHS} AS months
        ON months.sid = reported.sid AND gen_year = year(start) AND gen_month = month(start)
    WHERE generated_kwh >= reported_kwh
)
SELECT sid, gen_date, (count(*) OVER (PARTITION BY sid, start))::INTEGER AS missing_days, unreported_kwh,
    unreported_kwh / missing_days AS estimated_kwh
FROM calendar ANTI JOIN readings USING (sid, gen_date)
"""

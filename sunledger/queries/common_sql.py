"""DuckDB SQL fragments shared by the `_sql` modules, for parsing scraped values and deduplicating rows."""

from __future__ import annotations

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
NUMBER_PATTERN = r"-?[0-9,]*\.?[0-9]+"
COORDINATE_PATTERN = r"-?[0-9]+(\.[0-9]+)?"

HAS_VALID_SIZE = "isfinite(size_w) AND size_w > 0"
HAS_VALID_LOCATION = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)"

SERIES_KEYS = {
    "daily_generation": "sid, gen_date",
    "weekly_generation": "sid, gen_year, gen_week",
    "monthly_generation": "sid, gen_year, gen_month",
    "yearly_generation": "sid, gen_year",
}


def union(queries) -> str:
    return "\nUNION ALL\n".join(queries)


def cast_to_doubles(*columns: str) -> str:
    return ", ".join(f"{column}::DOUBLE AS {column}" for column in columns)


def live(table: str) -> str:
    return f"(SELECT * FROM {table} QUALIFY pk = min(pk) OVER (PARTITION BY {SERIES_KEYS[table]}))"


def trim(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_category(text: str) -> str:
    return f"coalesce(nullif(lower({trim(text)}), ''), 'unknown')"


def if_matches(text: str, pattern: str, value: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {value} END"


def parse_quantity(text: str, unit_factors: dict[str, str]) -> str:
    pattern = f"^({NUMBER_PATTERN})({'|'.join(unit_factors)})$"
    number = f"TRY_CAST(replace(regexp_extract({text}, '{pattern}', 1), ',', '') AS DECIMAL(27, 12))"
    when_clauses = " ".join(
        f"WHEN '{unit}' THEN {factor}" for unit, factor in unit_factors.items()
    )
    return f"TRY_CAST({number} * CASE regexp_extract({text}, '{pattern}', 2) {when_clauses} END AS DECIMAL(18, 6))"


def parse_energy(text: str) -> str:
    return parse_quantity(text, {"kWh": "1", "MWh": "1000", "Wh": "0.001"})


def efficiency(text: str) -> str:
    return parse_quantity(
        f"lower({text})", {"kwh/kw": "1", "mwh/kw": "1000", "wh/kw": "0.001"}
    )


def parse_power(text: str) -> str:
    return (
        parse_quantity(f"lower({text})", {"w": "1", "kw": "1000", "mw": "1000000"})
        + "::DOUBLE"
    )


def count(text: str) -> str:
    return if_matches(text, "[0-9]{1,9}", f"TRY_CAST({text} AS INTEGER)")


def parse_sid(text: str) -> str:
    return if_matches(text, "[0-9]{1,18}", f"TRY_CAST({text} AS BIGINT)")


def parse_coordinate(text: str) -> str:
    return if_matches(text, COORDINATE_PATTERN, f"TRY_CAST({text} AS DOUBLE)")


def day(text: str) -> str:
    return if_matches(
        text,
        "[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}",
        f"try_strptime({text}, '%d/%m/%y')::DATE",
    )


def clock(text: str) -> str:
    time = f"strftime(try_strptime(upper({text}), '%I:%M%p'), '%H:%M:%S')"
    return if_matches(text, "[0-9]{1,2}:[0-9]{1,2}[AaPp][Mm]", time)


def _parse_week_start(text: str) -> str:
    year_start = f"try_strptime({text}[1:4], '%Y')::DATE"
    week = f"TRY_CAST({text}[6:] AS INTEGER)"
    weekday = f"(isodow({year_start}) - 1)::INTEGER"
    offset = f"CASE WHEN {week} = 0 THEN -{weekday} WHEN {week} <= 53 THEN (7 - {weekday}) % 7 + 7 * ({week} - 1) END"
    return if_matches(text, "[0-9]{4}-[0-9]{1,2}", f"{year_start} + {offset}")


def _parse_month_start(text: str) -> str:
    return if_matches(
        text,
        "[A-Za-z]{3} [0-9]{2}",
        f"try_strptime(replace({text}, ' ', ' 20'), '%b %Y')::DATE",
    )


LIVE_DAYS = live("daily_generation")
LIVE_MONTHS = live("monthly_generation")
LIVE_PERIODS = f"""(
    SELECT 'weekly' AS grain, gen_week AS period_no, * EXCLUDE (gen_week) FROM {live("weekly_generation")}
    UNION ALL SELECT 'monthly', gen_month, * EXCLUDE (gen_month) FROM {LIVE_MONTHS}
    UNION ALL SELECT 'yearly', 0, * FROM {live("yearly_generation")}
)"""

ENERGY_MEASURES = cast_to_doubles(
    "generated_kwh", "efficiency_kwh_per_kw", "exported_kwh"
)
DAILY_MEASURES = f"{ENERGY_MEASURES}, peak_power, peak_time, conditions"
PERIOD_MEASURES = f"{ENERGY_MEASURES}, fit_credit, {cast_to_doubles('low_kwh', 'high_kwh', 'average_kwh')}"

_PARSED_ENERGY_MEASURES = f"""
    {parse_energy("generated_text")} AS generated_kwh,
    {efficiency("efficiency_text")} AS efficiency_kwh_per_kw,
    {parse_energy("exported_text")} AS exported_kwh"""

TYPED_DAYS = f"""(
    SELECT record_id, crawl_id, sid, date_text, {day("date_text")} AS gen_date, {_PARSED_ENERGY_MEASURES},
        peak_power_text AS peak_power,
        {clock("peak_time_text")} AS peak_time,
        {trim("conditions_text")} AS conditions
    FROM (SELECT DISTINCT * FROM scraped_days)
)"""

TYPED_PERIODS = f"""(
    SELECT record_id, crawl_id, sid, grain, period_text,
        (CASE grain WHEN 'weekly' THEN isoyear(start) ELSE year(start) END)::INTEGER AS gen_year,
        (CASE grain WHEN 'weekly' THEN week(start) WHEN 'monthly' THEN month(start) ELSE 0 END)::INTEGER AS period_no,
        {_PARSED_ENERGY_MEASURES},
        fit_credit_text AS fit_credit,
        {parse_energy("low_text")} AS low_kwh,
        {parse_energy("high_text")} AS high_kwh,
        {parse_energy("average_text")} AS average_kwh
    FROM (
        SELECT DISTINCT *, CASE
            WHEN period_text LIKE '0000%' THEN NULL
            WHEN grain = 'weekly' THEN {_parse_week_start("period_text")}
            WHEN grain = 'monthly' THEN {_parse_month_start("period_text")}
            WHEN grain = 'yearly' THEN {if_matches("period_text", "[0-9]{4}", "try_strptime(period_text, '%Y')::DATE")}
        END AS start
        FROM scraped_periods
    )
)"""

SPEC_FIELDS = f"""
    {count("form_values[1]")} AS number_of_panels,
    {parse_power("form_values[2]")} AS panel_max_power_w,
    {parse_power("form_values[3]")} AS size_w,
    form_values[4] AS panel_brand,
    form_values[5] AS orientation,
    {count("form_values[6]")} AS number_of_inverters,
    form_values[7] AS inverter_brand,
    {parse_power("form_values[8]")} AS inverter_size_w,
    form_values[9] AS post_code,
    form_values[10] AS installation_date,
    form_values[11] AS shading,
    TRY_CAST(regexp_extract(form_values[12], '^{COORDINATE_PATTERN}') AS DOUBLE) AS tilt_deg,
    form_values[13] AS comments"""

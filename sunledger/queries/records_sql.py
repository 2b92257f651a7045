"""DuckDB SQL equivalents of the `records` jobs."""

from __future__ import annotations

from sunledger.queries.common_sql import (
    DAILY_MEASURES,
    LIVE_DAYS,
    LIVE_PERIODS,
    PERIOD_MEASURES,
    HAS_VALID_SIZE,
    SPEC_FIELDS,
    TYPED_DAYS,
    TYPED_PERIODS,
    parse_coordinate,
    trim,
)
from sunledger.schemas import SYSTEMS

_ORDER_BY_LATEST = "ORDER BY crawl_id DESC, record_id DESC"
_SYSTEM_EXISTS = "sid IN (SELECT sid FROM solar_systems)"
_IS_VALID_LADDER_RECORD = (
    "kind = 'ladder' AND sid IS NOT NULL AND country_sid IN (SELECT sid FROM countries)"
)
_IS_COMPLETE_FORM = "kind = 'info' AND len(form_values) >= 13"


def _build_upsert_sql(
    target_sql: str, source_sql: str, key_columns: str, period_column: str
) -> str:
    return f"""(
        WITH stored AS {target_sql}, newest AS (
            SELECT * FROM {source_sql} WHERE {period_column} IS NOT NULL AND {_SYSTEM_EXISTS}
            QUALIFY row_number() OVER (PARTITION BY {key_columns} {_ORDER_BY_LATEST}) = 1
        )
        SELECT newest.*, stored.pk, CASE WHEN stored.pk IS NULL THEN 'inserted' ELSE 'updated' END AS action
        FROM newest LEFT JOIN stored USING ({key_columns})
        UNION ALL BY NAME
        SELECT *, 'kept' AS action FROM stored ANTI JOIN newest USING ({key_columns})
    )"""


def _build_latest_system_record_sql(condition: str, columns: str) -> str:
    return f"""(
        SELECT sid, {columns} FROM scraped_systems WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY sid {_ORDER_BY_LATEST}) = 1
    )"""


UPSERTED_DAYS = _build_upsert_sql(LIVE_DAYS, TYPED_DAYS, "sid, gen_date", "gen_date")

NORMALIZE_DAILY = f"SELECT record_id, sid, gen_date, {DAILY_MEASURES} FROM {TYPED_DAYS}"

NORMALIZE_WEEKLY = f"""
SELECT record_id, sid, gen_year, period_no AS gen_week, {PERIOD_MEASURES} FROM {TYPED_PERIODS} WHERE grain = 'weekly'
"""

NORMALIZE_MONTHLY = f"""
SELECT record_id, sid, gen_year, period_no AS gen_month, {PERIOD_MEASURES} FROM {TYPED_PERIODS} WHERE grain = 'monthly'
"""

NORMALIZE_YEARLY = f"SELECT record_id, sid, gen_year, {PERIOD_MEASURES} FROM {TYPED_PERIODS} WHERE grain = 'yearly'"

NORMALIZE_SYSTEM_SPECS = f"SELECT DISTINCT record_id, sid, {SPEC_FIELDS} FROM scraped_systems WHERE {_IS_COMPLETE_FORM}"

QUARANTINE_RECORDS = f"""
WITH known AS (
    SELECT sid FROM solar_systems UNION SELECT sid FROM scraped_systems WHERE {_IS_VALID_LADDER_RECORD}
), faults AS (
    SELECT 'scraped_days' AS table_name, record_id, sid, date_text AS raw_label,
        CASE WHEN gen_date IS NULL THEN 'bad_period' END AS fault
    FROM {TYPED_DAYS}
    UNION ALL
    SELECT 'scraped_periods', record_id, sid, period_text, CASE
        WHEN coalesce(grain, '') NOT IN ('weekly', 'monthly', 'yearly') THEN 'bad_kind'
        WHEN gen_year IS NULL THEN 'bad_period' END
    FROM {TYPED_PERIODS}
    UNION ALL
    SELECT DISTINCT 'scraped_systems', record_id, sid, NULL, CASE
        WHEN kind NOT IN ('ladder', 'info', 'location') THEN 'bad_kind'
        WHEN kind = 'info' AND coalesce(len(form_values), 0) < 13 THEN 'short_form'
        WHEN kind = 'ladder' AND (country_sid IN (SELECT sid FROM countries)) IS NOT TRUE THEN 'unknown_country' END
    FROM scraped_systems
)
SELECT * FROM (
    SELECT table_name, record_id, sid, CASE
        WHEN sid IS NULL THEN 'missing_sid'
        WHEN fault IS NOT NULL THEN fault
        WHEN sid NOT IN (FROM known) THEN 'unknown_system' END AS reason, raw_label
    FROM faults
) WHERE reason IS NOT NULL
"""

UPSERT_DAILY = f"SELECT sid, gen_date, {DAILY_MEASURES}, action, pk AS stored_pk, record_id FROM {UPSERTED_DAYS}"

UPSERT_PERIODS = f"""
SELECT grain, sid, gen_year, period_no, {PERIOD_MEASURES}, action, pk AS stored_pk, record_id
FROM {_build_upsert_sql(LIVE_PERIODS, TYPED_PERIODS, "grain, sid, gen_year, period_no", "gen_year")}
"""

_PATCHED_FIELDS = ",\n".join(
    f"CASE WHEN {patch}.sid IS NULL THEN stored.{name} ELSE {patch}.{name} END AS {name}"
    for patch, names in SYSTEMS.field_groups.items()
    for name in names
)
_LADDER_COLUMNS = f"id, country_sid, {trim('system_name')} AS system_name"
_LOCATION_COLUMNS = f"{parse_coordinate('latitude_text')} AS latitude, {parse_coordinate('longitude_text')} AS longitude"

PATCH_SYSTEMS = f"""
SELECT sid, {_PATCHED_FIELDS}, CASE
    WHEN stored.pk IS NULL THEN 'inserted'
    WHEN coalesce(ladder_origin.sid, info_origin.sid, location_origin.sid) IS NULL THEN 'kept'
    ELSE 'updated' END AS action, stored.pk AS stored_pk
FROM solar_systems AS stored
FULL JOIN {_build_latest_system_record_sql(_IS_VALID_LADDER_RECORD, _LADDER_COLUMNS)} AS ladder_origin USING (sid)
LEFT JOIN {_build_latest_system_record_sql(_IS_COMPLETE_FORM, SPEC_FIELDS)} AS info_origin USING (sid)
LEFT JOIN {_build_latest_system_record_sql("kind = 'location'", _LOCATION_COLUMNS)} AS location_origin USING (sid)
"""

_MONTHLY_COLUMNS = """sid, gen_year, gen_month, generated_kwh, efficiency_kwh_per_kw, exported_kwh,
    fit_credit, low_kwh, high_kwh, average_kwh"""

INSERT_MISSING_ROWS = f"""
WITH inserted AS (
    SELECT min(record_id) AS record_id, {_MONTHLY_COLUMNS}
    FROM (
        SELECT *, period_no AS gen_month FROM {TYPED_PERIODS}
        WHERE grain = 'monthly' AND gen_year IS NOT NULL AND {_SYSTEM_EXISTS}
        UNION ALL BY NAME FROM monthly_generation
    )
    GROUP BY {_MONTHLY_COLUMNS} HAVING count(pk) = 0
)
SELECT record_id, sid, gen_year, gen_month, {PERIOD_MEASURES},
    count(*) OVER (PARTITION BY sid, gen_year, gen_month) AS key_rows
FROM (FROM inserted UNION ALL BY NAME FROM monthly_generation)
QUALIFY record_id IS NOT NULL
"""

DAILY_REVISIONS = f"""
WITH figures AS (
    SELECT sid, gen_date, crawl_id, record_id, generated_kwh FROM {TYPED_DAYS}
    WHERE sid IS NOT NULL AND gen_date IS NOT NULL
    UNION ALL SELECT sid, gen_date, NULL, NULL, generated_kwh FROM {LIVE_DAYS}
), compared AS (
    SELECT *, row_number() OVER arrival AS sighting, lag(generated_kwh) OVER arrival AS old_kwh
    FROM figures WINDOW arrival AS (PARTITION BY sid, gen_date ORDER BY crawl_id NULLS FIRST, record_id)
)
SELECT record_id, sid, gen_date, crawl_id,
    (row_number() OVER (PARTITION BY sid, gen_date ORDER BY sighting))::INTEGER AS revision_no,
    old_kwh::DOUBLE AS old_kwh, generated_kwh::DOUBLE AS new_kwh
FROM compared WHERE sighting > 1 AND old_kwh IS DISTINCT FROM generated_kwh
"""

SYSTEM_SPEC_HISTORY = f"""
WITH forms AS (
    SELECT sid, crawl_id, {SPEC_FIELDS} FROM scraped_systems WHERE {_IS_COMPLETE_FORM} AND sid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sid, crawl_id ORDER BY record_id DESC) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY sid ORDER BY crawl_id) - row_number() OVER (
        PARTITION BY sid, number_of_panels, size_w, inverter_size_w, tilt_deg ORDER BY crawl_id) AS island
    FROM forms
), versions AS (
    SELECT sid, island, number_of_panels, size_w, inverter_size_w, tilt_deg,
        min(crawl_id) AS from_crawl_id, count(*) AS crawl_count
    FROM islands GROUP BY ALL
)
SELECT sid, (row_number() OVER history)::INTEGER AS version_no, from_crawl_id,
    lead(from_crawl_id) OVER history AS to_crawl_id, crawl_count, number_of_panels, size_w, inverter_size_w, tilt_deg
FROM versions WINDOW history AS (PARTITION BY sid ORDER BY from_crawl_id)
"""

_DESIGN_COLUMNS = "number_of_panels, size_w, orientation, inverter_size_w, tilt_deg"

DAYS_WITH_SPEC_IN_FORCE = f"""
WITH forms AS (
    SELECT sid, crawl_id, record_id AS spec_record_id, {SPEC_FIELDS} FROM scraped_systems WHERE {_IS_COMPLETE_FORM}
    QUALIFY row_number() OVER (PARTITION BY sid, crawl_id ORDER BY record_id DESC) = 1
), matched AS (
    SELECT days.*, spec_record_id FROM {TYPED_DAYS} AS days ASOF LEFT JOIN forms USING (sid, crawl_id)
    WHERE days.sid IS NOT NULL AND gen_date IS NOT NULL
), specified AS (
    SELECT matched.*, 'scraped' AS spec_source, {_DESIGN_COLUMNS} FROM matched JOIN forms USING (spec_record_id)
    UNION ALL
    SELECT matched.*, CASE WHEN pk IS NULL THEN 'none' ELSE 'stored' END, {_DESIGN_COLUMNS}
    FROM matched LEFT JOIN solar_systems USING (sid) WHERE spec_record_id IS NULL
)
SELECT record_id, sid, crawl_id, gen_date, generated_kwh::DOUBLE AS generated_kwh, spec_source, spec_record_id,
    {_DESIGN_COLUMNS}, CASE WHEN {HAS_VALID_SIZE} THEN generated_kwh::DOUBLE / (size_w / 1000) END AS kwh_per_kw
FROM specified
"""

APPROX_HOT_SYSTEMS = """
SELECT sid, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM scraped_days WHERE sid IS NOT NULL GROUP BY sid QUALIFY estimated_rows * 100 >= total_rows
"""

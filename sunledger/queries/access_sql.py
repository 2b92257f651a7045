"""DuckDB SQL equivalents of the `access` jobs."""

from __future__ import annotations

from sunledger.queries.common_sql import (
    DAILY_MEASURES,
    ENERGY_MEASURES,
    SERIES_KEYS,
    trim,
)
from sunledger.queries.storage_sql import READ_COUNTRY_LIST
from sunledger.schemas import SERIES

_ALL_SERIES = " UNION ALL BY NAME ".join(
    f"SELECT '{table}' AS table_name, * FROM {table}" for table in SERIES_KEYS
)
_DAYS = f"SELECT pk, sid, gen_date, {DAILY_MEASURES} FROM daily_generation"

SCAN_SERIES_BY_NAME = f"""
SELECT table_name, pk, sid, gen_date, gen_year, gen_week, gen_month, {ENERGY_MEASURES} FROM ({_ALL_SERIES})
"""

FILTER_COLUMN = f"{_DAYS} WHERE conditions = 'Showers'"

FILTER_EQUALS = f"{_DAYS} WHERE conditions = 'Fine' AND exported_kwh IS NULL"

FILTER_COMPARE = (
    f"{_DAYS} WHERE gen_date >= DATE '2022-06-01' AND gen_date < DATE '2022-09-01'"
)

LOOKUP_BY_PK = f"""
SELECT request_id, daily_pk, pk IS NOT NULL AS found, sid, gen_date, {DAILY_MEASURES}
FROM lookup_requests LEFT JOIN daily_generation ON pk = daily_pk WHERE kind = 'by_pk'
"""

RESOLVE_NAMES = """
SELECT request_id, asked.system_name,
    CASE count(sid) WHEN 0 THEN 'missing' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS status,
    count(sid) AS match_count, CASE WHEN count(sid) = 1 THEN min(sid) END AS sid
FROM lookup_requests AS asked
LEFT JOIN solar_systems AS stored ON stored.system_name IS NOT DISTINCT FROM asked.system_name
WHERE kind = 'by_name' GROUP BY request_id, asked.system_name
"""

GET_OR_CREATE_SYSTEMS = """
WITH matched AS (
    SELECT request_id, asked.country_sid, asked.system_name, default_sid, default_id,
        count(sid) AS matches, min(sid) AS match_sid, min(id) AS match_id
    FROM lookup_requests AS asked LEFT JOIN solar_systems AS stored
        ON stored.country_sid = asked.country_sid AND stored.system_name IS NOT DISTINCT FROM asked.system_name
    WHERE kind = 'get_or_create' GROUP BY ALL
), asked AS (
    SELECT *, min(request_id) OVER (PARTITION BY country_sid, system_name) AS first_id FROM matched
), created AS (
    SELECT first_id, default_sid AS new_sid, default_id AS new_id FROM asked
    WHERE matches = 0 AND request_id = first_id AND country_sid IN (SELECT sid FROM countries)
        AND default_sid IS NOT NULL AND default_sid NOT IN (SELECT sid FROM solar_systems)
    QUALIFY request_id = min(request_id) OVER (PARTITION BY default_sid)
)
SELECT request_id,
    CASE WHEN matches = 1 THEN 'found' WHEN matches > 1 THEN 'ambiguous' WHEN new_sid IS NULL THEN 'refused'
        WHEN request_id = first_id THEN 'created' ELSE 'found' END AS status,
    CASE WHEN matches = 1 THEN match_sid ELSE new_sid END AS sid,
    CASE WHEN matches = 1 THEN match_id ELSE new_id END AS id
FROM asked LEFT JOIN created USING (first_id)
"""

SYSTEMS_WITH_COUNTRY = """
SELECT solar_systems.sid, id, system_name, country_sid, country_name
FROM solar_systems JOIN countries ON countries.sid = country_sid
"""

SERIES_WITH_SYSTEM = f"""
SELECT table_name, child.pk, sid, generated_kwh::DOUBLE AS generated_kwh, parent.pk IS NOT NULL AS has_system,
    system_name, country_sid, latitude, longitude, size_w
FROM ({_ALL_SERIES}) AS child LEFT JOIN solar_systems AS parent USING (sid)
"""

COUNTRIES_WITH_SYSTEMS = """
SELECT countries.sid, country_name, count(child.sid) AS system_count,
    coalesce(string_agg(child.sid, ',' ORDER BY child.sid), '') AS system_sids,
    first(system_name ORDER BY child.sid) AS first_system_name
FROM countries LEFT JOIN solar_systems AS child ON country_sid = countries.sid GROUP BY ALL
"""

_SERIES_LISTS = "\n".join(f"""LEFT JOIN (
        SELECT sid, count(*) AS size, string_agg(pk, ',' ORDER BY {SERIES_KEYS[table.name]}, pk) AS pks,
            sum(generated_kwh) AS kwh
        FROM {table.name} GROUP BY sid
    ) AS {grain} USING (sid)""" for grain, table in SERIES.items())

SYSTEMS_WITH_SERIES = f"""
SELECT sid, system_name,
    {", ".join(f"coalesce({grain}.size, 0) AS {grain}_rows" for grain in SERIES)},
    {", ".join(f"coalesce({grain}.pks, '') AS {grain}_pks" for grain in SERIES)},
    daily.kwh::DOUBLE AS daily_kwh
FROM solar_systems {_SERIES_LISTS}
"""

LOOKUP_ANY_TABLE = f"""
WITH stored AS (
    SELECT table_name, pk, sid, NULL AS row_name, generated_kwh FROM ({_ALL_SERIES})
    UNION ALL SELECT 'countries', pk, sid, country_name, NULL FROM countries
    UNION ALL SELECT 'solar_systems', pk, sid, system_name, NULL FROM solar_systems
), findable AS (
    SELECT 'by_pk' AS kind, pk::VARCHAR AS asked, * FROM stored UNION ALL SELECT 'by_name', row_name, * FROM stored
), questions AS (
    SELECT unnest({["countries", "solar_systems", *SERIES_KEYS]}) AS table_name, kind, daily_pk::VARCHAR AS asked
    FROM lookup_requests WHERE kind = 'by_pk'
    UNION SELECT unnest(['countries', 'solar_systems']), kind, system_name FROM lookup_requests WHERE kind = 'by_name'
    UNION SELECT unnest(['countries', 'solar_systems']), 'by_name', country_name FROM ({READ_COUNTRY_LIST})
)
SELECT table_name, kind, asked,
    CASE count(pk) WHEN 0 THEN 'missing' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS status, count(pk) AS match_count,
    if(match_count = 1, min(pk), NULL) AS pk, if(match_count = 1, min(sid), NULL) AS sid,
    if(match_count = 1, min(row_name), NULL) AS row_name,
    if(match_count = 1, min(generated_kwh), NULL)::DOUBLE AS generated_kwh
FROM questions LEFT JOIN findable USING (table_name, kind, asked)
WHERE asked IS NOT NULL GROUP BY table_name, kind, asked
"""

# DuckDB computes edit distance in bytes, so each pair is first re-encoded with one byte per shared character.
# This uses a cross join, so it is only suitable for small tables.
SUGGEST_SYSTEM_NAMES = f"""
WITH stored AS (
    SELECT system_name AS suggested_name, regexp_extract_all(lower({trim("system_name")}), '(?s).') AS theirs,
        count(*) AS system_count, CASE WHEN count(*) = 1 THEN min(sid) END AS sid
    FROM solar_systems WHERE system_name IS NOT NULL GROUP BY system_name
), asked AS (
    SELECT system_name AS asked_name, regexp_extract_all(lower({trim("system_name")}), '(?s).') AS ours,
        count(*) AS request_count
    FROM lookup_requests ANTI JOIN solar_systems USING (system_name)
    WHERE kind = 'by_name' AND system_name IS NOT NULL GROUP BY system_name
), pairs AS (
    SELECT *, list_intersect(ours, theirs) AS shared FROM asked, stored WHERE abs(len(ours) - len(theirs)) <= 2
), compared AS (
    SELECT asked_name, suggested_name, system_count, sid, levenshtein(
        concat(array_to_string([chr(coalesce(list_position(shared, letter) + 2, 1)) FOR letter IN ours], '')),
        concat(array_to_string([chr(coalesce(list_position(shared, letter) + 2, 2)) FOR letter IN theirs], ''))
    )::INTEGER AS distance
    FROM pairs
)
SELECT asked_name,
    (count(distance) OVER (PARTITION BY asked_name ORDER BY distance, suggested_name))::INTEGER AS position,
    request_count, suggested_name, distance, coalesce(system_count, 0) AS system_count, sid
FROM asked LEFT JOIN (FROM compared WHERE distance <= 2) USING (asked_name)
"""

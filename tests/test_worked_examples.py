"""Tests for reports on small tables with hand-calculated expected results."""

from datetime import date

import pytest

from sunledger.queries import access, places, quality, records, reports
from tests.tables import assert_same_rows, write_tables


def rows(columns, *values):
    """Build row dicts from tuples, assigning ascending pks so the first row for each natural key is live."""
    return [
        {"pk": pk, **dict(zip(columns.split(), row))}
        for pk, row in enumerate(values, 1)
    ]


def add_row_numbers(values):
    return [(row_number, *row) for row_number, row in enumerate(values, 1)]


def jan(day):
    return date(2022, 1, day)


COUNTRY_ROWS = rows("sid country_name", (7, "Land"))

# Friday 31 December and Saturday 1 January both fall in ISO week 52 of 2021.
YEAR_BOUNDARY_ROWS = rows(
    "sid gen_date generated_kwh exported_kwh efficiency_kwh_per_kw",
    (1, date(2021, 12, 31), 10, 4, 2),
    (1, jan(1), -2, None, 1),
    (1, jan(1), 99, 99, 99),
    (1, jan(3), 6, 1, None),
    (1, date(2022, 2, 1), None, None, None),
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def test_orphan_detection_checks_only_direct_parent(run):
    systems = rows("sid country_sid", (0, 7), (1, 0))
    yearly_rows = rows("sid gen_year", (0, 2021), (1, 2021), (7, 2021), (7, 2021))
    assert_same_rows(
        run(
            quality.find_orphans,
            countries=COUNTRY_ROWS,
            solar_systems=systems,
            yearly_generation=yearly_rows,
        ),
        [
            ("solar_systems", 2, "countries", 0),
            *(("yearly_generation", pk, "solar_systems", 7) for pk in (3, 4)),
        ],
    )


def test_constraint_check_counts_duplicate_keys_and_nulls(run):
    result_df = run(quality.check_constraints, daily_generation=YEAR_BOUNDARY_ROWS)
    violations = {
        "duplicate_key": 1,
        "null_generated_kwh": 1,
        "null_exported_kwh": 2,
        "null_efficiency_kwh_per_kw": 2,
    }
    violations |= {"null_peak_power": 5, "null_conditions": 5}
    assert_same_rows(
        result_df.filter("violations > 0"),
        [("daily_generation", *rule, 5) for rule in violations.items()],
    )
    assert result_df.count() == 4 + 4 + 9 + 12 + 12 + 11


def test_readings_are_flagged_only_when_thresholds_are_exceeded(run):
    daily_rows = rows(
        "sid gen_date generated_kwh exported_kwh efficiency_kwh_per_kw",
        *[
            (1, jan(1), 24, 24, 11.5),
            (1, jan(2), 25, None, 11),
            (1, jan(1), -5, 0, 0),
            (9, jan(1), -1, 0, 50),
        ],
    )
    assert_same_rows(
        run(
            quality.implausible_readings,
            daily_generation=daily_rows,
            solar_systems=rows("sid size_w", (1, 2000.0)),
        ),
        [
            (1, jan(2), rule, 2, 25.0)
            for rule in ("over_capacity", "efficiency_mismatch")
        ]
        + [(9, jan(1), rule, 4, -1.0) for rule in ("negative", "export_exceeds")],
    )


def test_reconciliation_uses_one_percent_tolerance(run):
    daily_rows = rows("sid gen_date generated_kwh", (1, jan(1), 60), (1, jan(3), 39))
    result_df = run(
        quality.reconcile_periods,
        daily_generation=daily_rows,
        weekly_generation=rows(
            "sid gen_year gen_week generated_kwh", (1, 2021, 52, 60), (1, 2022, 2, None)
        ),
        monthly_generation=rows(
            "sid gen_year gen_month generated_kwh", (1, 2022, 1, 100), (1, 2022, 2, 5)
        ),
        yearly_generation=rows("sid gen_year generated_kwh", (1, 2022, 100.01)),
    )
    expected = [
        ("weekly", 1, 2021, 52, 1, 60.0, 60.0, "agrees"),
        ("weekly", 1, 2022, 1, 1, 39.0, None, "daily_only"),
        ("weekly", 1, 2022, 2, 0, None, None, "no_data"),
        ("monthly", 1, 2022, 1, 2, 99.0, 100.0, "agrees"),
        ("monthly", 1, 2022, 2, 0, None, 5.0, "reported_only"),
        ("yearly", 1, 2022, 0, 2, 99.0, 100.01, "differs"),
    ]
    assert_same_rows(result_df, expected)


def test_trailing_gap_extends_to_max_date_in_table(run):
    expected = [(1, jan(2), jan(2), 1, False), (1, jan(4), date(2022, 2, 1), 29, True)]
    assert_same_rows(
        run(quality.daily_gaps, daily_generation=YEAR_BOUNDARY_ROWS), expected
    )


EMPTY_AGGREGATES = (0, *[None] * 6)
DECEMBER = (1, 10.0, 4.0, 2.0, 10.0, 10.0, 10.0)
JANUARY = (2, 4.0, 1.0, 1.0, -2.0, 6.0, 2.0)
WEEK_52 = (2, 8.0, 4.0, 1.5, -2.0, 10.0, 4.0)
WEEK_1 = (1, 6.0, 1.0, None, 6.0, 6.0, 6.0)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            reports.rollup_weekly,
            [
                (1, 2021, 52, *WEEK_52),
                (1, 2022, 1, *WEEK_1),
                (1, 2022, 5, *EMPTY_AGGREGATES),
            ],
        ),
        (
            reports.rollup_monthly,
            [
                (1, 2021, 12, *DECEMBER),
                (1, 2022, 1, *JANUARY),
                (1, 2022, 2, *EMPTY_AGGREGATES),
            ],
        ),
        (reports.rollup_yearly, [(1, 2021, *DECEMBER), (1, 2022, *JANUARY)]),
    ],
)
def test_rollups_across_year_boundary(run, job, expected):
    assert_same_rows(run(job, daily_generation=YEAR_BOUNDARY_ROWS), expected)


def test_rolling_sums_use_calendar_day_windows(run):
    expected = [
        (1, date(2021, 12, 31), 10.0, 10.0, 1, 10.0, 10.0),
        (1, jan(1), 8.0, 8.0, 2, -2.0, 8.0),
        (1, jan(3), 14.0, 14.0, 3, 4.0, 14.0),
        (1, date(2022, 2, 1), None, 6.0, 1, 4.0, 14.0),
    ]
    assert_same_rows(
        run(reports.rolling_generation, daily_generation=YEAR_BOUNDARY_ROWS), expected
    )


def test_missing_day_ends_outage(run):
    kwh_by_day = {
        1: 8,
        2: 4,
        3: 0,
        4: 0,
        5: 0,
        7: 0,
        8: 0,
        9: -1,
        10: 0,
        11: 0,
        12: 0,
        13: 0,
    }
    daily_rows = rows(
        "sid gen_date generated_kwh",
        *((1, jan(day), kwh) for day, kwh in kwh_by_day.items()),
    )
    expected = [
        (1, jan(3), jan(5), 3, False, 18.0),
        (1, jan(10), jan(13), 4, True, 24.0),
    ]
    assert_same_rows(run(reports.outage_runs, daily_generation=daily_rows), expected)


def test_country_yield_is_weighted_by_system_size_and_days(run):
    systems = rows(
        "sid country_sid size_w", (1, 7, 2000.0), (2, 7, 6000.0), (3, 7, 0.0)
    )
    daily_rows = rows(
        "sid gen_date generated_kwh",
        (1, jan(1), 8),
        (1, jan(2), 0),
        (2, jan(1), 22),
        (2, jan(2), -1),
    )
    daily_rows += [{"pk": 9, "sid": 3, "gen_date": jan(1), "generated_kwh": 5}]
    result_df = run(
        reports.country_monthly_yield,
        countries=COUNTRY_ROWS,
        solar_systems=systems,
        daily_generation=daily_rows,
    )
    assert_same_rows(result_df, [(7, "Land", 2022, 1, 2, 3, 30.0, 8.0, 3.0)])


def test_top_ten_ranking_breaks_ties_by_generation_and_sid(run):
    metrics = [
        (1, 5, None),
        (2, 5, 10),
        (3, 6, 1),
        (4, None, 99),
        *((sid, 1, 1) for sid in range(5, 14)),
    ]
    yearly_rows = rows(
        "gen_year sid efficiency_kwh_per_kw generated_kwh",
        *((2021, *row) for row in metrics),
    )
    systems = rows("sid country_sid", *((sid, 7) for sid in range(14)))
    result_df = run(
        reports.country_top_systems,
        countries=COUNTRY_ROWS,
        solar_systems=systems,
        yearly_generation=yearly_rows,
    )
    expected = [
        ("Land", position, sid, 12)
        for position, sid in enumerate([3, 2, 1, 5, 6, 7, 8, 9, 10, 11], 1)
    ]
    assert_same_rows(
        result_df.select("country_name", "position", "sid", "competitors"), expected
    )


def test_capacity_growth_is_cumulative_by_year(run):
    installations = [
        (1000.0, "01/01/70"),
        (2000.0, "5/6/19"),
        (500.0, "31/12/19"),
        (0.0, "01/01/20"),
        (9.0, "spring"),
    ]
    systems = rows(
        "sid country_sid size_w installation_date",
        *((sid, 7, *row) for sid, row in enumerate(installations)),
    )
    expected = [(7, "Land", 1970, 1, 1.0, 1, 1.0), (7, "Land", 2019, 2, 2.5, 3, 3.5)]
    assert_same_rows(
        run(reports.capacity_growth, countries=COUNTRY_ROWS, solar_systems=systems),
        expected,
    )


def test_yield_by_design_has_subtotals_for_all_grouping_sets(run):
    systems = rows(
        "sid latitude longitude orientation",
        (1, -30.0, 9.0, " North"),
        (2, 40.0, 9.0, "NORTH"),
    )
    monthly_rows = rows(
        "sid gen_month efficiency_kwh_per_kw",
        (1, 1, 2),
        (1, 2, 4),
        (2, 1, 12),
        (2, 2, 13),
    )
    monthly_rows = [row | {"gen_year": 2021} for row in monthly_rows]
    expected = [
        (hemisphere, orientation, shading, brand, *metrics)
        for hemisphere, metrics in {
            "south": (1, 2, 3.0),
            "north": (1, 1, 12.0),
            "ALL": (2, 3, 6.0),
        }.items()
        for orientation in ("north", "ALL")
        for shading in ("unknown", "ALL")
        for brand in ("unknown", "ALL")
    ]
    assert_same_rows(
        run(
            reports.yield_by_design,
            solar_systems=systems,
            monthly_generation=monthly_rows,
        ),
        expected,
    )


def test_export_earnings_are_grouped_by_currency(run):
    credits = [
        (100, "$1,204.50"),
        (100, " $-4.5 "),
        (10, "€3"),
        (4, "2"),
        (0, "$9"),
        (5, "-"),
        (5, "$$1"),
    ]
    monthly_rows = rows(
        "sid gen_year gen_month exported_kwh fit_credit",
        *((1, 2021, *row) for row in add_row_numbers(credits)),
    )
    assert_same_rows(
        run(
            reports.export_earnings,
            solar_systems=rows("sid country_sid", (1, 7)),
            monthly_generation=monthly_rows,
        ),
        [
            (7, 2021, "$", 1, 2, 1200.0, 200.0, 6.0),
            (7, 2021, "€", 1, 1, 3.0, 10.0, 0.3),
            (7, 2021, "none", 1, 1, 2.0, 4.0, 0.5),
        ],
    )


def test_retention_is_median_of_at_least_six_year_over_year_ratios(run):
    efficiencies_2021 = {1: [1, 8, 9, 10, 10, 30], 2: [8] * 7, 3: [10] * 5}
    readings = [
        (sid, year, month, 10 if year == 2020 else value)
        for sid, values in efficiencies_2021.items()
        for month, value in enumerate(values, 1)
        for year in (2020, 2021)
    ]
    result_df = run(
        reports.degradation_rates,
        solar_systems=rows("sid panel_brand", (1, "Acme"), (2, " ACME"), (3, "Acme")),
        monthly_generation=rows(
            "sid gen_year gen_month efficiency_kwh_per_kw", *readings
        ),
    )
    assert_same_rows(
        result_df, [(1, "acme", 6, 0.95, 0.875), (2, "acme", 7, 0.8, 0.875)]
    )


def test_peak_at_inverter_limit_counts_as_clipped(run):
    systems = rows(
        "sid size_w inverter_size_w number_of_inverters",
        (1, 6900.0, 2300.0, 2),
        (2, 900.0, 0.0, 1),
    )
    peaks = enumerate(["4.600kW", "4599w", "5KW", "0W", "-"], 1)
    daily_rows = rows(
        "sid gen_date peak_power",
        *((sid, jan(day), peak) for day, peak in peaks for sid in (1, 2)),
    )
    result_df = run(
        reports.inverter_clipping, solar_systems=systems, daily_generation=daily_rows
    )
    assert_same_rows(result_df, [(1, 2022, 4600.0, 3, 2, 5000.0, 1.5)])


def test_reading_is_compared_with_median_of_at_least_two_peers(run):
    systems = rows(
        "sid latitude longitude",
        (1, 10.0, 20.0),
        (2, 10.01, 20.0),
        (3, 10.02, 20.0),
        (4, 11.0, 20.0),
    )
    readings = [
        (1, jan(1), 1),
        (2, jan(1), 4),
        (3, jan(1), 6),
        (4, jan(1), 9),
        (1, jan(2), 3),
        (2, jan(2), 3),
    ]
    daily_rows = rows("sid gen_date efficiency_kwh_per_kw", *readings)
    assert_same_rows(
        run(
            places.peer_underperformance,
            solar_systems=systems,
            daily_generation=daily_rows,
        ),
        [
            (1, 2022, 1, 1, 1, 1 / 5),
            (2, 2022, 1, 1, 0, 4 / 3.5),
            (3, 2022, 1, 1, 0, 6 / 2.5),
        ],
    )


def test_system_with_one_percent_of_records_is_hot_key(run):
    sids = [0] * 100 + [1] * 4 + list(range(2, 298)) + [None] * 50
    result_df = run(
        records.approx_hot_systems,
        scraped_days=[{"record_id": 1, "sid": sid} for sid in sids],
    )
    assert_same_rows(result_df, [(0, 100, 400), (1, 4, 400)])


def test_lookup_by_pk_includes_non_live_rows(run):
    lookups = [
        ("by_pk", 3),
        ("by_pk", 3),
        ("by_pk", 77),
        ("by_pk", None),
        ("by_name", 1),
    ]
    requests = [
        dict(zip(["request_id", "kind", "daily_pk"], request))
        for request in add_row_numbers(lookups)
    ]
    matched_row = (True, 1, jan(1), 99.0, 99.0, 99.0, None, None, None)
    unmatched_row = (False, *[None] * 8)
    assert_same_rows(
        run(
            access.lookup_by_pk,
            lookup_requests=requests,
            daily_generation=YEAR_BOUNDARY_ROWS,
        ),
        [
            (1, 3, *matched_row),
            (2, 3, *matched_row),
            (3, 77, *unmatched_row),
            (4, None, *unmatched_row),
        ],
    )


def test_upsert_uses_latest_crawl_across_equivalent_period_labels(run):
    scraped_rows = [
        (2, 1, "weekly", "2023-00", "1.5MWh"),
        (1, 1, "weekly", "2022-52", "9kWh"),
        (1, 1, "yearly", "2022", "junk"),
        (1, 1, "Yearly", "2021", "9kWh"),
        (1, 9, "yearly", "2021", "9kWh"),
    ]
    columns = ["record_id", "crawl_id", "sid", "grain", "period_text", "generated_text"]
    result_df = run(
        records.upsert_periods,
        scraped_periods=[
            dict(zip(columns, record)) for record in add_row_numbers(scraped_rows)
        ],
        solar_systems=rows("sid", (1,)),
        yearly_generation=rows(
            "sid gen_year generated_kwh",
            (1, 2021, 5),
            (1, 2022, 6),
            (1, 2022, 7),
            (9, 2021, 8),
        ),
    )
    assert_same_rows(
        result_df.select(
            "grain",
            "sid",
            "gen_year",
            "period_no",
            "generated_kwh",
            "action",
            "stored_pk",
            "record_id",
        ),
        [
            ("weekly", 1, 2022, 52, 1500.0, "inserted", None, 1),
            ("yearly", 1, 2021, 0, 5.0, "kept", 1, None),
            ("yearly", 1, 2022, 0, None, "updated", 2, 3),
            ("yearly", 9, 2021, 0, 8.0, "kept", 4, None),
        ],
    )

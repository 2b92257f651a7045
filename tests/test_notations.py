"""Test the site's value parsers on known cases and against a Python reference on fuzzed input."""

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, struct, when

from sunledger.functions import periods, text, units
from sunledger.schemas import SERIES
from tests import brute_force, odd_tables


def read(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    ).coalesce(1)
    return dict(df.select("value", column_fn(col("value"))).collect())


def generate_fuzzed_texts(originals, count=1500):
    """Return the originals plus random variants with one or two characters inserted, deleted or replaced."""
    rng = random.Random(1)
    texts = set(originals)
    for _ in range(count):
        value = rng.choice(originals) or ""
        for _ in range(rng.choice([1, 1, 2])):
            index = rng.randrange(len(value) + 1)
            inserted = rng.choice(["", *"0123456789" * 3, *",.-/: \n\xa0kWM٣"])
            value = value[:index] + inserted + value[index + rng.randrange(2) :]
        texts.add(value)
    return list(texts)


@pytest.mark.parametrize(
    ("notation", "cases"),
    [
        (
            units.energy_kwh,
            {
                "850Wh": Decimal("0.85"),
                "1,234.5kWh": Decimal("1234.5"),
                "1.5MWh": 1500,
                "5KWH": None,
            },
        ),
        (
            units.energy_kwh,
            {
                "0.0005Wh": Decimal("0.000001"),
                "0.0004" + "9" * 60 + "Wh": 0,
                "0" * 60 + "1kWh": 1,
            },
        ),
        (
            units.energy_kwh,
            {
                "999999999999.9999995kWh": None,
                "9" * 60 + "Wh": None,
                "-.0005Wh": Decimal("-0.000001"),
            },
        ),
        (
            units.efficiency_kwh_per_kw,
            {"1.2mwh/kw": 1200, "500Wh/kW": Decimal("0.5"), "2kWh": None},
        ),
        (
            units.power_w,
            {"250W": 250, "5.5kW": 5500, "1mw": 10**6, "250": None, "5 kW": None},
        ),
        (units.tilt_degrees, {"22.5 Degrees": 22.5, "-3.": -3, " 5": None}),
        (
            units.credit_amount,
            {
                " $1,204.50\xa0": Decimal("1204.5"),
                "£-2": -2,
                "-£2": None,
                "-": None,
                "7": 7,
            },
        ),
        (units.credit_currency, {" €3": "€", "3": "none"}),
        (
            periods.day,
            {
                "01/02/68": date(2068, 2, 1),
                "1/2/69": date(1969, 2, 1),
                "31/02/23": None,
                "1/2/2023": None,
            },
        ),
        (
            periods.clock,
            {
                "12:05AM": "00:05:00",
                "12:05PM": "12:05:00",
                "1:5pm": "13:05:00",
                "13:00PM": None,
            },
        ),
        (
            periods.month_start,
            {"Jan 23": date(2023, 1, 1), "DEC 99": date(2099, 12, 1), "Sept 22": None},
        ),
        (
            text.trim,
            {
                "\n\t a b\xa0\N{EM SPACE}": "a b",
                "\N{ZERO WIDTH SPACE}a": "\N{ZERO WIDTH SPACE}a",
                " ": "",
            },
        ),
    ],
)
def test_parses_known_cases(spark, notation, cases):
    assert read(spark, notation, cases) == cases


@pytest.mark.parametrize(
    ("notation", "plain", "originals"),
    [
        (units.energy_kwh, brute_force.energy, odd_tables.ENERGIES),
        (units.efficiency_kwh_per_kw, brute_force.efficiency, odd_tables.EFFICIENCIES),
        (units.power_w, brute_force.power, odd_tables.POWERS),
        (units.count, brute_force.count, [None, "7", "123456789"]),
        (units.coordinate, brute_force.coordinate, [None, "-33.87", "151"]),
        (units.tilt_degrees, brute_force.tilt, [None, "22.5 Degrees", "5"]),
        (periods.day, brute_force.day, odd_tables.DAYS + odd_tables.INVALID_DAYS),
        (periods.clock, brute_force.clock, odd_tables.CLOCK_TIMES),
        (text.trim, brute_force.trim, odd_tables.TEXTS),
    ],
)
def test_parsers_match_python_reference_on_fuzzed_input(
    spark, notation, plain, originals
):
    texts = generate_fuzzed_texts(originals)
    assert read(spark, notation, texts) == {value: plain(value) for value in texts}


@pytest.mark.parametrize("grain", ["weekly", "monthly", "yearly"])
def test_period_labels_parse_to_calendar_keys(spark, grain):
    week_labels = [
        f"{year}-{week:02d}" for year in range(1990, 2041) for week in range(55)
    ]
    labels = generate_fuzzed_texts(odd_tables.PERIODS[grain]) + week_labels

    def parse_period_key(label):
        start = periods.period_start(grain, label)
        return when(
            start.isNotNull(),
            struct(*periods.period_key_columns(grain, start).values()),
        )

    assert read(spark, parse_period_key, labels) == {
        label: brute_force.period(grain, label) for label in labels
    }
    assert tuple(periods.period_key_columns(grain, "day")) == SERIES[grain].key[1:]


def test_formats_numbers_as_plain_decimals(spark):
    cases = {
        5000.0: "5000",
        -33.87: "-33.87",
        -4e-7: "0",
        5e-7: "0.000001",
        2.5e7: "25000000",
        1e40: "1" + "0" * 40,
    }
    assert read(spark, text.plain_decimal, [*cases, None], "double") == {
        **cases,
        None: None,
    }

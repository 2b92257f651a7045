"""Synthetic store and input tables covering the edge cases that real data may contain."""

import datetime
import itertools
import math
import random

from tests import site

NAN, INF = math.nan, math.inf
BASE_DATE = datetime.date(2020, 12, 1)
FETCHED_AT = datetime.datetime(2023, 3, 26, 1, 30)

TEXTS = [
    None,
    "",
    " ",
    "home",
    "Home",
    " home\xa0",
    "Café",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "屋根 ☀",
    "NULL",
]
LONG_TEXTS = [
    'a,"b"\r\nc',
    "\\N",
    "\\\\N",
    "a\\",
    '"',
    '""',
    "one\rtwo",
    "line\n",
    "# 0800 ",
    "😀" * 20_000,
]
ENERGIES = [
    *(
        None,
        "",
        "-",
        "0Wh",
        "850Wh",
        "0.85kWh",
        "1,234.5kWh",
        "1.005MWh",
        "-0.120kWh",
        ".5kWh",
        "5.kWh",
        "5 kWh",
    ),
    *(
        "5kwh",
        "5kWh\n",
        "0.0005Wh",
        "-0.0005Wh",
        "999999999999.9999994kWh",
        "1000000000MWh",
        "٣kWh",
        "1e3kWh",
    ),
]
EFFICIENCIES = [None, "-", "2.5kWh/kW", "2500WH/KW", "1.2mwh/kw", "NaNkWh/kW", "2.5kWh"]
POWERS = [
    None,
    "-",
    "0W",
    "250w",
    "4.600kW",
    "4600W",
    "5KW",
    "1MW",
    "5 kW",
    "250",
    "-3W",
]
CLOCK_TIMES = [
    None,
    "-",
    "12:05AM",
    "12:05PM",
    "1:5pm",
    "09:30aM",
    "13:00PM",
    "0:30AM",
    "1:60PM",
    "1:30 PM",
]
DAYS = [
    "01/12/20",
    "1/12/20",
    "2/12/20",
    "31/12/20",
    "03/01/21",
    "29/02/20",
    "01/02/68",
    "1/2/69",
]
INVALID_DAYS = [
    None,
    "Total",
    "29/02/21",
    "01/12/2020",
    " 01/12/20",
    "01/12/20\n",
    "0/12/20",
    "1/13/20",
]
PERIODS = {
    "weekly": [
        "2020-52",
        "2021-00",
        "2021-0",
        "2021-1",
        "2021-53",
        "2024-00",
        "2024-01",
        "2022-54",
        "0000-01",
        None,
    ],
    "monthly": [
        "Dec 20",
        "DEC 20",
        "jan 21",
        "DEC 99",
        "Jan 2021",
        "Sept 22",
        "Jan  21",
        "Total",
        None,
    ],
    "yearly": ["2020", "2021", "0001", "0000", "21", "2021*", " 2021", None],
}
COORDINATES = [
    (10.0, 20.0),
    (10.0, 179.999),
    (10.0, -179.999),
    (89.9999, 0.0),
    (89.9999, 180.0),
    (70.0, 30.0),
    (-33.87, 100.0),
]
EDGE_CASE_COORDINATES = [
    (None, 5.0),
    (0.0, 0.0),
    (-0.0, 17.0),
    (NAN, 1.0),
    (1.0, INF),
    (151.21, -33.87),
    (68.6, 30.0),
    (-4e-7, -40.0),
]

SIDS = range(40)


def generate_tables(seed=7):
    """Generate seeded random rows for every table, keyed by table name."""
    choice = random.Random(seed).choice
    pks = itertools.count(-2)

    def random_sid():
        return choice([0, 0, 1, 1, 2, 3, choice(SIDS), choice(SIDS), 41, 45, 99, None])

    def random_measure():
        return choice(
            [None, 0, 0, 0, 0.85, 1.25, 2.5, 2.5, 5, 12, 12.000001, -0.12, 60, 1234.5]
        )

    def make_system(sid):
        latitude, longitude = choice(COORDINATES[:3] * 3 + COORDINATES)
        jittered = (latitude - choice([0, 0, 0.01, 0.015, 0.03, 0.2]), longitude)
        latitude, longitude = EDGE_CASE_COORDINATES[sid - 32] if sid >= 32 else jittered
        return {
            "sid": sid,
            "pk": next(pks),
            "id": choice([None, 0, 5, sid]),
            "country_sid": choice([0, 7, 7, 7, 8, 9, 10, 11, 12, 200]),
            "system_name": choice([*TEXTS, f"Roof {sid}", f"Roof {sid}"]),
            "latitude": latitude,
            "longitude": longitude,
            "size_w": choice(
                [5000.0, 5000.0, 5000.0, 1234.5678905, 2.5e7, None, 0.0, -1.0, NAN, INF]
            ),
            "panel_brand": choice(TEXTS),
            "orientation": choice(
                [None, "", "North", " south\xa0", "SOUTH EAST", "East/West"]
            ),
            "number_of_inverters": choice([None, 0, 1, 2]),
            "inverter_size_w": choice([None, 0.0, 2300.0, 4600.0, -5.0, NAN]),
            "post_code": choice([None, "", "0800", " Q1 "]),
            "installation_date": choice(DAYS + INVALID_DAYS[:3]),
            "shading": choice([None, "No", "no ", "ALL", "unknown"]),
            "tilt_deg": choice([None, 0.0, 22.5, NAN]),
            "comments": choice(TEXTS) if sid >= len(LONG_TEXTS) else LONG_TEXTS[sid],
        }

    def random_energy_fields():
        return {
            "generated_kwh": random_measure(),
            "efficiency_kwh_per_kw": random_measure(),
            "exported_kwh": random_measure(),
        }

    def make_daily_row(sid, offset):
        return {
            "pk": next(pks),
            "sid": sid,
            "gen_date": BASE_DATE + datetime.timedelta(offset),
            **random_energy_fields(),
            **({"generated_kwh": 0} if offset % 25 >= 20 else {}),
            "peak_power": choice(POWERS),
            "peak_time": choice([None, "12:00:00", "13:30:00", "noon"]),
            "conditions": choice(
                [None, "Fine", "Showers", "SHOWERS", " Showers", "Not Sure"]
            ),
        }

    def make_period_row(sid, **key):
        credit = choice(
            [None, "-", "$1,204.50", " €3 ", "£-2.5", "-£2.5", "¤.5", "7", "$$1", "$"]
        )
        return {
            "pk": next(pks),
            "sid": sid,
            **key,
            **random_energy_fields(),
            "fit_credit": credit,
            "low_kwh": random_measure(),
        }

    def make_metadata(record_id):
        return {
            "record_id": record_id,
            "crawl_id": choice([1, 2, 2, 3, 10**15]),
            "sid": random_sid(),
            "fetched_at": FETCHED_AT,
        }

    def random_energy_texts():
        return {
            "generated_text": choice(ENERGIES),
            "efficiency_text": choice(EFFICIENCIES),
            "exported_text": choice(ENERGIES),
        }

    def make_scraped_day(record_id):
        return {
            **make_metadata(record_id),
            **random_energy_texts(),
            "date_text": choice(DAYS * 3 + INVALID_DAYS),
            "peak_power_text": choice(POWERS),
            "peak_time_text": choice(CLOCK_TIMES),
            "conditions_text": choice(
                [None, "\xa0", "\n\tFine", "fine\N{IDEOGRAPHIC SPACE}"]
            ),
            "temperature_text": choice(
                [None, "-", "9 to 21C", "-3 to 4C", "30 to 41C", "9 to 21"]
            ),
        }

    def make_scraped_period(record_id):
        grain = choice(list(PERIODS))
        period_fields = {
            "grain": choice([grain] * 8 + [None, "Weekly"]),
            "period_text": choice(PERIODS[grain]),
        }
        return {
            **make_metadata(record_id),
            **period_fields,
            **choice(
                [{}, {"generated_text": choice(ENERGIES[4:6])}, random_energy_texts()]
            ),
        }

    def make_scraped_system(record_id):
        form = [
            choice(["20", "20", "9" * 10]),
            choice(POWERS),
            choice(POWERS[4:6]),
            " Acme",
            "",
            "1",
            None,
            "0W",
            "0800",
        ]
        form += [
            "spring",
            "No",
            choice(["22.5 Degrees", "22.5 Degrees", "22.", " 5", "-"]),
            choice(TEXTS),
        ]
        fields_by_kind = {
            "ladder": {
                "id": choice([None, 3]),
                "country_sid": choice([None, 0, 7, 200]),
                "system_name": choice(TEXTS),
            },
            "location": {
                "latitude_text": choice([None, "-", "-33.87", "1.2.3"]),
                "longitude_text": choice(["400", ".5"]),
            },
            "info": {
                "form_values": choice(
                    [form, form, form, [*form, "Save"], form[:12], [], None]
                )
            },
            "team": {},
        }
        kind = choice(["ladder", "ladder", "location", "info", "info", "info", "team"])
        return {**make_metadata(record_id), "kind": kind, **fields_by_kind[kind]}

    def make_lookup_request(request_id):
        return {
            "request_id": request_id,
            "kind": choice(
                ["by_pk", "by_name", "get_or_create", "get_or_create", "other"]
            ),
            "daily_pk": choice([None, 0, 50, 50, 300, 10**12]),
            "system_name": choice([*TEXTS, "Roof 3", "Roof 4", f"New {request_id}"]),
            "country_sid": choice([None, 0, 7, 7, 200]),
            "default_sid": choice([None, 3, 60, 61, 100 + request_id]),
            "default_id": choice([None, 9]),
        }

    def with_duplicates(rows):
        return rows + rows[::7]

    def resample(values):
        """Return the values with a few randomly dropped and a few duplicated."""
        return [
            value for value in values for _ in range(choice([0, 1, 1, 1, 1, 1, 1, 2]))
        ]

    country_names = [
        "Nullland",
        "Ö East/West",
        "ö east/west",
        "007",
        "a=b%20: *?",
        "",
        "Ñ" * 300,
        "Empty",
    ]
    country_lines = [
        "A:1",
        "",
        "no colon",
        " A:2",
        "A:3 \xa0",
        "B:",
        ":4",
        "C:5:6",
        "D: 7",
        "E:" + "9" * 19,
        "Ö:0\t",
        "B:x",
        "a:8",
    ]
    reporting_sids = [*range(16), 99]
    months = list(itertools.product(range(2018, 2022), range(1, 13)))
    return {
        "countries": [
            {"sid": sid, "pk": 100 - sid, "country_name": name}
            for sid, name in zip([0, *range(7, 14)], country_names)
        ],
        "solar_systems": [make_system(sid) for sid in SIDS],
        "daily_generation": [
            make_daily_row(*key)
            for key in resample(itertools.product(reporting_sids, range(50)))
        ][::-1],
        "weekly_generation": [
            make_period_row(sid, gen_year=year, gen_week=week)
            for sid, (year, week) in resample(
                itertools.product(reporting_sids, [(2020, 52), (2020, 53), (2021, 1)])
            )
        ],
        "monthly_generation": [
            *(
                make_period_row(sid, gen_year=y, gen_month=m)
                for sid, (y, m) in resample(itertools.product(reporting_sids, months))
            ),
            {"pk": next(pks), "sid": 0, "gen_year": 2020, "gen_month": 12},
            make_period_row(1, gen_year=2020, gen_month=13),
        ],
        "yearly_generation": [
            make_period_row(sid, gen_year=year)
            for sid, year in resample(itertools.product([*SIDS, 99], [2020, 2021]))
        ],
        "scraped_days": with_duplicates(
            [make_scraped_day(record_id) for record_id in range(600)]
        ),
        "scraped_periods": with_duplicates(
            [make_scraped_period(record_id) for record_id in range(600)]
        ),
        "scraped_systems": with_duplicates(
            [make_scraped_system(record_id) for record_id in range(300)]
        ),
        "lookup_requests": [
            make_lookup_request(request_id) for request_id in range(300)
        ],
        "country_lines": [
            {"line_no": line_no, "line_text": text}
            for line_no, text in enumerate(country_lines)
        ][::-1],
        "crawl_pages": site.make_edge_case_crawls(),
    }

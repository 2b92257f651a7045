"""Tests that yield service responses are parsed as strict JSON. The responses built here are synthetic."""

import datetime
import json
from calendar import monthrange
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from sunledger.operators.yield_service import EXPECTED_YIELDS, parse_estimates
from sunledger.queries import places, places_sql
from sunledger.schemas import YIELD_ANSWERS
from tests.tables import (
    assert_same_rows,
    parametrize_jobs,
    create_df,
    open_duckdb,
    read_rows,
    write_tables,
)


def grid_body(*yields):
    return json.dumps(
        {
            "outputs": {
                "monthly": {
                    "fixed": [{"month": m, "E_m": y} for m, y in enumerate(yields, 1)]
                }
            }
        }
    )


def off_grid_body(*yields):
    return json.dumps(
        {
            "outputs": {
                "monthly": [{"E_d": y, "month": m} for m, y in enumerate(yields, 1)][
                    ::-1
                ]
            }
        }
    )


def parse_yield_response(url, body):
    """Return the 12 monthly yield estimates in kWh, or None if the response is invalid."""
    endpoint = url.partition("?")[0].rpartition("/")[2]
    try:
        monthly = json.loads(body, parse_float=Decimal, parse_constant=int)["outputs"][
            "monthly"
        ]
        field = {"PVcalc": "E_m", "SHScalc": "E_d"}[endpoint]
        entries = sorted(
            (entry["month"], entry[field])
            for entry in (monthly["fixed"] if field == "E_m" else monthly)
        )
    except (KeyError, TypeError, ValueError):
        return None
    is_valid = all(
        type(m) is int and type(value) in (int, Decimal) and 0 <= value < 10**11
        for m, value in entries
    )
    if is_valid and [month for month, _ in entries] == list(range(1, 13)):
        kwh = [
            Decimal(value) * (monthrange(2021, m)[1] if field == "E_d" else 1000) / 1000
            for m, value in entries
        ]
        return [value.quantize(Decimal("0.000001"), ROUND_HALF_UP) for value in kwh]
    return None


@parametrize_jobs(places.ingest_yield_answers)
def test_ingest_selects_latest_valid_response_per_system(result, data_dir):
    responses_by_url, expected = defaultdict(list), []
    for row in sorted(
        read_rows(data_dir, YIELD_ANSWERS.name),
        key=lambda row: (row["fetched_at"], row["answer_id"]),
    ):
        responses_by_url[row["url"]].append(
            (row["answer_id"], parse_yield_response(row["url"], row["body"]))
        )
    for sid, url in (
        open_duckdb(data_dir)
        .sql(f"SELECT sid, url FROM ({places_sql.PLAN_YIELD_REQUESTS})")
        .fetchall()
    ):
        valid_responses = [
            (answer_id, sum(monthly_kwh))
            for answer_id, monthly_kwh in responses_by_url[url]
            if monthly_kwh
        ]
        status = (
            "loaded"
            if valid_responses
            else (
                "unusable"
                if responses_by_url[url]
                else "unasked" if url else "no_request"
            )
        )
        expected.append(
            (
                sid,
                url,
                status,
                len(responses_by_url[url]),
                len(valid_responses),
                *(valid_responses or [(None, None)])[-1],
            )
        )
    assert_same_rows(result, expected)


def test_parse_estimates_matches_strict_json_parser_on_edge_cases(spark):
    bodies = [
        None,
        "",
        "null",
        "[]",
        "<html>Busy",
        '{"outputs": {"monthly": {"fixed": 3}}}',
    ]
    for build_body in (grid_body, off_grid_body):
        valid_body = build_body(*range(11), 777)
        yields = [
            "0",
            "-0.0",
            "-1e-30",
            "1.5E2",
            "0.0000005",
            "0.0005",
            "99999999999.9999996",
            "1e11",
            "1e400",
            "NaN",
        ]
        bodies += [
            valid_body.replace("777", text)
            for text in (*yields, "null", '"7"', "true", "[7]", "07")
        ]
        months = ["11", "13", '"12"', "12.5", "null", "268"]
        bodies += [
            valid_body.replace('"month": 12', f'"month": {text}') for text in months
        ]
        bodies += [
            f" \n{valid_body}\t",
            valid_body[:-1],
            f"{valid_body} x",
            f"{valid_body}]",
            f"{valid_body}, {valid_body}",
            valid_body.replace('"', "'"),
        ]
        bodies += [build_body(*range(11)), build_body(*range(13))]
    url_templates = [
        f"https://yield.example/{endpoint}?n={{}}&next=/PVcalc"
        for endpoint in ("PVcalc", "SHScalc", "MyPVcalc")
    ]
    responses = [
        {"answer_id": 1, "url": url.format(n), "body": body}
        for url in url_templates
        for n, body in enumerate(bodies)
    ]
    actual = dict(
        parse_estimates(create_df(spark, YIELD_ANSWERS, responses))
        .select("url", "expected_kwh")
        .collect()
    )
    for response in responses:
        assert actual[response["url"]] == parse_yield_response(
            response["url"], response["body"]
        ), response


def test_monthly_generation_is_compared_with_latest_estimate(spark, store, tmp_path):
    location = {"country_sid": 1, "latitude": 45.0, "longitude": 8.0}
    systems = [
        {"sid": 1, "pk": 1, **location, "size_w": 5000.0, "inverter_size_w": 4600.0},
        {"sid": 2, "pk": 2, **location, "size_w": 300.0},
        {"sid": 3, "pk": 3, **location},
    ]
    readings = [
        (1, 1, 150),
        (1, 2, 290),
        (1, 13, 400),
        (1, 4, None),
        (2, 1, 31),
        (3, 1, 5),
        (9, 1, 5),
        (1, 1, 999),
    ]
    monthly_rows = [
        {
            "pk": pk,
            "sid": sid,
            "gen_year": 2022,
            "gen_month": month,
            "generated_kwh": kwh,
        }
        for pk, (sid, month, kwh) in enumerate(readings)
    ]
    requests_df = places.plan_yield_requests(
        spark, write_tables(tmp_path / "systems", solar_systems=systems)
    )
    urls = dict(requests_df.select("sid", "url").collect())
    bodies = [
        (1, grid_body(*[1] * 12)),
        (1, grid_body(200, *[300] * 11)),
        (1, "Busy"),
        (2, off_grid_body(*[500] * 12)),
    ]
    responses = [
        {
            "answer_id": -day,
            "url": urls[sid],
            "fetched_at": datetime.datetime(2023, 1, day),
            "body": body,
        }
        for day, (sid, body) in enumerate(bodies, 1)
    ]
    input_dir = write_tables(
        tmp_path,
        solar_systems=systems,
        monthly_generation=monthly_rows,
        yield_answers=responses,
    )
    assert_same_rows(
        places.compare_yield_estimates(spark, input_dir),
        [
            (1, 2022, 1, 150.0, 200.0, 0.75, 50.0, "shortfall"),
            (1, 2022, 2, 290.0, 300.0, 290 / 300, 10.0, "as_expected"),
            (1, 2022, 13, 400.0, None, None, None, "no_estimate"),
            (2, 2022, 1, 31.0, 15.5, 2.0, 0.0, "as_expected"),
            (3, 2022, 1, 5.0, None, None, None, "no_estimate"),
        ],
    )
    for _ in range(2):
        places.ingest_yield_answers(spark, input_dir, output=store.location)
    assert store.read(EXPECTED_YIELDS).count() == 24
    assert_same_rows(
        store.read(EXPECTED_YIELDS).filter("gen_month = 2"),
        [(1, 2, 300.0, -2), (2, 2, 14.0, -4)],
    )

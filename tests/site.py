"""Synthetic HTML pages that mimic the structure of the crawled site."""

import datetime

BASE_URL = "https://solar.example/"
SPEC_FORM_VALUES = [
    "20",
    "250W",
    "5kW",
    "Acme",
    "North",
    "1",
    "Volta",
    "4600W",
    "0800",
    "01/02/19",
    "No",
    "22.5 Degrees",
    "",
]


def make_fetch(crawl_id, path, html):
    fetched_at = datetime.datetime(2023, 3, 26) + datetime.timedelta(
        minutes=47 * len(path) % 240
    )
    return {
        "crawl_id": crawl_id,
        "url": BASE_URL + path,
        "fetched_at": fetched_at,
        "html": html,
    }


def pager(next_query):
    return (
        ""
        if next_query is None
        else f'<a href="?{next_query.replace("&", "&amp;")}">Next &raquo;</a>'
    )


def ladder(entries, next_query=None):
    """Build a ladder page with one row per (link query string, name, country) entry."""
    rows = (
        f'<tr class="e2"><td>1<td><a href="list.jsp?{query}">{name}</a><td>5kW<td>{country}'
        for query, name, country in entries
    )
    return f"<table>{''.join(rows)}</table>{pager(next_query)}"


def make_generation_page(rows, next_query=None):
    """Build a daily or period page with one data row per list of cells."""
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return f'<table id="tb"><tr><td>title</td></tr><tr><th>Date</th></tr>{body}</table>{pager(next_query)}'


def form(values):
    rows = "".join(
        f'<tr><td>label</td><td><input value="{value}"></td></tr>' for value in values
    )
    return f"<table>{rows}</table>"


def make_map_page(latitude, longitude):
    return f"<script>var mymap = L.map('m', {{center: [{latitude}, {longitude}], zoom: 9}});</script>"


def make_edge_case_crawls():
    """Build fetches covering renamed countries, moved systems, and converging, cyclic or incomplete pagination."""
    ladder_path = "ladder.jsp?f=1&country=7"
    daily_path = "list.jsp?id=5&sid=1"
    daily_row = [
        "02/12/20",
        "850Wh",
        "2.5kWh/kW",
        "-",
        "3.1kW",
        "1:05PM",
        " Fine&nbsp;",
        "9 to 21C",
        "",
    ]
    monthly_row = [
        "Dec 20",
        "1.005MWh",
        "6.7kWh/kW",
        "400kWh",
        "&#8364;12.00",
        "9kWh",
        "41kWh",
        "33.5kWh",
    ]
    fetches = [
        make_fetch(
            1,
            ladder_path,
            ladder(
                [
                    ("sid=1&id=5", " Roof A ", " ö EAST/west "),
                    ("sid=2", "B", "Elsewhere"),
                ],
                "f=1&country=7&p=1",
            ),
        ),
        make_fetch(
            1,
            f"{ladder_path}&p=1",
            ladder([("sid=50", "", "Ö East/West"), ("id=3", "No sid", "Ö East/West")]),
        ),
        make_fetch(
            2,
            ladder_path,
            ladder(
                [("sid=51&sid=52", "Renamed", "Newland"), ("sid=0", "Zero", "Newland")]
            ),
        ),
        make_fetch(
            3,
            ladder_path,
            ladder([("sid=53", "Held back", "Newest")], "f=1&country=7&p=1"),
        ),
        make_fetch(3, f"{ladder_path}&p=1", None),
        make_fetch(
            1,
            "ladder.jsp?country=0&f=1",
            ladder([("sid=1", "Moved", "Nullland"), ("sid=54", "New", "Nullland")]),
        ),
        make_fetch(
            1,
            "ladder.jsp?f=1&country=30",
            ladder([("sid=55", "Nameless", ""), ("sid=56", "C", "Country_30")]),
        ),
        make_fetch(1, "ladder.jsp?f=1&country=31", ladder([], "f=1&country=31&p=1")),
        make_fetch(
            1, "ladder.jsp?f=1&country=31&p=1", ladder([("sid=57", "Late", "Lateland")])
        ),
        make_fetch(1, "display.jsp?sid=1", form(SPEC_FORM_VALUES)),
        make_fetch(2, "display.jsp?sid=1", form(SPEC_FORM_VALUES[:12])),
        make_fetch(2, "display.jsp?sid=50", form(["x", *SPEC_FORM_VALUES])),
        make_fetch(2, "display.jsp?sid=50&v=2", form([*SPEC_FORM_VALUES, "Save"])),
        make_fetch(2, "display.jsp?sid=99", form(SPEC_FORM_VALUES)),
        make_fetch(1, "listmap.jsp?sid=1", make_map_page("-33.87", "151.21")),
        make_fetch(2, "listmap.jsp?sid=1", "<p>Too many requests"),
        make_fetch(1, "listmap.jsp?sid=0", make_map_page("1.2.3", "400")),
        make_fetch(1, "listmap.jsp?sid=54", make_map_page("10", "20")),
        make_fetch(
            1,
            daily_path,
            make_generation_page(
                [
                    daily_row,
                    ["01/12/20", "1kWh"],
                    ["01/12/20", "2kWh"],
                    ["Total", "3kWh"],
                ],
                "id=5&sid=1&p=9",
            ),
        ),
        make_fetch(
            1,
            f"{daily_path}&p=9",
            make_generation_page(
                [["2/12/20", "junk"], ["01/06/22", "4kWh"]], "id=5&sid=1&p=2"
            ),
        ),
        make_fetch(
            1,
            f"{daily_path}&p=2",
            make_generation_page([["01/06/22", "5kWh"], ["02/06/22", "n/a"], []]),
        ),
        make_fetch(
            1,
            "list.jsp?sid=1",
            make_generation_page([["01/06/22", "6kWh"]], "id=5&sid=1"),
        ),
        make_fetch(
            2,
            daily_path,
            make_generation_page([["01/06/22", "7kWh"]], "id=5&sid=1&p=2"),
        ),
        make_fetch(
            3,
            daily_path,
            make_generation_page([["01/06/22", "8kWh"]], "id=5&sid=1&p=1"),
        ),
        make_fetch(
            3,
            f"{daily_path}&p=1",
            make_generation_page([["03/06/22", "9kWh"]], "id=5&sid=1"),
        ),
        make_fetch(
            1, "list.jsp?sid=2", make_generation_page([["01/06/22", "1kWh"]], "sid=2")
        ),
        make_fetch(
            1,
            "list.jsp?sid=3",
            make_generation_page([["01/06/22", "1kWh"]], "id=5&sid=1&p=2"),
        ),
        make_fetch(
            1,
            "list.jsp?sid=4",
            make_generation_page([["01/06/22", "1kWh"]]) + "<a>Next</a>",
        ),
        make_fetch(
            1, "list.jsp?sid=5&p=1", make_generation_page([["01/06/22", "1kWh"]])
        ),
        make_fetch(
            1, "list.jsp?sid=51", make_generation_page([["01/06/22", "1,000Wh"]])
        ),
        make_fetch(
            1,
            "list.jsp?sid=99",
            make_generation_page([["01/06/22", "1kWh"], ["Total"]]),
        ),
        make_fetch(
            1,
            "aggregate.jsp?id=5&sid=1&t=w",
            make_generation_page(
                [["2020-52", "1kWh"], ["2021-00", "2kWh"], ["2022-54"]]
            ),
        ),
        make_fetch(
            1,
            "aggregate.jsp?t=m&sid=1",
            make_generation_page([monthly_row, ["Sept 22"]]),
        ),
        make_fetch(
            1,
            "aggregate.jsp?t=y&sid=54&t=w",
            make_generation_page([["2022", "1MWh"], ["0000"]]),
        ),
        make_fetch(1, "aggregate.jsp?sid=1&t=q", make_generation_page([monthly_row])),
        make_fetch(1, "teamlist.jsp?sid=1", make_generation_page([daily_row])),
        make_fetch(1, "list.jsp?sid=x1&sid=1", make_generation_page([daily_row])),
        make_fetch(1, "list.jsp?sid=" + "9" * 19, None),
        make_fetch(1, "list.jsp", "Ünknown"),
    ]
    return fetches + fetches[::3]

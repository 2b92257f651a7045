"""Row-by-row reference implementation of the collection run in plain Python, sharing no logic with the library."""

import re
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from html.parser import HTMLParser
from urllib.parse import parse_qsl

from sunledger.schemas import SERIES, SPEC_FIELDS, STORE_TABLES
from tests.tables import read_rows

PAGINATED_KINDS = ("ladder", *SERIES)


def trim(text):
    return text and re.sub(r"\A[^\S\x1c-\x1f]+|[^\S\x1c-\x1f]+\Z", "", text)


def parse_quantity(text, unit_factors, flags=0):
    match = re.fullmatch(
        rf"(-?[0-9,]*\.?[0-9]+)({'|'.join(unit_factors)})", text or "", flags | re.ASCII
    )
    if not match:
        return None
    with localcontext(prec=200):
        factor = unit_factors[match[2].lower() if flags else match[2]]
        value = (Decimal(match[1].replace(",", "")) * Decimal(factor)).quantize(
            Decimal("1e-6"), ROUND_HALF_UP
        )
        return value if abs(value) < 10**12 else None


def energy(text):
    return parse_quantity(text, {"Wh": "0.001", "kWh": 1, "MWh": 1000})


def efficiency(text):
    return parse_quantity(
        text, {"wh/kw": "0.001", "kwh/kw": 1, "mwh/kw": 1000}, re.IGNORECASE
    )


def power(text):
    watts = parse_quantity(text, {"w": 1, "kw": 1000, "mw": 10**6}, re.IGNORECASE)
    return None if watts is None else float(watts)


def number(text, pattern, numeric_type):
    return numeric_type(text) if re.fullmatch(pattern, text or "") else None


def count(text):
    return number(text, "[0-9]{1,9}", int)


def coordinate(text):
    return number(text, r"-?[0-9]+(\.[0-9]+)?", float)


def tilt(text):
    match = re.match(r"-?[0-9]+(\.[0-9]+)?", text or "")
    return match and float(match[0])


def moment(text, pattern, datetime_format, preprocess=str):
    try:
        return re.fullmatch(pattern, text or "") and datetime.strptime(
            preprocess(text), datetime_format
        )
    except ValueError:
        return None


def day(text):
    parsed = moment(text, "[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}", "%d/%m/%y")
    return parsed and parsed.date()


def clock(text):
    parsed = moment(text, "[0-9]{1,2}:[0-9]{1,2}[AaPp][Mm]", "%I:%M%p")
    return parsed and parsed.time().isoformat()


def period(grain, text):
    """Parse a period label into its natural key, excluding the sid."""
    if grain == "daily":
        return day(text) and (day(text),)
    if grain == "weekly":
        parsed = moment(text, "[0-9]{4}-[0-9]{1,2}", "%Y-%W %a", "{} Mon".format)
        return parsed and tuple(parsed.isocalendar()[:2])
    if grain == "monthly":
        parsed = moment(text, "[A-Za-z]{3} [0-9]{2}", "%b %y")
        return parsed and (2000 + parsed.year % 100, parsed.month)
    parsed = moment(text, "[0-9]{4}", "%Y")
    return parsed and (parsed.year,)


def unchanged(text):
    return text


SPEC_PARSERS = (
    count,
    power,
    power,
    unchanged,
    unchanged,
    count,
    unchanged,
    power,
    *[unchanged] * 3,
    tilt,
    unchanged,
)
DAY_PARSERS = (energy, efficiency, energy, unchanged, clock, trim)
PERIOD_PARSERS = (energy, efficiency, energy, unchanged, energy, energy, energy)


class Element:
    def __init__(self, name, attributes=(), parent=None):
        self.name = name
        self.parent = parent
        self.content = []
        self.attributes = {key: value or "" for key, value in reversed(attributes)}

    def children(self, name=None):
        return [
            item
            for item in self.content
            if isinstance(item, Element) and name in (None, item.name)
        ]

    def descendants(self, name):
        for child in self.children():
            if child.name == name:
                yield child
            yield from child.descendants(name)

    def ancestors(self):
        return [self.parent, *self.parent.ancestors()] if self.parent else []

    def own_text(self):
        return next((item for item in self.content if isinstance(item, str)), None)

    def first_text(self):
        texts = (
            item if isinstance(item, str) else item and item.first_text()
            for item in self.content
        )
        return next(filter(None, texts), None)


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.open = Element("document")
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in ("td", "th", "tr", "tbody", "tfoot"):
            for implied_end_tag in (
                "td",
                "th",
                *(() if tag in ("td", "th") else ("tr",)),
            ):
                self.handle_endtag(implied_end_tag)
        if tag == "a":
            self.handle_endtag("a")
        self.open.content.append(Element(tag, attrs, self.open))
        if tag not in ("br", "img", "input", "meta"):
            self.open = self.open.content[-1]

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        for element in (self.open, *self.open.ancestors()):
            if element.name == tag:
                self.open = element.parent
            if element.name in (tag, "table"):
                return

    def handle_data(self, data):
        content = self.open.content
        content.append(
            content.pop() + data if content and isinstance(content[-1], str) else data
        )

    def handle_comment(self, data):
        self.open.content.append(None)


def read_page(html):
    root = TreeBuilder(html).root
    rows = list(root.descendants("tr"))

    def get_cell_texts(row):
        return [cell.first_text() for cell in row.children("td")]

    def parse_ladder_row(row):
        link = next(
            (a for a in row.descendants("a") if a.parent.children()[0] is a), None
        )
        country = (get_cell_texts(row) + [None] * 4)[3]
        return {
            "name": link and link.own_text(),
            "href": link and link.attributes.get("href"),
            "country": country,
        }

    def is_data_row(row):
        return any(
            ancestor.name == "table" and ancestor.attributes.get("id") == "tb"
            for ancestor in row.ancestors()
        )

    def is_form_field(field):
        cell = field.parent
        return (
            cell.parent
            and cell.parent.name == "tr"
            and cell.parent.children("td")[1:2] == [cell]
        )

    scripts = (script.first_text() or "" for script in root.descendants("script"))
    map_script = next(
        (script for script in scripts if "var mymap = L.map" in script), ""
    )
    centre_match = re.search(r"center:\s*\[([0-9.-]+),\s*([0-9.-]+)\]", map_script)
    next_link = next(
        (a for a in root.descendants("a") if "Next" in (a.own_text() or "")), None
    )
    fields = [
        field.attributes for field in root.descendants("input") if is_form_field(field)
    ]
    return {
        "data_rows": [get_cell_texts(row) for row in rows if is_data_row(row)][2:],
        "ladder_rows": [
            parse_ladder_row(row)
            for row in rows
            if {"e2", "o2"} & set(row.attributes.get("class", "").split())
        ],
        "form_values": [field["value"] for field in fields if "value" in field],
        "latitude_text": centre_match and centre_match[1],
        "longitude_text": centre_match and centre_match[2],
        "next_href": next_link and next_link.attributes.get("href", ""),
    }


def parameters(url):
    return dict(
        reversed(parse_qsl((url or "").partition("?")[2], keep_blank_values=True))
    )


def extract_url_key(url, name):
    return number(parameters(url).get(name), "[0-9]{1,18}", int)


def classify_url(url):
    grain = {"w": "weekly", "m": "monthly", "y": "yearly"}.get(parameters(url).get("t"))
    kinds = {
        "ladder": "ladder",
        "display": "info",
        "listmap": "location",
        "list": "daily",
        "aggregate": grain,
    }
    kind = next(
        (
            kind
            for file, kind in kinds.items()
            if url.partition("?")[0].endswith(f"/{file}.jsp")
        ),
        None,
    )
    owner_sid = extract_url_key(url, "country" if kind == "ladder" else "sid")
    return (kind, owner_sid) if kind and owner_sid is not None else (None, None)


class Crawl:
    """Parsed pages and paginated listings from the fetch log in a data directory."""

    def __init__(self, data_dir):
        self.fetches = {
            (row["crawl_id"], row["url"]): row["html"]
            for row in read_rows(data_dir, "crawl_pages")
        }
        self.pages = {}
        for (crawl_id, url), html in self.fetches.items():
            path, (kind, owner_sid) = url.partition("?")[0], classify_url(url)
            if html is not None and kind:
                page = {
                    "crawl_id": crawl_id,
                    "url": url,
                    "kind": kind,
                    "owner_sid": owner_sid,
                    **read_page(html),
                }
                page["next_url"] = (
                    None if page["next_href"] is None else path + page["next_href"]
                )
                self.pages[crawl_id, url] = page
        self.paged = [
            page for page in self.pages.values() if page["kind"] in PAGINATED_KINDS
        ]
        self.listings = [
            self._follow(page)
            for page in self.paged
            if "p" not in parameters(page["url"])
        ]

    def _follow(self, first_page):
        chain = [first_page]
        while chain[-1]["next_url"] is not None:
            page = self.pages.get((first_page["crawl_id"], chain[-1]["next_url"]))
            if not page or (page["kind"], page["owner_sid"]) != (
                first_page["kind"],
                first_page["owner_sid"],
            ):
                return "open", chain
            if any(page is visited_page for visited_page in chain):
                return "loop", chain
            chain.append(page)
        return "complete", chain

    def released(self, kind):
        """Return (first page, page) for each page in complete listings of this kind, oldest first."""
        entries = [
            ((page["crawl_id"], page_index, page["url"]), chain[0], page)
            for status, chain in self.listings
            for page_index, page in enumerate(chain)
            if status == "complete" and page["kind"] == kind
        ]
        return [
            (first_page, page)
            for _, first_page, page in sorted(entries, key=lambda entry: entry[0])
        ]

    def oldest_first(self, kind):
        return [
            self.pages[key]
            for key in sorted(self.pages)
            if self.pages[key]["kind"] == kind
        ]


def country_name(first_page):
    if not first_page["ladder_rows"]:
        return None
    text = first_page["ladder_rows"][0]["country"]
    return f"country_{first_page['owner_sid']}" if text is None else trim(text)


class Collector:
    """Current rows indexed by table and natural key, upserted one page at a time."""

    def __init__(self, crawl, data_dir=None):
        self.crawl = crawl
        self.tables = {table.name: {} for table in STORE_TABLES}
        for table in STORE_TABLES if data_dir else ():
            for row in sorted(
                read_rows(data_dir, table.name), key=lambda row: -row["pk"]
            ):
                key = tuple(row[name] for name in table.key)
                self.tables[table.name][key] = defaultdict(
                    type(None), row, action="kept", stored_pk=row["pk"]
                )

    def rows(self, table):
        return list(self.tables[table].values())

    def _write(self, table, key, fields):
        row = self.tables[table].setdefault(
            tuple(key.values()), defaultdict(type(None), key)
        )
        row.update(fields, action="inserted" if row["stored_pk"] is None else "updated")

    def stored_name(self, country_sid):
        return self.tables["countries"].get((country_sid,), {}).get("country_name")

    def countries(self):
        for page in self.crawl.oldest_first("ladder"):
            if "p" not in parameters(page["url"]) and page["ladder_rows"]:
                self._write(
                    "countries",
                    {"sid": page["owner_sid"]},
                    {"country_name": country_name(page)},
                )
        return self

    def systems(self, by_first_page=False, country_sid=None):
        for first_page, page in self.crawl.released("ladder"):
            owner_sid = page["owner_sid"]
            name = (
                country_name(first_page)
                if by_first_page
                else self.stored_name(owner_sid)
            )
            for row in (
                page["ladder_rows"]
                if name is not None and country_sid in (None, owner_sid)
                else ()
            ):
                sid = extract_url_key(row["href"], "sid")
                account_id = extract_url_key(row["href"], "id")
                if (
                    sid is not None
                    and row["country"] is not None
                    and trim(row["country"]).lower() == name.lower()
                ):
                    fields = {
                        "id": sid if account_id is None else account_id,
                        "country_sid": owner_sid,
                    }
                    self._write(
                        "solar_systems",
                        {"sid": sid},
                        {**fields, "system_name": trim(row["name"])},
                    )
        return self

    def _is_known(self, page):
        return (page["owner_sid"],) in self.tables["solar_systems"]

    def details(self):
        for page in filter(self._is_known, self.crawl.oldest_first("info")):
            if len(page["form_values"]) >= len(SPEC_FIELDS):
                fields = {
                    name: parse(text)
                    for name, parse, text in zip(
                        SPEC_FIELDS, SPEC_PARSERS, page["form_values"]
                    )
                }
                self._write(
                    "solar_systems",
                    {"sid": page["owner_sid"]},
                    {**fields, "info_crawl_id": page["crawl_id"]},
                )
        for page in filter(self._is_known, self.crawl.oldest_first("location")):
            if page["latitude_text"]:
                fields = {
                    name: coordinate(page[f"{name}_text"])
                    for name in ("latitude", "longitude")
                }
                fields["location_crawl_id"] = page["crawl_id"]
                self._write("solar_systems", {"sid": page["owner_sid"]}, fields)
        return self

    def series(self):
        for grain, table in SERIES.items():
            parsers = DAY_PARSERS if grain == "daily" else PERIOD_PARSERS
            for page in filter(
                self._is_known, (page for _, page in self.crawl.released(grain))
            ):
                for row in page["data_rows"]:
                    label, *cells = row + [None] * 9
                    if key := period(grain, label):
                        field_names = table.field_groups["origin"]
                        fields = {
                            name: parse(text)
                            for name, parse, text in zip(field_names, parsers, cells)
                        }
                        self._write(
                            table.name,
                            dict(zip(table.key, (page["owner_sid"], *key))),
                            fields,
                        )
        return self

    def everything(self):
        return self.countries().systems(by_first_page=True).details().series()

    def overview(self):
        kwh_values = defaultdict(list)
        for grain, table in SERIES.items():
            for row in self.rows(table.name):
                kwh_values[row["sid"], grain].append(row["generated_kwh"])
        for system in self.rows("solar_systems"):
            system["country_name"] = self.stored_name(system["country_sid"])
            for grain in SERIES:
                system[f"{grain}_keys"] = len(kwh_values[system["sid"], grain])
                system[f"{grain}_kwh"] = total(kwh_values[system["sid"], grain])
        return self.rows("solar_systems")


def total(values):
    non_null_values = [value for value in values if value is not None]
    return sum(non_null_values) if non_null_values else None

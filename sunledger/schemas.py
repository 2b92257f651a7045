"""Table definitions: schemas, keys and relationships."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
MEASURE = DecimalType(18, 6)
TEXT = StringType()
TIMESTAMP = TimestampNTZType()
TOTAL = DecimalType(28, 6)


def build_struct_type(columns: Mapping[str, DataType]) -> StructType:
    """Build a StructType with one nullable field per column."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The lineage of a value. Lineage structs are compared field by field, and the greater one is newer.
# Scraped records populate record_id; rows parsed from a page populate the last three fields.
LINEAGE_SCHEMA = build_struct_type(
    {
        "crawl_id": BIGINT,
        "record_id": BIGINT,
        "page_no": INT,
        "url": TEXT,
        "row_no": INT,
    }
)

REMOVED = "removed"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    Attributes:
        key: The natural key.
        parent, parent_column: The parent table and the foreign key column that references its `sid`.
        field_groups: Fields that are always updated together, keyed by the name of the
            metadata column that records their lineage.
        split_by: A low-cardinality partition column. Tables with a period column are partitioned by year.
        removable: Whether rows can be deleted. Deletes are recorded in the `REMOVED` tombstone column.
    """

    name: str
    columns: Mapping[str, DataType]
    key: tuple[str, ...]
    parent: Table | None = None
    parent_column: str | None = None
    field_groups: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    split_by: str | None = None
    removable: bool = False

    @property
    def schema(self) -> StructType:
        return build_struct_type(self.columns)

    @property
    def stored_schema(self) -> StructType:
        """The declared columns followed by the metadata columns."""
        tombstone_field = {REMOVED: BOOLEAN} if self.removable else {}
        return build_struct_type(
            {
                **self.columns,
                **dict.fromkeys(self.field_groups, LINEAGE_SCHEMA),
                **tombstone_field,
            }
        )

    @property
    def period_column(self) -> str | None:
        """The date or year column of the natural key, if any."""
        return next(
            (name for name in self.key if name in ("gen_date", "gen_year")), None
        )

    @property
    def key_may_repeat(self) -> bool:
        """Whether duplicate natural keys are allowed, as in the time series tables, where only `pk` is unique."""
        return "pk" in self.columns and self.key != ("sid",)

    @property
    def row_key(self) -> tuple[str, ...]:
        """The columns that uniquely identify a stored row."""
        return ("pk",) if self.key_may_repeat else self.key


LADDER_FIELDS = {"id": BIGINT, "country_sid": BIGINT, "system_name": TEXT}
LOCATION_FIELDS = {"latitude": DOUBLE, "longitude": DOUBLE}

# The fields of the site's specification form, in the form's order.
SPEC_FIELDS = {
    "number_of_panels": INT,
    "panel_max_power_w": DOUBLE,
    "size_w": DOUBLE,
    "panel_brand": TEXT,
    "orientation": TEXT,
    "number_of_inverters": INT,
    "inverter_brand": TEXT,
    "inverter_size_w": DOUBLE,
    "post_code": TEXT,
    "installation_date": TEXT,
    "shading": TEXT,
    "tilt_deg": DOUBLE,
    "comments": TEXT,
}

GENERATED = "generated_kwh"
EFFICIENCY = "efficiency_kwh_per_kw"
EXPORTED = "exported_kwh"
ENERGY_MEASURES = {GENERATED: MEASURE, EFFICIENCY: MEASURE, EXPORTED: MEASURE}
DAILY_MEASURES = {
    **ENERGY_MEASURES,
    "peak_power": TEXT,
    "peak_time": TEXT,
    "conditions": TEXT,
}
PERIOD_MEASURES = {
    **ENERGY_MEASURES,
    "fit_credit": TEXT,
    "low_kwh": MEASURE,
    "high_kwh": MEASURE,
    "average_kwh": MEASURE,
}

# Raw text columns of the site's daily pages and of its weekly, monthly and yearly pages, left to right.
DAILY_TEXT_COLUMNS = (
    "date_text",
    "generated_text",
    "efficiency_text",
    "exported_text",
    "peak_power_text",
    "peak_time_text",
    "conditions_text",
    "temperature_text",
    "comments_text",
)
PERIOD_TEXT_COLUMNS = (
    "period_text",
    "generated_text",
    "efficiency_text",
    "exported_text",
    "fit_credit_text",
    "low_text",
    "high_text",
    "average_text",
    "comments_text",
)

COUNTRIES = Table(
    "countries",
    {"sid": BIGINT, "pk": BIGINT, "country_name": TEXT},
    key=("sid",),
    field_groups={"origin": ("country_name",)},
)
SYSTEMS = Table(
    "solar_systems",
    {"sid": BIGINT, "pk": BIGINT, **LADDER_FIELDS, **LOCATION_FIELDS, **SPEC_FIELDS},
    key=("sid",),
    parent=COUNTRIES,
    parent_column="country_sid",
    field_groups={
        "ladder_origin": tuple(LADDER_FIELDS),
        "location_origin": tuple(LOCATION_FIELDS),
        "info_origin": tuple(SPEC_FIELDS),
    },
)


def _build_series_table(
    grain: str, period_fields: Mapping[str, DataType], measures: Mapping[str, DataType]
) -> Table:
    return Table(
        f"{grain}_generation",
        {"pk": BIGINT, "sid": BIGINT, **period_fields, **measures},
        key=("sid", *period_fields),
        parent=SYSTEMS,
        parent_column="sid",
        field_groups={"origin": tuple(measures)},
    )


DAILY = _build_series_table("daily", {"gen_date": DATE}, DAILY_MEASURES)
WEEKLY = _build_series_table(
    "weekly", {"gen_year": INT, "gen_week": INT}, PERIOD_MEASURES
)
MONTHLY = _build_series_table(
    "monthly", {"gen_year": INT, "gen_month": INT}, PERIOD_MEASURES
)
YEARLY = _build_series_table("yearly", {"gen_year": INT}, PERIOD_MEASURES)

PERIOD_SERIES = {"weekly": WEEKLY, "monthly": MONTHLY, "yearly": YEARLY}
SERIES = {"daily": DAILY, **PERIOD_SERIES}

# In dependency order: parent tables before their children.
STORE_TABLES = (COUNTRIES, SYSTEMS, *SERIES.values())

CRAWL_PAGES = Table(
    "crawl_pages",
    {"crawl_id": BIGINT, "url": TEXT, "fetched_at": TIMESTAMP, "html": TEXT},
    key=("crawl_id", "url"),
)

_RECORD_METADATA_FIELDS = {
    "record_id": BIGINT,
    "crawl_id": BIGINT,
    "sid": BIGINT,
    "fetched_at": TIMESTAMP,
}
SCRAPED_DAYS = Table(
    "scraped_days",
    {**_RECORD_METADATA_FIELDS, **dict.fromkeys(DAILY_TEXT_COLUMNS, TEXT)},
    key=("record_id",),
)
SCRAPED_PERIODS = Table(
    "scraped_periods",
    {
        **_RECORD_METADATA_FIELDS,
        "grain": TEXT,
        **dict.fromkeys(PERIOD_TEXT_COLUMNS, TEXT),
    },
    key=("record_id",),
)
SCRAPED_SYSTEMS = Table(
    "scraped_systems",
    {
        **_RECORD_METADATA_FIELDS,
        "kind": TEXT,
        **LADDER_FIELDS,
        "latitude_text": TEXT,
        "longitude_text": TEXT,
        "form_values": ArrayType(TEXT),
    },
    key=("record_id",),
)
LOOKUP_REQUESTS = Table(
    "lookup_requests",
    {
        "request_id": BIGINT,
        "kind": TEXT,
        "daily_pk": BIGINT,
        "system_name": TEXT,
        "country_sid": BIGINT,
        "default_sid": BIGINT,
        "default_id": BIGINT,
    },
    key=("request_id",),
)
COUNTRY_LINES = Table(
    "country_lines", {"line_no": BIGINT, "line_text": TEXT}, key=("line_no",)
)
YIELD_ANSWERS = Table(
    "yield_answers",
    {"answer_id": BIGINT, "url": TEXT, "fetched_at": TIMESTAMP, "body": TEXT},
    key=("answer_id",),
)
FAULT_REPORTS = Table(
    "fault_reports",
    {
        "report_id": BIGINT,
        "sid": BIGINT,
        "first_date": DATE,
        "last_date": DATE,
        "cause": TEXT,
    },
    key=("report_id",),
)

SCRAPED_TABLES = (SCRAPED_DAYS, SCRAPED_PERIODS, SCRAPED_SYSTEMS)
INPUT_TABLES = (
    CRAWL_PAGES,
    *SCRAPED_TABLES,
    LOOKUP_REQUESTS,
    COUNTRY_LINES,
    YIELD_ANSWERS,
    FAULT_REPORTS,
)
_TABLES_BY_NAME = {table.name: table for table in (*STORE_TABLES, *INPUT_TABLES)}


def validate_names(
    label: str, names: Iterable[str], valid_names: Iterable[str]
) -> None:
    """Raise ValueError unless every name exactly matches one of `valid_names`."""
    valid_names = list(valid_names)
    for name in names:
        if name not in valid_names:
            raise ValueError(
                f"unknown {label} {name!r}; expected one of: {', '.join(valid_names)}"
            )


def declared(table: Table | str) -> Table:
    """Look up a table definition by name. A `Table` is returned unchanged."""
    if isinstance(table, Table):
        return table
    validate_names("table", [table], _TABLES_BY_NAME)
    return _TABLES_BY_NAME[table]

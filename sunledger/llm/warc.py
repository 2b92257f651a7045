"""Write pages to WARC archives with payload deduplication, and read the archives back.

An archive directory contains the WARC files under `warcs/` and a Parquet `manifest` that lists them.
Orphaned files from failed tasks are not in the manifest and are never read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    convert_timezone,
    left,
    length,
    lit,
    replace,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sunledger.llm import warc_records
from sunledger.llm.scratch import store, resolve_task_files
from sunledger.llm.warc_records import Capture, Record
from sunledger.operators.rows import join_skewed_to_aggregate

# Index sort order. The last two columns are only tie-breakers for duplicate rows.
INDEX_ORDER = ("url_key", "timestamp", "record_id", "file", "offset")

_CAPTURES_SCHEMA = pa.schema(
    {
        "url_key": pa.string(),
        "timestamp": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "run_position": pa.int32(),
    }
)
_MANIFEST_SCHEMA = "file string, n_records long, n_bytes long"
_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"
)
_MAX_FILE_RECORDS = 50_000
_ROWS_PER_BATCH = 256


def write_archives(
    pages_df: DataFrame,
    archive_dir: str,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 1 << 30,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new archive directory.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest ID is written as
    a response and the others as revisits of it. Pages are written from their input partitions; only
    digests are aggregated. `fetched_at` is a timestamp, interpreted as UTC if it has no time zone.

    Null HTML defaults to an empty payload, a null URL to `about:blank`, and a null or missing timestamp
    to the Unix epoch. Files roll over after the record that reaches the limit, so they can exceed it.
    Duplicate rows each produce a record, all of the same type. A page with a null ID is always a response
    and is never referenced by a revisit.
    """
    spark = pages_df.sparkSession
    files = resolve_task_files(spark, f"{archive_dir}/warcs")
    payloads_df = pages_df.select(
        col("page_id").cast("long"),
        "url",
        _warc_date(pages_df, fetched_at).alias("date"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))

    eligible_df = payloads_df.where(
        col("page_id").isNotNull() & (length("payload") >= min_revisit_bytes)
    )
    eligible_df = store(eligible_df.drop("payload"), "payload-digests")
    originals_df = eligible_df.groupBy("content").agg(
        F.max(struct("page_id", "url", "date")).alias("original"),
        F.min("page_id").alias("lowest"),
    )
    revisits_df = join_skewed_to_aggregate(
        eligible_df, originals_df.where("lowest < original.page_id"), "content"
    )
    revisits_df = (
        revisits_df.where("page_id < original.page_id")
        .select("page_id", "content", "original")
        .distinct()
    )
    records_df = payloads_df.join(
        store(revisits_df, "revisits"), ["page_id", "content"], "left"
    ).drop("content")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        row_iter = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        for first_row in row_iter:
            file_name = (
                f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
            )
            n_records = 0
            with files.create(file_name) as sink:
                n_bytes = sink.write(
                    warc_records.build_warcinfo_record(file_name, first_row["date"])
                )
                for row in chain([first_row], row_iter):
                    original = row["original"] and Capture(**row["original"])
                    capture = Capture(row["page_id"], row["url"], row["date"])
                    n_bytes += sink.write(
                        warc_records.build_capture_record(
                            capture, row["payload"], original
                        )
                    )
                    n_records += 1
                    if n_bytes >= max_file_bytes or n_records >= _MAX_FILE_RECORDS:
                        break
            yield pa.record_batch(
                {"file": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    records_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{archive_dir}/manifest"
    )


def read_capture_runs(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per response or revisit record, including its `file`, `offset` and `length`.

    Each file's captures form a sorted run, numbered by `run_position` in `INDEX_ORDER`. A response's
    payload size and digest are computed from its bytes, and a digest mismatch raises an error.
    """
    files = resolve_task_files(spark, f"{archive_dir}/warcs")
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{archive_dir}/manifest")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name in chain.from_iterable(
            batch["file"].to_pylist() for batch in batches
        ):
            with files.open(file_name) as source:
                records = warc_records.read_records(source)
                rows = [
                    _to_capture_row(record, file_name)
                    for record in records
                    if record.fields["WARC-Type"] != "warcinfo"
                ]
            rows.sort(key=lambda row: [row[column] for column in INDEX_ORDER])
            yield pa.RecordBatch.from_pylist(
                [row | {"run_position": i} for i, row in enumerate(rows)],
                _CAPTURES_SCHEMA,
            )

    return manifest_df.repartitionByRange(
        max(manifest_df.count(), 1), "file"
    ).mapInArrow(read_partition, from_arrow_schema(_CAPTURES_SCHEMA))


def url_key(url: str) -> str:
    """Canonicalize a URL to a SURT-style sort key, such as `org,example)/page?a=1&b=2`.

    Pages from the same site sort together. The scheme, user info, `www.`, default ports, fragment, case
    and query parameter order are ignored.
    """
    authority, path, query = _URL_PATTERN.match(url.lower()).groups()
    host, port = re.fullmatch(
        r"(?:www[0-9]*\.)?(.*?)(?::(?:80|443)?|(:[0-9]+))?", authority, re.DOTALL
    ).groups("")
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){path or '/'}{sorted_query}"


def _warc_date(pages_df: DataFrame, fetched_at: Column | None) -> Column:
    timestamp = lit(None).cast("timestamp_ntz") if fetched_at is None else fetched_at
    if pages_df.select(timestamp).dtypes[0][1] == "timestamp":
        timestamp = convert_timezone(None, lit("UTC"), timestamp)
    formatted = concat(
        replace(left(timestamp.cast("string"), lit(19)), lit(" "), lit("T")), lit("Z")
    )
    return coalesce(formatted, lit("1970-01-01T00:00:00Z"))


def _to_capture_row(record: Record, file_name: str) -> dict[str, object]:
    fields, (headers, body) = record.fields, record.http()
    is_response = fields["WARC-Type"] == "response"
    payload_digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if is_response and warc_records.digest(body) != payload_digest:
        raise ValueError(
            f"the payload at byte {record.offset} of {file_name} doesn't have its stated digest"
        )
    page_id, refers_to = (
        fields.get(name)
        for name in (warc_records.PAGE_ID, warc_records.REFERS_TO_PAGE_ID)
    )
    return {
        "url_key": url_key(fields["WARC-Target-URI"]),
        "timestamp": fields["WARC-Date"],
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "payload_bytes": len(body) if is_response else int(headers["Content-Length"]),
        "payload_digest": payload_digest,
        "refers_to": refers_to and int(refers_to),
        "file": file_name,
        "offset": record.offset,
        "length": record.length,
    }

import base64
import gzip
import hashlib
import io
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, timestamp_seconds

from sunledger.llm import queries, warc
from sunledger.llm.capture_index import loser_tree_merge, merge_runs
from sunledger.llm.warc_records import Capture, build_capture_record, read_records
from tests.llm.corpus import EDGE_CASE_TEXTS, PAGES, generate_text, table, write_corpus
from tests.tables import assert_same_rows, read_rows


def read_warc_record(archive_dir, capture):
    with open(archive_dir / "warcs" / capture.file, "rb") as stream:
        stream.seek(capture.offset)
        return next(read_records(stream))


def test_report_lists_responses_and_revisits(spark, sample_dir, tmp_path):
    pages = read_rows(sample_dir, "pages")
    htmls = [*EDGE_CASE_TEXTS, pages[3]["html"], pages[3]["html"]]
    pages += [
        {"page_id": -i, "url": None, "html": html} for i, html in enumerate(htmls, 1)
    ]
    payloads = {page["page_id"]: (page["html"] or "").encode() for page in pages}
    response_ids = {payloads[page_id]: page_id for page_id in sorted(payloads)}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if response_ids[payload] == page_id
            else ("revisit", response_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]
    captures_df = queries.archived_captures(spark, write_corpus(tmp_path, pages=pages))
    assert_same_rows(captures_df.select(captures_df.columns[:5]), expected)
    sort_keys = [
        (row.url_key, row.capture_no)
        for row in captures_df.orderBy("range_no", "position").collect()
    ]
    assert sort_keys == sorted(set(sort_keys))


def test_payloads_round_trip_via_index_offsets(spark, tmp_path):
    # The second payload mimics a WARC record boundary.
    htmls = [
        "tiny",
        "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        generate_text(300_000, 1),
        None,
    ] * 2
    pages = [
        {"page_id": n, "url": f"http://a.example/{n} x\r\nBad: 1", "html": html}
        for n, html in enumerate(htmls)
    ]
    pages_df = table(spark, [*pages, pages[1], pages[1] | {"page_id": None}], PAGES)
    warc.write_archives(
        pages_df, str(tmp_path), min_revisit_bytes=5, max_file_bytes=1000
    )
    (tmp_path / "warcs" / "left-by-a-lost-task.warc.gz").write_bytes(
        b"not in the manifest"
    )
    captures = warc.read_capture_runs(spark, str(tmp_path)).collect()
    records = {
        capture.record_id: read_warc_record(tmp_path, capture) for capture in captures
    }
    assert len(captures) == 10
    assert sorted(
        capture.page_id for capture in captures if capture.record_type == "revisit"
    ) == [1, 1, 2]
    for capture in captures:
        record = records[capture.record_id]
        response = records[record.fields.get("WARC-Refers-To", capture.record_id)]
        assert response.http()[1].decode() == (
            htmls[1 if capture.page_id is None else capture.page_id] or ""
        )
        assert "Bad" not in record.fields and record.length == capture.length
        assert gzip.decompress(
            (tmp_path / "warcs" / capture.file).read_bytes()
        ).startswith(b"WARC/1.1\r\n")


def test_merged_index_is_globally_sorted_and_splits_hot_url_across_ranges(
    spark, tmp_path
):
    rng = random.Random(1)
    urls = [
        f"https://{rng.choice(['www.', 'blog.', ''])}site{rng.randrange(20)}.example/"
        for _ in range(300)
    ]
    urls += ["http://hot.example"] * 300
    pages = [
        {"page_id": n, "url": url, "html": str(n % 50)} for n, url in enumerate(urls)
    ]
    fetched_at = timestamp_seconds(1_700_000_000 + col("page_id") * 7919 % 101)
    warc.write_archives(
        table(spark, pages, PAGES), str(tmp_path), fetched_at, max_file_bytes=30_000
    )
    merged_df = merge_runs(warc.read_capture_runs(spark, str(tmp_path)), range_size=40)
    index = merged_df.orderBy("range_no", "position").collect()
    sort_keys = [
        (capture.url_key, capture.timestamp, capture.record_id) for capture in index
    ]
    assert (
        len(sort_keys) == 600
        and sort_keys == sorted(sort_keys)
        and min(key[1] for key in sort_keys) == "2023-11-14T22:13:20Z"
    )
    captures_by_url = defaultdict(list)
    for capture in index:
        captures_by_url[capture.url_key].append(capture)
        assert capture.capture_no == len(captures_by_url[capture.url_key])
    assert len({capture.range_no for capture in captures_by_url["example,hot)/"]}) > 3


@pytest.mark.parametrize("n_runs", [0, 1, 2, 3, 7, 16, 33])
def test_loser_tree_merges_any_number_of_runs(n_runs):
    rng = random.Random(n_runs)
    runs = [sorted(rng.choices(range(30), k=rng.randrange(12))) for _ in range(n_runs)]
    assert list(loser_tree_merge([iter(run) for run in runs])) == sorted(sum(runs, []))


def test_url_key_canonicalizes_urls():
    assert (
        warc.url_key("HTTPS://me@www.Example.org:443/A?b=2&a=1#top")
        == "org,example)/a?a=1&b=2"
    )
    assert warc.url_key("http://blog.example.org:8080") == "org,example,blog:8080)/"
    assert warc.url_key("") == ")/"


def test_truncated_archive_raises_error():
    record = build_capture_record(
        Capture(1, "http://a.example/", "2024-01-01T00:00:00Z"), b"payload", None
    )
    with pytest.raises(ValueError, match="cut off"):
        list(read_records(io.BytesIO(record + record[:-5])))

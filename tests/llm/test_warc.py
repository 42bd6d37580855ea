"""Tests for WARC round trips and corrupt record handling."""

import base64
import gzip
import hashlib
import io
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadflow.llm import queries, queries_sql
from roadflow.llm.warc import read_warc, write_warc
from roadflow.llm.warc_records import (
    encode_record,
    compute_labelled_digest,
    read_records,
)
from tests.comparing import assert_rows_equal
from tests.llm import samples

FIRST, LAST = (
    encode_record({"WARC-Type": "resource"}, block) for block in (b"first", b"last")
)
UNCOMPRESSED_RECORD = gzip.decompress(
    encode_record({"WARC-Payload-Digest": compute_labelled_digest(b"body")}, b"body")
)
LARGE_RECORD = encode_record({}, random.Random(1).randbytes(100_000))

# Deliberately corrupted gzip members, each paired with a substring of the expected error.
CORRUPT_RECORD_CASES = [
    (gzip.compress(UNCOMPRESSED_RECORD.replace(b"body", b"bodY")), "warc-block-digest"),
    (
        encode_record(
            {"WARC-Payload-Digest": compute_labelled_digest(b"other")}, b"body"
        ),
        "payload-digest",
    ),
    (
        gzip.compress(UNCOMPRESSED_RECORD.replace(b"Length: 4", b"Length: 3")),
        "does not match its Content-Length",
    ),
    (
        gzip.compress(UNCOMPRESSED_RECORD.replace(b"Length: 4", b"Length: 9")),
        "does not match its Content-Length",
    ),
    (
        gzip.compress(UNCOMPRESSED_RECORD.replace(b"Length: 4", b"Length: -4")),
        "no valid Content-Length",
    ),
    (gzip.compress(b"<html>\r\n\r\n"), "no WARC header"),
    (gzip.compress(b"WARC/1.1\r\nno: end\r\n"), "is no WARC header"),
    (b"not gzip at all", "header check"),
    (LARGE_RECORD[:-8] + bytes(8), "data check"),
    (LARGE_RECORD[:50_000], "cut short"),
]


def pages(spark, rows):
    df = samples.table(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )
    return samples.with_conflicting_columns(df)


@pytest.mark.parametrize(
    "member, error",
    CORRUPT_RECORD_CASES,
    ids=[error for _, error in CORRUPT_RECORD_CASES],
)
def test_reports_corrupt_record_and_continues_reading(member, error):
    first, corrupt, last = read_records(io.BytesIO(FIRST + member + LAST))
    assert (first.payload, corrupt.payload, last.payload) == (b"first", None, b"last")
    assert error in corrupt.error
    assert (corrupt.offset, corrupt.length) == (len(FIRST), len(member))


def test_reads_record_from_third_party_writer():
    block = b"HTTP/1.1 200 OK\r\nServer: test\r\n\r\nWARC/1.0\r\n\r\nbody"
    digest = hashlib.sha256(b"WARC/1.0\r\n\r\nbody").hexdigest()
    header = (
        "WARC/1.0\r\nwarc-type: response\r\n"
        "Content-Type: application/http;\r\n msgtype=response\r\n"
        f"WARC-Payload-Digest: SHA256:{digest}\r\nCONTENT-LENGTH:{len(block)}\r\n\r\n"
    )
    (record,) = read_records(
        io.BytesIO(gzip.compress(header.encode() + block + b"\r\n\r\n"))
    )
    assert (record.error, record.payload) == (None, b"WARC/1.0\r\n\r\nbody")
    assert record.headers["content-type"] == "application/http; msgtype=response"
    assert record.http_headers == {"server": "test"}


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_text = samples.make_text(300_000, seed=1)
    warc_like_text = "é\r\n\r\nWARC/1.1\r\n\r\n"
    rows = [
        (1, "http://a/é b\r\nX: y", warc_like_text),
        (2, None, None),
        (3, "", ""),
        (4, "http://b/", long_text),
        (5, "http://c/", "same"),
        (6, "http://d/", "same"),
        (6, "http://d/", "same"),
        (None, "http://e/", "same"),
        (None, "http://f/", "alone"),
    ]
    archive_dir = tmp_path / "an archive 100%"
    files = write_warc(pages(spark, rows), str(archive_dir)).collect()
    assert len(files) == 2 and sum(file.n_records for file in files) == len(rows)

    fields = ("page-id", "warc-target-uri", "warc-type", "refers-to-page-id")
    records = read_warc(spark, str(archive_dir)).collect()
    assert_rows_equal(
        [(*map(r.headers.get, fields), r.payload.decode()) for r in records],
        [
            ("1", "http://a/%C3%A9%20b%0D%0AX:%20y", "response", None, warc_like_text),
            ("2", "about:blank", "revisit", "3", ""),
            ("3", "about:blank", "response", None, ""),
            ("4", "http://b/", "response", None, long_text),
            ("5", "http://c/", "revisit", "6", ""),
            *[("6", "http://d/", "response", None, "same")] * 2,
            (None, "http://e/", "revisit", "6", ""),
            (None, "http://f/", "response", None, "alone"),
        ],
    )
    referenced_ids = {record.headers.get("warc-refers-to") for record in records} - {
        None
    }
    types_by_id = {
        record.headers["warc-record-id"]: record.headers["warc-type"]
        for record in records
    }
    assert len(types_by_id) == len(rows) and set(
        map(types_by_id.get, referenced_ids)
    ) == {"response"}
    for path in archive_dir.glob("*.warc.gz"):
        assert gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")


def test_finds_header_terminator_across_chunk_boundaries():
    for length in range(16_250, 16_400):
        uncompressed = gzip.decompress(encode_record({"Long": "x" * length}, b"body"))
        (record,) = read_records(
            io.BytesIO(gzip.compress(uncompressed, compresslevel=0))
        )
        assert (len(record.headers["long"]), record.payload) == (length, b"body")


def test_archived_pages_matches_brute_force_with_very_long_url(spark, tmp_path):
    rng = random.Random(1)
    html = rng.choices(
        [None, "", "é", "\r\n\r\n", *samples.make_unique_words(30, seed=1)], k=90
    )
    urls = ["http://a/" + "x" * 18 * 2**20] + [f"http://a/{n}" for n in range(1, 90)]
    ids = rng.sample(range(-500, 500), 90)
    table = pa.table({"page_id": ids, "url": urls, "html": html})
    pq.write_table(table, tmp_path / "pages.parquet")

    payloads = {n: (text or "").encode() for n, text in zip(ids, html)}
    expected = []
    for page_id, payload in payloads.items():
        response_id = max(other_id for other_id in ids if payloads[other_id] == payload)
        type_and_ref = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_ref, None))
    assert_rows_equal(queries.archived_pages(spark, str(tmp_path)), expected)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "", "ab"), (2, "", "ab"), (3, "", "aé"), (4, "", "aé")]
    write_warc(pages(spark, rows), str(tmp_path), min_revisit_bytes=3)
    revisits_df = read_warc(spark, str(tmp_path)).where(
        "headers['warc-type'] = 'revisit'"
    )
    assert [record.headers["page-id"] for record in revisits_df.collect()] == ["3"]
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, rows), str(tmp_path))


def test_empty_input_and_empty_files_yield_no_records(spark, tmp_path):
    assert write_warc(pages(spark, []), str(tmp_path / "new")).collect() == []
    assert read_warc(spark, str(tmp_path / "new")).collect() == []
    (tmp_path / "empty.warc.gz").touch()
    assert read_warc(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("dataset", ["generated_dir", "odd_corpus_dir"])
def test_archived_pages_matches_reference_sql(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    result_df = queries.archived_pages(spark, data_dir)
    samples.assert_columns_match_sql(result_df, queries_sql.ARCHIVED_PAGES, data_dir)

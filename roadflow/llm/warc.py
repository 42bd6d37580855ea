"""Read and write web archives (WARC), one file at a time on the executors.

Executors open the files through PyArrow, so the files must be on a mounted file system, HDFS, S3,
Google Cloud Storage or Azure.
"""

import io
import re
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from roadflow.llm import corpus
from roadflow.llm.warc_records import (
    BLANK_LINE,
    encode_record,
    compute_labelled_digest,
    read_records,
)
from roadflow.llm.words import text_slices
from roadflow.operators.execution import materialize
from roadflow.operators.joins import lookup_join
from roadflow.sources import storage

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BUFFER_BYTES = 2**22
_RECORDS_PER_BATCH = 2_000

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``*.warc.gz`` files under ``folder`` recursively, returning one row per record.

    Each row has the record's ``file``, ``offset`` and compressed ``length``, its WARC ``headers``
    and ``http_headers`` keyed by lowercase name, its ``payload`` and an ``error``. Each file is
    streamed by one task, which validates every record's framing and digests.

    A corrupt record produces a row with an error and a null payload, and reading continues.
    Empty files and directories produce no rows. Revisit records have an empty payload. Headers
    and payloads are never truncated.
    """
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.select("_metadata.file_path").mapInArrow(
        _read_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as WARC to an empty directory and list the files.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID gets
    a response record and the others get revisit records referring to it. IDs are stored in the
    ``Page-ID`` and ``Refers-To-Page-ID`` headers. Each task writes one ``file`` of ``n_records``
    to a temporary path and renames it on completion, so retries and speculative execution are safe.

    Each row produces one record with a unique record ID. Rows that tie for the largest page ID are
    all responses, and revisits refer to one of them; null IDs sort lowest. Null HTML becomes an
    empty payload, and a null or empty URL becomes ``about:blank``. Other columns are ignored.
    Empty input produces no WARC files. Payloads and URLs are never truncated.
    """
    spark = pages.sparkSession
    if storage.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    captured_at = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    write_partition = partial(
        _write_file,
        folder=storage.qualify_path(spark, folder),
        date=f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
    )
    records = _with_revisits(pages, min_revisit_bytes)
    files = materialize(
        records.mapInArrow(write_partition, "file string, n_records long")
    )
    storage.write_marker(spark, storage.join(folder, "_SUCCESS"))
    return files


def _with_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page``, ``url``, ``payload`` and, for revisits, the canonical page in ``refers_to``.

    ``page`` is a struct of ``page_id`` and a ``serial`` that disambiguates duplicate IDs. If any ID
    is duplicated, all rows are numbered and materialized so serials are stable across task retries.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    keyed_pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("digest"),
    )
    if keyed_pages.groupBy("page_id").count().where("count > 1").isEmpty():
        keyed_pages = keyed_pages.withColumn("serial", lit(0))
    else:
        keyed_pages = materialize(
            keyed_pages.withColumn("serial", monotonically_increasing_id())
        )
    keyed_pages = keyed_pages.withColumn("page", struct("page_id", "serial"))
    canonical_page = expr(
        "struct(max(page_id) AS page_id, max_by(serial, page_id) AS serial)"
    )
    duplicates = (
        keyed_pages.where(length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(canonical_page.alias("response"), count("*").alias("n_pages"))
        .where("n_pages > 1")
        .drop("n_pages")
    )
    refers_to = when(
        ~col("page_id").eqNullSafe(col("response.page_id")), col("response")
    )
    return lookup_join(
        keyed_pages, corpus.broadcast_if_small(duplicates), ["digest"]
    ).select("page", "url", "payload", refers_to.alias("refers_to"))


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    members = (
        _encode_page(folder, date, **row)
        for batch in batches
        for row_slice in text_slices(batch["payload"])
        for row in batch[row_slice].to_pylist()
    )
    if not (first_member := next(members, None)):
        return
    task_context = TaskContext.get()
    filename = f"part-{task_context.partitionId():06}.warc.gz"
    fs, root = _open_location(folder)
    fs.create_dir(root)
    temp_path = f"{root}/.{filename}.{task_context.taskAttemptId()}"
    n_records = 0
    with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
        for member in chain([first_member], members):
            file.write(member)
            n_records += 1
    fs.move(temp_path, f"{root}/{filename}")
    yield pa.record_batch({"file": [f"{folder}/{filename}"], "n_records": [n_records]})


def _encode_page(
    folder: str,
    date: str,
    page: dict,
    url: str | None,
    payload: bytes,
    refers_to: dict | None,
) -> bytes:
    digest = compute_labelled_digest(payload)

    def build_record_id(page_id: int | None, serial: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{folder}#{page_id}-{serial}-{digest}').urn}>"

    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": build_record_id(**page),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header = _HTTP_HEAD % len(payload) + BLANK_LINE
    if refers_to is None:
        return encode_record(headers, http_header + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(**refers_to),
        "Refers-To-Page-ID": refers_to["page_id"],
    }
    return encode_record(headers | revisit_headers, http_header)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for file in (
        unquote(uri) for batch in batches for uri in batch["file_path"].to_pylist()
    ):
        fs, path = _open_location(file)
        with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as archive:
            for record in read_records(archive):
                rows.append({"file": file, **record._asdict()})
                n_bytes += len(record.payload or b"") + sum(
                    map(len, record.headers.values())
                )
                if n_bytes >= _BUFFER_BYTES or len(rows) >= _RECORDS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _open_location(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if location.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/+", "/", location)
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", location), safe=":/@"))

"""Write fetched pages to deduplicated WARC archives, and read arbitrary archives into a DataFrame of records."""

import gzip
import io
import math
import zlib
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.llm import warc_records
from patronage.llm.batches import byte_lengths
from patronage.llm.ragged import slice_by_budget
from patronage.llm.storage import (
    create_file,
    list_files,
    resolve_output_folder,
    open_file,
)
from patronage.operators.joins import salted_lookup_join
from patronage.runtime import materialize_table

# The standard WARC profile for a revisit whose payload matches another record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
FETCH_COLUMNS = (
    "fetch_id",
    "url",
    "fetched_at",
    "request_head",
    "response_head",
    "payload",
    "metadata",
)
RECORD_SCHEMA = """archive string, record_id string, record_type string, url string, date string,
    concurrent_to array<string>, refers_to string, http_head string, fields array<struct<name: string, value: string>>,
    stated_digest string, payload_digest string, payload_bytes long, payload binary"""
# Estimated size in bytes of a fetch's records, excluding the payload.
_FETCH_OVERHEAD = 1024
_BATCH_BYTES = 8 << 20
_GZIP_LEVEL = 4
_GZIP_FRAMING = 31
_GZIP_MAGIC = b"\x1f\x8b"


def write_archives(
    fetches: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 32 << 20,
) -> DataFrame:
    """Write fetches to an empty folder as ``.warc.gz`` files and return each file's ``path`` and ``n_fetches``.

    ``fetches`` must have the `FETCH_COLUMNS`: an id, URL, timestamp, HTTP request and response heads as text, binary
    payload and string map of metadata. Each fetch produces a response record with concurrent request and metadata
    records, each in its own gzip member. Payloads of at least ``min_revisit_bytes`` are deduplicated: the fetch with
    the highest ``fetch_id`` stores the payload, and the others become revisit records that refer to it.

    If the request head or metadata is null, that record is omitted. A null payload defaults to empty, a null response
    head to a bare 200 status, and a null timestamp to the epoch. A null URL omits its header. Duplicate rows are dropped.
    """
    folder = resolve_output_folder(fetches.sparkSession, folder)
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    normalized = fetches.select(*FETCH_COLUMNS).withColumns(
        {
            "payload": payload,
            "content": F.sha2(payload, 256),
            "fetched_at": _format_warc_date(F.col("fetched_at")),
        }
    )
    keyed = normalized.withColumn(
        "key", F.md5(F.to_json(F.struct(*normalized.drop("payload").columns)))
    )
    index = materialize_table(
        keyed.select(
            "key",
            "content",
            "fetch_id",
            "url",
            "fetched_at",
            F.length("payload").alias("bytes"),
        )
    )
    total_bytes = index.agg(F.sum(F.col("bytes") + _FETCH_OVERHEAD)).first()[0] or 1
    partitioned = keyed.drop("content").repartition(
        math.ceil(total_bytes / archive_bytes), "key"
    )
    revisits = materialize_table(
        _find_revisits(index.where(F.col("bytes") >= min_revisit_bytes))
    )
    joined = partitioned.join(revisits, "key", "left").sortWithinPartitions("key")
    return materialize_table(
        joined.mapInArrow(
            partial(_write_archive, folder), "path string, n_fetches long"
        )
    )


def _format_warc_date(timestamp: Column) -> Column:
    utc = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp.cast("timestamp")),
        F.to_timestamp_ntz(F.lit("1970-01-01")),
    )
    return F.coalesce(
        F.concat(F.translate(utc.cast("string"), " ", "T"), F.lit("Z")),
        F.lit("1970-01-01T00:00:00Z"),
    )


def _find_revisits(index: DataFrame) -> DataFrame:
    """Return the ``key`` of each fetch with a duplicate payload, and the ``original`` fetch that stores it."""
    original = F.max(F.struct("fetch_id", "key", "url", "fetched_at")).alias("original")
    duplicate_payloads = (
        index.groupBy("content")
        .agg(original, F.count("*").alias("fetches"))
        .where(F.col("fetches") > 1)
    )
    matched_fetches = salted_lookup_join(
        index.select("key", "content"), duplicate_payloads, ["content"]
    )
    return (
        matched_fetches.where(F.col("key") != F.col("original.key"))
        .select("key", "original")
        .distinct()
    )


def _write_archive(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_budget(byte_lengths(batch["payload"]), _BATCH_BYTES)
    )
    rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    fetches = (next(group) for _, group in groupby(rows, itemgetter("key")))
    if (first_fetch := next(fetches, None)) is None:
        return
    filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    warcinfo_header = [
        *_build_header("warcinfo", first_fetch, "application/warc-fields"),
        ("WARC-Filename", filename),
    ]
    warcinfo_block = warc_records.format_fields(
        [("software", "patronage"), ("format", "WARC File Format 1.1")]
    )
    compress = partial(zlib.compress, level=_GZIP_LEVEL, wbits=_GZIP_FRAMING)
    fetch_count = 0
    with create_file(f"{folder}/{filename}") as file:
        file.write(
            compress(warc_records.format_record(warcinfo_header, warcinfo_block))
        )
        for fetch in chain([first_fetch], fetches):
            file.write(b"".join(map(compress, _format_fetch_records(fetch))))
            fetch_count += 1
    yield pa.record_batch(
        {"path": [f"{folder}/{filename}"], "n_fetches": [fetch_count]}
    )


def _record_id(key: str, record_type: str) -> str:
    """Build a version 8 (custom) UUID from the fetch key, with the record type encoded in the last digit."""
    type_digit = ("response", "revisit", "request", "metadata", "warcinfo").index(
        record_type
    )
    return f"<urn:uuid:{key[:8]}-{key[8:12]}-8{key[13:16]}-8{key[17:20]}-{key[20:31]}{type_digit}>"


def _build_header(
    record_type: str, fetch: Mapping, content_type: str
) -> list[tuple[str, str | None]]:
    return [
        ("WARC-Type", record_type),
        ("WARC-Record-ID", _record_id(fetch["key"], record_type)),
        ("WARC-Date", fetch["fetched_at"]),
        ("WARC-Target-URI", None if record_type == "warcinfo" else fetch["url"]),
        ("Content-Type", content_type),
    ]


def _format_http_head(text: str) -> bytes:
    """Encode an HTTP head with CRLFs and a final blank line. Drop inner blank lines, which would start the payload."""
    return b"\r\n".join(filter(None, text.encode().splitlines())) + b"\r\n\r\n"


def _format_fetch_records(fetch: Mapping) -> Iterator[bytes]:
    original = fetch["original"]
    record_type = "revisit" if original else "response"
    fields = _build_header(record_type, fetch, "application/http; msgtype=response")
    fields.append(
        ("WARC-Payload-Digest", warc_records.payload_digest(fetch["payload"]))
    )
    if original:
        fields += [
            ("WARC-Profile", IDENTICAL_PAYLOAD_PROFILE),
            ("WARC-Refers-To", _record_id(original["key"], "response")),
            ("WARC-Refers-To-Target-URI", original["url"]),
            ("WARC-Refers-To-Date", original["fetched_at"]),
        ]
    head = _format_http_head(fetch["response_head"] or "HTTP/1.1 200 OK")
    yield warc_records.format_record(
        fields, head if original else head + fetch["payload"]
    )

    concurrent_to = ("WARC-Concurrent-To", _record_id(fetch["key"], record_type))
    if fetch["request_head"] is not None:
        fields = [
            *_build_header("request", fetch, "application/http; msgtype=request"),
            concurrent_to,
        ]
        yield warc_records.format_record(
            fields, _format_http_head(fetch["request_head"])
        )
    if fetch["metadata"] is not None:
        fields = [
            *_build_header("metadata", fetch, "application/warc-fields"),
            concurrent_to,
        ]
        yield warc_records.format_record(
            fields, warc_records.format_fields(fetch["metadata"])
        )


def read_records(
    spark: SparkSession, pattern: str, include_payloads: bool = True
) -> DataFrame:
    """Read the plain or gzipped archives matching a glob pattern, returning one `RECORD_SCHEMA` row per record.

    Each archive is streamed by one task. ``payload_digest`` and ``payload_bytes`` are computed from the stored payload
    even when ``include_payloads`` is false, while ``stated_digest`` comes from the header. ``date`` is a timestamp, or
    null if it cannot be parsed. A corrupt archive fails the read with an error that includes its path.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for header, block in _read_archive_records(path):
                rows.append(
                    _record_to_row(header, block)
                    | {"archive": path}
                    | ({} if include_payloads else {"payload": None})
                )
                if (
                    buffered_bytes := buffered_bytes + len(block) + _FETCH_OVERHEAD
                ) > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        list_files(spark, pattern)
        .mapInArrow(read_partition, schema)
        .withColumn("date", F.try_to_timestamp("date"))
    )


def _read_archive_records(path: str) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    with io.BufferedReader(open_file(path), 1 << 20) as stream:
        is_gzipped = stream.peek(2)[:2] == _GZIP_MAGIC
        try:
            yield from warc_records.parse_records(
                gzip.GzipFile(fileobj=stream, mode="rb") if is_gzipped else stream
            )
        except (
            warc_records.DamagedArchiveError,
            EOFError,
            gzip.BadGzipFile,
            zlib.error,
        ) as error:
            raise warc_records.DamagedArchiveError(f"{path}: {error}") from error


def _record_to_row(header: Mapping[str, list[str]], block: bytes) -> dict[str, object]:
    def get_header(name: str) -> str | None:
        return header.get(name, [None])[0]

    record_type = (get_header("warc-type") or "").lower()
    content_type = (get_header("content-type") or "").lower()
    row = {
        "record_id": get_header("warc-record-id"),
        "record_type": record_type,
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "concurrent_to": header.get("warc-concurrent-to", []),
        "refers_to": get_header("warc-refers-to"),
        "stated_digest": get_header("warc-payload-digest"),
    }
    if content_type.startswith("application/warc-fields"):
        return row | {"fields": warc_records.parse_fields(block)}
    if content_type.startswith("application/http"):
        head, block = warc_records.split_http(block)
        row["http_head"] = head.decode(errors="replace")
    if record_type == "revisit":
        return row
    return row | {
        "payload_digest": warc_records.payload_digest(block),
        "payload_bytes": len(block),
        "payload": block,
    }

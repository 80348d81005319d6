"""Read web archives in the WARC format (ISO 28500) into a DataFrame of HTTP captures."""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    decode,
    get,
    inline,
    left,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    try_url_decode,
    upper,
    when,
)

from auditloom.llm.frames import let

_HEADER_TERMINATOR = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,10})[ \t]*\r$")
_BATCH_BYTES = 8 << 20
_URL_PARTS_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]+)([^?#]*)\??([^#]*)"
)
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid)(=|$)"
_UNRESERVED_ESCAPE_PATTERN = r"(?i)^%(2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"


def read_warc(spark: SparkSession, path: str, allow_damage: bool = False) -> DataFrame:
    """Read plain or gzipped WARC archives into one row per ``record``, with its source ``file``.

    A task loads one file (at most 2 GB on disk) and decompresses it record by record. A truncated
    or corrupt file fails the job unless ``allow_damage`` is set, in which case the file's last row
    has a null record and an ``error`` message.
    """
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    split = partial(_split_archives, allow_damage=allow_damage)
    return archives.mapInArrow(split, "file string, record binary, error string")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the WARC fields and HTTP response of each binary ``record`` with built-in expressions.

    ``headers`` is an array of structs with a lowercase ``name`` and a ``value``, preserving order
    and duplicates. ``payload`` is the raw response body. Fields missing from a null, empty or
    malformed record are null. Returns one row per input row, and other columns are ignored.
    """
    # Generator expressions keep Spark from recomputing earlier steps for each downstream column.
    warc = records.select(inline(array(_parse_message(col("record"), "UTF-8"))))
    warc = warc.select(col("headers").alias("fields"), col("body").alias("block"))
    length = get_header_value(col("fields"), "content-length").try_cast("int")
    block = substring("block", lit(1), length)
    http = warc.select("fields", inline(array(_parse_message(block, "ISO-8859-1"))))

    def get_warc_field(name: str) -> Column:
        return get_header_value(col("fields"), f"warc-{name}")

    status = regexp_extract("first_line", r"^HTTP/\S+ (\d{3})", 1).try_cast("int")
    return http.select(
        get_warc_field("record-id").alias("record_id"),
        lower(get_warc_field("type")).alias("record_type"),
        btrim(get_warc_field("target-uri"), lit("<>")).alias("url"),
        get_warc_field("date").try_cast("timestamp").alias("fetched_at"),
        get_warc_field("profile").alias("profile"),
        get_warc_field("payload-digest").alias("payload_digest"),
        status.alias("status"),
        when(status.isNotNull(), col("headers")).alias("headers"),
        when(status.isNotNull(), col("body")).alias("payload"),
        get_warc_field("truncated").isNotNull().alias("is_truncated"),
    )


def get_header_value(headers: Column, name: str) -> Column:
    """Return the first value for a lowercase header name, or null if the header is missing."""
    return get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not an absolute URL.

    Lowercases the scheme and host and normalizes percent-encoding. Removes credentials, default
    ports, dot segments, fragments and tracking parameters, and sorts the remaining parameters.
    """

    def canonicalize(normalized: Column) -> Column:
        scheme, host, path, query = (
            regexp_extract(normalized, _URL_PARTS_PATTERN, n) for n in (1, 2, 3, 4)
        )
        origin = lower(concat(nullif(scheme, lit("")), lit("://"), host))
        origin = regexp_replace(origin, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
        params = F.filter(
            F.split(query, "&"),
            lambda p: (p != "") & ~p.rlike(_TRACKING_PARAMETER_PATTERN),
        )
        sorted_query = regexp_replace(
            array_join(sort_array(params), "&"), "^(?=.)", "?"
        )
        return concat(origin, _remove_dot_segments(path), sorted_query)

    return let(_normalize_percent_encoding(trim(url)), canonicalize)


def _normalize_percent_encoding(url: Column) -> Column:
    def normalize_escape(part: Column) -> Column:
        escape = left(part, lit(3))
        rest = substr(part, lit(4))
        decoded = when(part.rlike(_UNRESERVED_ESCAPE_PATTERN), try_url_decode(escape))
        normalized = concat(coalesce(decoded, upper(escape)), rest)
        return when(part.startswith("%"), normalized).otherwise(part)

    return array_join(transform(F.split(url, "(?=%)"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", regexp_replace(acc, "/[^/]*$", ""))
            .otherwise(concat(acc, lit("/"), segment))
        )

    terminated_path = regexp_replace(path, r"(/\.\.?)$", "$1/")
    return aggregate(
        F.split(substr(terminated_path, lit(2)), "/"), lit(""), resolve_segment
    )


def _parse_message(content: Column, charset: str) -> Column:
    """Parse a binary message into ``first_line``, ``headers`` (up to a blank line) and ``body``."""

    def parse_header(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        value = btrim(substr(line, F.length(name) + 2), lit(" \t"))
        return struct(lower(trim(name)).alias("name"), value.alias("value"))

    def build_message(head: Column, lines: Column) -> Column:
        header_lines = F.filter(lines, lambda line, i: (i > 0) & line.contains(":"))
        return struct(
            lines[0].alias("first_line"),
            transform(header_lines, parse_header).alias("headers"),
            substr(content, F.length(head) + len(_HEADER_TERMINATOR) + 1).alias("body"),
        )

    def decode_and_parse(head: Column) -> Column:
        is_utf8 = charset == "UTF-8"
        text = (
            make_valid_utf8(head.cast("string")) if is_utf8 else decode(head, charset)
        )
        unfolded = replace(regexp_replace(text, r"\r\n[ \t]+", " "), lit("\r"))
        return let(F.split(unfolded, "\n"), lambda lines: build_message(head, lines))

    # substring_index searches bytewise, and casting preserves bytes even if they are invalid UTF-8.
    head = substring_index(content.cast("string"), _HEADER_TERMINATOR.decode(), 1)
    return let(head.cast("binary"), decode_and_parse)


def _split_archives(
    batches: Iterable[pa.RecordBatch], allow_damage: bool
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"file": pa.string(), "record": pa.binary(), "error": pa.string()}
    )
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                for record in _iter_records(content.as_buffer()):
                    rows.append({"file": path, "record": record})
                    buffered_bytes += len(record)
                    if buffered_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            except (EOFError, gzip.BadGzipFile, zlib.error) as error:
                if not allow_damage:
                    raise ValueError(f"{path} is damaged.") from error
                rows.append({"file": path, "error": str(error)})
    yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_records(content: pa.Buffer) -> Iterator[bytes]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    head = bytearray()
    while line := stream.readline():
        if head or line.strip():
            head += line
        if head.endswith(_HEADER_TERMINATOR):
            if not (
                head.startswith(b"WARC/")
                and (length := _CONTENT_LENGTH_PATTERN.search(head))
            ):
                break
            block = stream.read(int(length[1]))
            if len(block) < int(length[1]):
                break
            yield bytes(head) + block + _HEADER_TERMINATOR
            head = bytearray()
    if head:
        raise EOFError(
            "The archive goes on with a record that is malformed or cut off."
        )

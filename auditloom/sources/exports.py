"""Lossless exports of the input tables as rolling CSV, JSON Lines or Parquet files.

In CSV and JSON, binary values are encoded as ``0x``-prefixed hexadecimal strings.
"""

import logging
import re
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when
from pyspark.sql.streaming import DataStreamReader

from auditloom.functions.handles import hex_handle
from auditloom.sources import files
from auditloom.sources.schemas import SCHEMAS, conform_to_schema
from auditloom.sources.tables import store_table, get_table_path

log = logging.getLogger(__name__)

FORMATS = ("csv", "json", "parquet")
LOADED_TABLE = "trace_exports"

# File extensions per format, and the compression extensions that may follow them for text formats.
_EXTENSIONS = {
    "csv": ("csv",),
    "json": ("json", "jsonl", "ndjson"),
    "parquet": ("parquet",),
}
_COMPRESSIONS = ("bz2", "deflate", "gz", "lz4", "snappy", "zst")

# Spark's default format truncates timestamps to milliseconds on write. Reads accept any precision.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# RFC 4180 quoting. Null is an empty field and the empty string is "", so they remain distinct.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',  # the default, NUL, would be dropped from quoted values
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TEXT_WRITE_OPTIONS = {
    "csv": _CSV_OPTIONS | _TIMESTAMP_OPTIONS | {"lineSep": "\n"},
    "json": _TIMESTAMP_OPTIONS,
}
_CORRUPT_RECORD_COLUMN = "unreadable_record"


def write_export(
    df: DataFrame,
    folder: str,
    file_format: str,
    rows_per_file: int = 1_000_000,
    append: bool = True,
) -> None:
    """Write a DataFrame as rolling files. If ``append`` is false, the folder must not exist.

    Multiline CSV files are not splittable on read, so the file size is what bounds the size of
    a task.
    """
    if file_format in _TEXT_WRITE_OPTIONS:
        binary_columns = [
            name for name, data_type in df.dtypes if data_type == "binary"
        ]
        df = df.withColumns({name: hex_handle(name) for name in binary_columns})
    options = {
        **_TEXT_WRITE_OPTIONS.get(file_format, {}),
        "maxRecordsPerFile": rows_per_file,
    }
    df.write.save(
        folder, file_format, "append" if append else "errorifexists", **options
    )


def read_export(
    reader: DataFrameReader | DataStreamReader,
    table: str,
    path: str,
    file_format: str = "parquet",
    crlf: bool = False,
) -> DataFrame:
    """Read files in any Spark-supported format using an input table's declared schema.

    ``reader`` is ``spark.read`` or ``spark.readStream``. Set ``crlf`` for CSV files with CRLF line
    endings. A malformed record fails the job.
    """
    reader = reader.format(file_format).options(
        **_get_read_options(file_format, crlf), mode="FAILFAST"
    )
    if file_format not in _TEXT_WRITE_OPTIONS:
        return reader.schema(SCHEMAS[table]).load(path)
    return conform_to_schema(
        reader.schema(SCHEMAS[table].replace(" binary", " string")).load(path), table
    )


def list_exports(spark: SparkSession, folder: str, file_format: str) -> frozenset[str]:
    """List files of the given format under a folder, logging a warning for other visible files."""
    paths = {
        files.join(folder, name) for name in files.list_visible_files(spark, folder)
    }
    suffixes = tuple(_get_file_suffixes(file_format))
    matched_paths = frozenset(path for path in paths if path.lower().endswith(suffixes))
    for unmatched_path in sorted(paths - matched_paths):
        log.warning("%s is no %s file and is not read.", unmatched_path, file_format)
    return matched_paths


def read_raw_trace(
    spark: SparkSession, paths: Iterable[str], file_format: str, crlf: bool = False
) -> DataFrame:
    """Read raw trace files, which have no ``batch_id`` column. A malformed record fails the job."""
    reader = spark.read.schema(SCHEMAS["trace_events"].replace("batch_id bigint, ", ""))
    options = _get_read_options(file_format, crlf)
    return reader.load(
        list(map(files.escaped, paths)), file_format, mode="FAILFAST", **options
    )


def load_trace_exports(
    spark: SparkSession, export_dir: str, store_dir: str, crlf: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Load all exports under a folder, in any supported format; return events and corrupt records.

    The format is inferred from the last file extension, ignoring case and any compression suffix.
    Files are parsed once into a table in ``store_dir``, which also stores the raw text and file
    path of each corrupt record. A visible file of unknown format, such as a backup or an incomplete
    upload, is not opened and counts as one corrupt record.
    """
    target_path = get_table_path(store_dir, LOADED_TABLE)
    files.validate_no_overlap(spark, export_dir, target_path)
    is_corrupt = isnotnull(_CORRUPT_RECORD_COLUMN)

    def read_records(file_format: str) -> DataFrame:
        parsed_df = (
            spark.read.format(file_format)
            .schema(f"{SCHEMAS['trace_events']}, {_CORRUPT_RECORD_COLUMN} string")
            .options(**_get_read_options(file_format, crlf))
            .options(
                mode="PERMISSIVE", columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
            )
            .options(
                recursiveFileLookup="true",
                pathGlobFilter=_build_suffix_glob(_get_file_suffixes(file_format)),
            )
            .load(export_dir)
        )
        return parsed_df.withColumn(
            "file_path", when(is_corrupt, col("_metadata.file_path"))
        )

    suffix_regex = "|".join(
        re.escape(suffix) for fmt in FORMATS for suffix in _get_file_suffixes(fmt)
    )
    file_listing = spark.read.load(export_dir, "binaryFile", recursiveFileLookup="true")
    unsupported_files = file_listing.filter(
        ~col("path").rlike(f"(?i)({suffix_regex})$")
    ).select(
        col("path").alias("file_path"),
        lit("a file of unknown format").alias(_CORRUPT_RECORD_COLUMN),
    )
    all_records = reduce(DataFrame.unionByName, map(read_records, FORMATS))
    all_records = all_records.unionByName(unsupported_files, allowMissingColumns=True)
    stored_df = store_table(all_records, store_dir, LOADED_TABLE)
    corrupt_records = stored_df.filter(is_corrupt).select(
        "file_path", _CORRUPT_RECORD_COLUMN
    )
    if corrupt_count := corrupt_records.count():
        log.warning(
            "%d unreadable trace records or files are listed in %s.",
            corrupt_count,
            target_path,
        )
    return (
        stored_df.filter(~is_corrupt).drop("file_path", _CORRUPT_RECORD_COLUMN),
        corrupt_records,
    )


def _get_file_suffixes(file_format: str) -> list[str]:
    """Return a format's file suffixes, including compressed variants for text formats."""
    base_suffixes = [f".{extension}" for extension in _EXTENSIONS[file_format]]
    compressions = _COMPRESSIONS if file_format in _TEXT_WRITE_OPTIONS else ()
    return base_suffixes + [
        f"{suffix}.{compression}"
        for suffix in base_suffixes
        for compression in compressions
    ]


def _build_suffix_glob(suffixes: list[str]) -> str:
    """Build a case-insensitive glob that matches any of the given suffixes."""
    alternatives = "".join(
        f"[{c}{c.upper()}]" if c.isalpha() else c for c in ",".join(suffixes)
    )
    return f"*{{{alternatives}}}"


def _get_read_options(file_format: str, crlf: bool) -> dict[str, str]:
    if file_format != "csv":
        return {}
    return _CSV_OPTIONS | {
        "enforceSchema": "false",  # validate the header instead of relying on column order
        "multiLine": "true",
        "lineSep": "\r\n" if crlf else "\n",
        # Spark reads an empty field as nullValue and then any text equal to nullValue as null. With
        # a sentinel that no file contains, only empty fields become null and "" is preserved.
        "nullValue": uuid.uuid4().hex,
    }

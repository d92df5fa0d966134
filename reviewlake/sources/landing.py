"""Batch and streaming readers for review files in a landing folder.

Files are UTF-8 CSV, gzipped if named ``.gz``, with LF or CRLF line endings. The first record is a
header and is skipped; the fourteen fields are mapped by position. ``NULL``, ``null`` and an
unquoted empty field are read as null. A file is identified by its path relative to the landing
folder. Names that start with ``.`` or ``_`` are treated as incomplete uploads and reported as
skipped.

Spark's CSV reader cannot parse this format exactly: it either rewrites or drops carriage returns,
and one record with too many fields fails the whole read. Files are therefore read as text and
parsed with regular expressions. Small and large files differ only in how they are split into
records; field parsing is the same for both, in batch and streaming reads alike.
"""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.runtime import log
from reviewlake.schemas import LONG, REJECT_SCHEMA, REVIEW_SCHEMA, REVIEW_COLUMNS
from reviewlake.sources import large_csv
from reviewlake.sources.files import Folder

# Files up to this size are read whole by a single task; compressed sizes are multiplied by 10.
MAX_WHOLE_FILE_BYTES = 32 * 2**20

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_NUMERIC_COLUMNS = tuple(
    field.name for field in REVIEW_SCHEMA if field.dataType == LONG
)
_IS_COMPRESSED = r"_metadata.file_name RLIKE r'\.(gz|bz2|zst|lz4|snappy|deflate)$'"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_ESTIMATED_TEXT_BYTES = f"_metadata.file_size * if({_IS_COMPRESSED}, 10, 1)"

_FIELD_PATTERN = r'(?:"[^"]*+(?:"|\z))*+[^,\n]*+'
# Skips a byte order mark and blank lines, then captures fields up to the next unquoted line feed.
_RECORD_PATTERN = (
    rf"(?:\A\x{{FEFF}})?+(?:\r?\n)*+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\n|\z)"
)

# Marks a file name that was percent-encoded because Spark's file listing cannot handle it as is.
_ESCAPE_PREFIX = "escaped~"


def escape_file_name(name: str) -> str:
    """Return a file name that Spark can read and that loads report as ``name``."""
    if name.startswith((".", "_", _ESCAPE_PREFIX)) or name.endswith("_") or ":" in name:
        return _ESCAPE_PREFIX + quote(name, safe="").replace("_", "%5F")
    return name


def _relative_path_sql(spark: SparkSession, folder: str) -> str:
    """Build SQL that decodes the ``file`` URI relative to ``folder``, preserving plus signs."""

    def url_decode_sql(expr: str) -> str:
        return f"try_url_decode(replace({expr}, '+', '%2B'))"

    depth = len(re.findall("[^/]+", Folder(spark, folder).uri()))
    path_sql = url_decode_sql(f"regexp_extract(file, '^(?:[^/]++/++){{{depth}}}(.*)')")
    unescaped_sql = url_decode_sql(f"substring({path_sql}, {len(_ESCAPE_PREFIX) + 1})")
    return f"coalesce(if(startswith({path_sql}, '{_ESCAPE_PREFIX}'), {unescaped_sql}, NULL), {path_sql}) AS file_name"


def _value(field: str) -> str:
    """Build SQL that unquotes a raw CSV field and converts null markers to null."""
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return (
        f"""CASE WHEN {field} IN ('', 'NULL', 'null', '"NULL"', '"null"') THEN NULL"""
        f""" WHEN {field} LIKE '"%"' THEN {unquoted} ELSE {field} END"""
    )


def _parse_long_sql(column: str) -> str:
    """Build SQL that parses a plain decimal as a long, rounding half away from zero.

    Any other text, or a value that overflows 64 bits, yields null.
    """
    rounded = f"try_cast(try_cast({column} AS DECIMAL(20)) AS BIGINT)"
    return rf"if({column} RLIKE r'\A[+-]?[0-9]+(\.[0-9]+)?\z', {rounded}, NULL)"


def _reject_reason_sql() -> str:
    """Build SQL for a record's reject reason, which is null for valid records."""
    checks = {
        "too_few_fields": f"width < {len(REVIEW_COLUMNS)}",
        "too_many_fields": f"width > {len(REVIEW_COLUMNS)}",
        **{
            f"bad_{c}": f"{c} IS NOT NULL AND {c}_value IS NULL"
            for c in _NUMERIC_COLUMNS
        },
    }
    return f"CASE {' '.join(f'WHEN {check} THEN {reason!r}' for reason, check in checks.items())} END"


def _parse_and_validate(records: DataFrame) -> DataFrame:
    """Parse each ``record`` into typed columns, keeping ``file_name``; rejects get a ``reason``."""
    without_cr = r"if(endswith(record, '\r'), left(record, length(record) - 1), record) AS record"
    fields = F.regexp_extract_all(
        F.concat("record", F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    value_exprs = (
        f"{_value(f'get(fields, {i})')} AS {c}" for i, c in enumerate(REVIEW_COLUMNS)
    )
    return (
        records.filter(r"record NOT IN ('', '\r')")
        .selectExpr("file_name", without_cr)
        # The explode stops Spark from re-parsing the record for each filter on its fields.
        .withColumn("fields", F.explode(F.array(fields)))
        .selectExpr("file_name", "record", "array_size(fields) AS width", *value_exprs)
        .selectExpr(
            "*", *(f"{_parse_long_sql(c)} AS {c}_value" for c in _NUMERIC_COLUMNS)
        )
        .selectExpr("*", f"{_reject_reason_sql()} AS reason")
        .selectExpr(
            "file_name",
            *(
                f"{c}_value AS {c}" if c in _NUMERIC_COLUMNS else c
                for c in REVIEW_COLUMNS
            ),
            "reason",
            "nvl2(reason, id, NULL) AS id_text",
            "nvl2(reason, record, NULL) AS raw_record",
        )
    )


def _scan_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.load(folder, "binaryFile", recursiveFileLookup=True)


def _with_file_path(df: DataFrame) -> DataFrame:
    return df.withColumn("file", F.col("_metadata.file_path"))


def list_skipped_files(spark: SparkSession, folder: str) -> list[str]:
    """List the entries of ``folder`` that are skipped because their names mark them incomplete."""
    return Folder(spark, folder).glob("[._]*")


def build_incremental_file_filter(
    spark: SparkSession, folder: str, known_files: DataFrame
) -> str:
    """Build a SQL predicate for files modified no earlier than the oldest new file.

    A file is new if its ``file_name`` is not in ``known_files``.
    """
    mtime_sql = "unix_micros(_metadata.file_modification_time)"
    listed_files = _with_file_path(_scan_binary_files(spark, folder)).selectExpr(
        _relative_path_sql(spark, folder), f"{mtime_sql} AS at"
    )
    min_mtime = (
        listed_files.join(known_files, "file_name", "left_anti")
        .agg(F.min("at"))
        .first()[0]
    )
    return "false" if min_mtime is None else f"{mtime_sql} >= {min_mtime}"


def _parse_files(
    spark: SparkSession, folder: str, file_filter: str, max_text_bytes: int
) -> DataFrame:
    if skipped := list_skipped_files(spark, folder):
        log.warning(
            "skipped %d unfinished files in %s, first %s",
            len(skipped),
            folder,
            skipped[0],
        )
    file_name_sql = _relative_path_sql(spark, folder)
    is_small = F.expr(f"{_ESTIMATED_TEXT_BYTES} <= {MAX_WHOLE_FILE_BYTES}")
    whole_files = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True
    ).filter(file_filter)
    exploded_records = F.posexplode(
        F.regexp_extract_all("value", F.lit(_RECORD_PATTERN))
    ).alias("number", "record")
    numbered = (
        _with_file_path(whole_files.filter(is_small))
        .selectExpr(file_name_sql, "value")
        .select("file_name", exploded_records)
    )
    records = numbered.filter("number > 0").drop("number")
    if max_text_bytes > MAX_WHOLE_FILE_BYTES:
        lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).filter(
            file_filter
        )
        large_file_records = large_csv.records_of(lines.filter(~is_small))
        records = records.union(large_file_records.selectExpr(file_name_sql, "record"))
    return _parse_and_validate(records)


def read_records(
    spark: SparkSession, folder: str, file_filter: str = "true"
) -> DataFrame:
    """Read landed files as typed records, with a ``reason`` on those that Bronze would reject.

    ``file_filter`` is a SQL predicate on ``_metadata``; files that do not match are not opened.
    """
    max_text_bytes = (
        _scan_binary_files(spark, folder)
        .filter(file_filter)
        .selectExpr(f"max({_ESTIMATED_TEXT_BYTES})")
        .first()[0]
    )
    return _parse_files(spark, folder, file_filter, max_text_bytes or 0)


def stream_files(
    spark: SparkSession, folder: str, max_files_per_batch: int
) -> DataFrame:
    """Stream metadata of new files in ``folder`` for ``read_batch_records``, without opening them."""
    # Unless this is set on the session, Spark would launch one listing task per new file.
    if spark.conf.get(_LISTING_PARALLELISM_CONF, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_CONF, 2 * spark.sparkContext.defaultParallelism
        )
    # By default Spark ignores files a week older than the newest one, but late files must load.
    # Without recursive lookup, it duplicates files whose names contain a character such as "[".
    reader = spark.readStream.options(
        maxFileAge="36500d",
        maxFilesPerTrigger=max_files_per_batch,
        recursiveFileLookup=True,
    )
    files = _with_file_path(reader.load(folder, "binaryFile", _BINARY_FILE_SCHEMA))
    return files.selectExpr("file", f"{_ESTIMATED_TEXT_BYTES} AS text_bytes")


def read_batch_records(batch_df: DataFrame, folder: str) -> DataFrame:
    """Like ``read_records``, for one ``stream_files`` micro-batch, whose file count is bounded."""
    sizes = dict(batch_df.collect())
    uris = ", ".join(map(repr, ["", *sizes]))
    max_text_bytes = max(sizes.values(), default=0)
    return _parse_files(
        batch_df.sparkSession,
        folder,
        f"_metadata.file_path IN ({uris})",
        max_text_bytes,
    )


def good_records(records: DataFrame) -> DataFrame:
    """Return the valid records, with ``file_name`` and the fourteen review columns."""
    return records.filter("reason IS NULL").select("file_name", *REVIEW_COLUMNS)


def bad_records(records: DataFrame) -> DataFrame:
    """Return the rejected records, each with the first reject reason that applies."""
    return records.filter("reason IS NOT NULL").select(*REJECT_SCHEMA.names)


def count_records_by_file(records: DataFrame) -> DataFrame:
    """Count valid and rejected records per file. Files without records are omitted."""
    return records.groupBy("file_name").agg(
        F.expr("count_if(reason IS NULL) AS good_records"),
        F.expr("count(reason) AS bad_records"),
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name and size of each landed file without reading its contents."""
    listing = _scan_binary_files(spark, folder)
    file_name_sql = _relative_path_sql(spark, folder)
    sizes = _with_file_path(listing).selectExpr(file_name_sql, "length AS size_bytes")
    # A scan skips empty files, so take the names from the JVM's file listing.
    input_files = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(listing._jdf.inputFiles())
        .toSeq()
    )
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    uris = DataFrame(
        spark._jsparkSession.createDataset(input_files, encoder).toDF(), spark
    ).toDF("file")
    return uris.selectExpr(file_name_sql).join(sizes, "file_name", "left").fillna(0)


def build_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landed file's size and valid and rejected record counts. Nothing is loaded."""
    record_counts = count_records_by_file(read_records(spark, folder))
    return list_files(spark, folder).join(record_counts, "file_name", "left").fillna(0)

"""Loading the CSV exports: consumers, merchants and the archived assignment list.

Exports follow RFC 4180: a header row, double-quote quoting with doubled
quotes inside, an empty unquoted field for NULL (a quoted empty field stays an
empty string), ISO-8601 UTC timestamps and true/false booleans. Lines that do
not fit the declared schema are set aside in a quarantine folder instead of
being loaded with silent NULLs.
"""

from __future__ import annotations

import csv
import io
import itertools
import sys
import tarfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armlytics import schemas
from armlytics.session import stored

# The archive reader runs in Python workers; shipping this module's functions
# by value means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CORRUPT = "_corrupt_record"
# A quoted empty field is read as this marker and turned back into "" so that
# it stays distinct from an unquoted empty field, which is NULL.
EMPTY_MARKER = "\u0000"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": EMPTY_MARKER,
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
}


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType,
                    quarantine_path: str | None = None) -> DataFrame:
    """Read CSV files (plain or gzip) with a header and a declared schema.

    Returns the rows that fit the schema. Lines that do not fit are written,
    as raw text, to ``quarantine_path`` when given. The parsed rows are stored
    in the shared folder first (Spark can't filter on the corrupt-record column
    while it reads), so both outputs come from a single read.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    raw = spark.read.schema(with_corrupt).options(**CSV_OPTIONS).csv(path)
    parsed = stored(raw, "csv-rows")
    if quarantine_path:
        parsed.where(F.col(CORRUPT).isNotNull()).select(CORRUPT) \
            .write.mode("errorifexists").parquet(quarantine_path)
    cols = [
        F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ]
    return parsed.where(F.col(CORRUPT).isNull()).select(*cols)


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write ``df`` the way the exports are produced: gzip CSV with a header row."""
    df.write.mode("errorifexists").option("compression", "gzip").options(
        header="true", quote='"', escape='"', nullValue="", emptyValue='""',
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
    ).csv(path)


def ingest_csv_table(spark: SparkSession, csv_path: str, schema: T.StructType, table_path: str,
                     quarantine_path: str | None = None) -> DataFrame:
    """Read a CSV export and store it as a Parquet table; return the stored table."""
    rows = read_csv_export(spark, csv_path, schema, quarantine_path)
    rows.write.mode("errorifexists").parquet(table_path)
    return spark.read.schema(schema).parquet(table_path)


def ingest_consumers_csv(spark: SparkSession, csv_path: str, table_path: str,
                         quarantine_path: str | None = None) -> DataFrame:
    """Load the consumer export into a Parquet consumers table."""
    return ingest_csv_table(spark, csv_path, schemas.CONSUMERS, table_path, quarantine_path)


def ingest_merchants_csv(spark: SparkSession, csv_path: str, table_path: str,
                         quarantine_path: str | None = None) -> DataFrame:
    """Load the merchant export into a Parquet merchants table."""
    return ingest_csv_table(spark, csv_path, schemas.MERCHANTS, table_path, quarantine_path)


# -- archived CSV ----------------------------------------------------------------

_CHUNK = 100_000


def _member_rows(member: io.BufferedIOBase, names: list[str]) -> Iterator[pd.DataFrame]:
    """Rows of one CSV file, read as a stream; columns are found by the file's own header."""
    # QUOTE_NOTNULL reads an unquoted empty field as None and a quoted one as "".
    records = csv.reader(io.TextIOWrapper(member, "utf-8", newline=""), quoting=csv.QUOTE_NOTNULL)
    header = next(records, [])
    at = [header.index(name) if name in header else None for name in names]
    rows = ([None if i is None or i >= len(r) else r[i] for i in at] for r in records if r)
    while chunk := list(itertools.islice(rows, _CHUNK)):
        yield pd.DataFrame(chunk, columns=names, dtype=object)


def read_archived_csv(spark: SparkSession, archive_path: str, schema: T.StructType) -> DataFrame:
    """Rows of the CSV files inside tar.gz archives, columns named by each file's header.

    Archive headers never become data or column names: only member contents
    are read. A gzip stream cannot be split, so one task reads each archive.
    """
    names = schema.fieldNames()

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                with tarfile.open(fileobj=io.BytesIO(content), mode="r:*") as tar:
                    for member in tar:
                        if member.isfile() and member.name.lower().endswith(".csv"):
                            yield from _member_rows(tar.extractfile(member), names)

    archives = spark.read.format("binaryFile").load(archive_path).select("content")
    text = archives.mapInPandas(extract, T.StructType([T.StructField(name, T.StringType()) for name in names]))
    return text.select(*(F.col(f.name).cast(f.dataType) for f in schema.fields))


def ingest_assignments_archive(spark: SparkSession, archive_path: str, table_path: str) -> DataFrame:
    """Extract the assignment CSV from its tar.gz archive and store it as a Parquet table."""
    rows = read_archived_csv(spark, archive_path, schemas.ASSIGNMENTS)
    rows.write.mode("errorifexists").parquet(table_path)
    return spark.read.schema(schemas.ASSIGNMENTS).parquet(table_path)

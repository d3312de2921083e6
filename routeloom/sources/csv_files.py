"""Parse landed CSV files into records.

A landed file is a row whose ``body`` holds the full text, and downstream steps need each record's
number within its file. Spark's CSV reader supports neither, so records and fields are parsed with
built-in string functions, without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.text import parse_as_type
from routeloom.schemas import (
    CSV_DATASETS,
    FLEET_DATASETS,
    FLEET_FIELD_NAMES,
    STATIC_TABLES,
)
from routeloom.sources.tables import repartition_if_needed

# Source file metadata attached to every record.
FILE_COLUMNS = ("feed_id", "file_id", "snapshot_at", "path")

# RFC 4180. Quoting only begins at the start of a field; an unclosed quote runs to the end of the file.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BYTE_ORDER_MARK = r"\A\uFEFF"

_HEADERLESS_DATASETS = {"route_relations"}


def filter_csv_files(files: DataFrame, *datasets: str) -> DataFrame:
    """Return the landed CSV files for the given datasets."""
    return files.filter(
        (F.col("file_format") == "csv") & F.col("dataset").isin(*datasets)
    )


def parse_csv_records(files: DataFrame, *datasets: str) -> DataFrame:
    """Parse the datasets' CSV files into one row per record, with its ``record_no`` and raw ``fields``.

    Empty lines and headers are skipped, including headers repeated in the middle of a file.
    """
    lines = F.regexp_extract_all(
        F.regexp_replace("body", _BYTE_ORDER_MARK, ""), F.lit(_RECORD_PATTERN), 0
    )
    first_col_name = F.col("first_name")
    records = F.filter(
        F.transform(lines, _split_fields),
        lambda fields, i: first_col_name.isNull()
        | ((i > 0) & ~_matches_column_name(fields[0], first_col_name)),
    )
    return (
        repartition_if_needed(filter_csv_files(files, *datasets))
        .withColumn("first_name", _first_header_field(datasets))
        .select(
            *FILE_COLUMNS, "dataset", F.posexplode(records).alias("record_no", "fields")
        )
        .withColumn("record_no", F.col("record_no") + 1)
    )


def to_csv_files(records: DataFrame, *datasets: str) -> DataFrame:
    """Serialize records into ``landed_files`` rows. The inverse of :func:`parse_csv_records`."""
    escaped = F.transform(
        "fields", lambda field: F.replace(field, F.lit('"'), F.lit('""'))
    )
    line = F.concat(F.lit('"'), F.array_join(escaped, '","'), F.lit('"')).alias("line")
    header = F.lit(None).cast("string")
    for dataset in sorted(set(datasets) - _HEADERLESS_DATASETS):
        header = F.when(
            F.col("dataset") == dataset, ",".join(CSV_DATASETS[dataset])
        ).otherwise(header)
    return (
        records.filter(F.col("dataset").isin(*datasets))
        .groupBy(*FILE_COLUMNS, "dataset", F.lit("csv").alias("file_format"))
        .agg(
            F.concat_ws(
                "\n",
                header,
                F.sort_array(F.collect_list(F.struct("record_no", line))).line,
            ).alias("body")
        )
    )


def field_at(position: int | Column) -> Column:
    """Return the field at a zero-based position, or null if it is empty or missing."""
    return F.nullif(F.get("fields", position), F.lit(""))


def apply_schema(records: DataFrame, dataset: str, typed: bool = True) -> DataFrame:
    """Map a dataset's fields to its schema columns by position, casting to the declared types if ``typed``."""
    columns = [
        parse_as_type(field_at(position), sql_type if typed else "string").alias(name)
        for position, (name, sql_type) in enumerate(CSV_DATASETS[dataset].items())
    ]
    return records.filter(F.col("dataset") == dataset).select(
        *FILE_COLUMNS, "record_no", *columns
    )


def read_gtfs_table(files: DataFrame, table: str, typed: bool = True) -> DataFrame:
    """Read the records of one of the eleven static tables."""
    _validate_dataset(table, STATIC_TABLES)
    return apply_schema(parse_csv_records(files, table), table, typed)


def read_route_relations(files: DataFrame) -> DataFrame:
    """Read the headerless CSV files that map shapes to OSM relations."""
    return apply_schema(parse_csv_records(files, "route_relations"), "route_relations")


def read_fleet_csv(files: DataFrame, dataset: str) -> DataFrame:
    """Read the CSV records of one of the five fleet datasets."""
    _validate_dataset(dataset, FLEET_DATASETS)
    return apply_schema(parse_csv_records(files, dataset), dataset)


def drop_header_rows(df: DataFrame, column: str) -> DataFrame:
    """Drop headers that another loader ingested as data: rows where ``column`` equals its own name."""
    return df.filter(~_matches_column_name(F.col(column), F.lit(column)))


def _matches_column_name(field: Column, name: Column) -> Column:
    return F.lower(field).eqNullSafe(F.lower(name))


def _first_header_field(datasets: tuple[str, ...]) -> Column:
    """Return the first header field of each file's dataset, or null for headerless datasets."""
    first_col_name = F.lit(None).cast("string")
    for dataset in sorted(set(datasets) - _HEADERLESS_DATASETS):
        field_names = FLEET_FIELD_NAMES.get(dataset) or list(CSV_DATASETS[dataset])
        first_col_name = F.when(F.col("dataset") == dataset, field_names[0]).otherwise(
            first_col_name
        )
    return first_col_name


def _split_fields(record: Column) -> Column:
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"?', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _validate_dataset(dataset: str, known_datasets: dict) -> None:
    if dataset not in known_datasets:
        raise ValueError(
            f"unknown dataset {dataset!r}; expected one of {', '.join(known_datasets)}"
        )

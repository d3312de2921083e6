"""Parse the fleet system's landed JSON documents, ``{"resources": [...]}``, into records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.text import parse_as_type
from routeloom.schemas import FLEET_DATASETS, FLEET_FIELD_NAMES, to_ddl
from routeloom.sources.csv_files import FILE_COLUMNS, read_fleet_csv
from routeloom.sources.tables import repartition_if_needed

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches an unquoted numeric value other than a plain integer.
_REFORMATTED_NUMBER_PATTERN = r'"\s*+:\s*+(?:-0|-?[0-9]++[.eE])'
# Captures the text before the next number outside a string literal, then the number itself.
_NEXT_UNQUOTED_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*[,}\]])"
)


def read_fleet_json(files: DataFrame, dataset: str) -> DataFrame:
    """Parse the dataset's JSON files into one typed row per record, with its ``record_no``.

    A file with no records yields a single row with a null ``record_no``, so every file appears in
    the output. On that row, ``is_broken`` is true if the document is malformed or has no
    ``resources`` array, and false for an empty snapshot.
    """
    field_names = FLEET_FIELD_NAMES[dataset]
    documents = repartition_if_needed(
        files.filter((F.col("file_format") == "json") & (F.col("dataset") == dataset))
    )
    # The parser ignores anything after the first value, so wrap the body in an array with a trailing sentinel
    # it cannot contain: its own hash. The body is a single complete value only if the sentinel is parsed second.
    sentinel = F.xxhash64("body").cast("string")
    parsed_df = documents.withColumn(
        "parsed", _parse_document(F.col("body"), sentinel, field_names)
    )
    resources = F.when(
        F.get("parsed", 1)["seal"] == sentinel, F.get("parsed", 0)["resources"]
    )
    records = parsed_df.withColumn("resources", resources).select(
        *FILE_COLUMNS,
        F.col("resources").isNull().alias("is_broken"),
        F.posexplode_outer("resources").alias("position", "record"),
    )
    typed_cols = [
        parse_as_type(F.nullif(F.col("record")[field_name], F.lit("")), sql_type).alias(
            name
        )
        for field_name, (name, sql_type) in zip(
            field_names, FLEET_DATASETS[dataset].items()
        )
    ]
    record_no = (F.col("position") + 1).alias("record_no")
    return records.select(*FILE_COLUMNS, "is_broken", record_no, *typed_cols)


def read_fleet_records(files: DataFrame, dataset: str) -> DataFrame:
    """Union a dataset's CSV and JSON records, using the output schema of :func:`read_fleet_json`."""
    csv_df = read_fleet_csv(files, dataset).withColumn("is_broken", F.lit(False))
    return read_fleet_json(files, dataset).unionByName(csv_df)


def _parse_document(body: Column, sentinel: Column, field_names: list[str]) -> Column:
    """Parse the document, any trailing content and the ``sentinel`` into an array, with values as strings."""
    # Quote numbers so the parser doesn't reformat them: 0.0002 would otherwise become 2.0E-4.
    quoted = F.regexp_replace(body, _NEXT_UNQUOTED_NUMBER_PATTERN, '$1"$2"')
    normalized_body = F.when(body.rlike(_REFORMATTED_NUMBER_PATTERN), quoted).otherwise(
        body
    )
    wrapped_body = F.concat(
        F.lit("["), normalized_body, F.lit(',{"seal":"'), sentinel, F.lit('"}]')
    )
    record_ddl = to_ddl(dict.fromkeys(field_names, "string"))
    schema = f"array<struct<resources array<struct<{record_ddl}>>, seal string>>"
    parsed = F.from_json(wrapped_body, schema, _STRICT_JSON_OPTIONS)
    # from_json can't parse an array containing an unexpected scalar, so fall back to the slower variant cast.
    fallback = F.try_variant_get(F.try_parse_json(wrapped_body), "$", schema)
    valid_results = F.filter(
        F.array(parsed), lambda values: F.get(values, 0)["resources"].isNotNull()
    )
    return F.coalesce(F.get(valid_results, 0), fallback)

"""Shared SQL fragments for the ``*_sql`` modules.

Those modules define each job's expected output as a DuckDB reference query over views named after
the input tables. The queries prioritize clarity and correctness over performance, and the tests
compare each job's output with its reference query.
"""

from __future__ import annotations

from routeloom.schemas import CSV_DATASETS, FLEET_DATASETS, FLEET_FIELD_NAMES


def try_cast(expr: str, sql_type: str) -> str:
    """Return SQL that casts a string to ``sql_type``, yielding null if it cannot be parsed."""
    if sql_type == "string":
        return expr
    if sql_type == "timestamp":
        pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
        return f"""TRY_CAST(CASE
            WHEN regexp_full_match(trim({expr}), '{pattern}') THEN trim({expr}) || 'Z'
            WHEN regexp_full_match(trim({expr}), '{pattern}(Z|[+-]\\d\\d:\\d\\d)') THEN trim({expr})
            END AS TIMESTAMPTZ)"""
    pattern = r" *[+-]?\d+(\.\d+)? *" if sql_type == "double" else r" *[+-]?\d+ *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS {sql_type}) END"


def seconds(expr: str) -> str:
    """Return SQL that parses an ``H[H]:MM[:SS]`` service time into seconds."""
    hours, minutes, secs = (
        f"TRY_CAST(split_part({expr}, ':', {n}) AS INT)" for n in (1, 2, 3)
    )
    return f"""CASE WHEN regexp_full_match({expr}, ' *\\d\\d?:[0-5]\\d(:[0-5]\\d)? *')
        THEN {hours} * 3600 + {minutes} * 60 + coalesce({secs}, 0) END"""


def format_gtfs_time(sec: str) -> str:
    """Return SQL that formats a service time in seconds as ``HH:MM:SS``."""
    return f"printf('%02d:%02d:%02d', {sec} // 3600, {sec} // 60 % 60, {sec} % 60)"


def epoch_seconds(timestamp: str) -> str:
    """Return SQL that converts a timestamp to Unix epoch seconds."""
    return f"(epoch_us({timestamp}) // 1000000)"


def service_date(timestamp: str) -> str:
    """Return SQL for the service date, defined as the UTC date six hours before the timestamp."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) - INTERVAL 6 HOUR AS DATE)"


def is_valid_point(lat: str = "lat", lon: str = "lon") -> str:
    """Return a SQL predicate that checks the coordinates are non-null, in range and not (0, 0)."""
    in_range = f"{lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180"
    return f"coalesce({in_range} AND NOT ({lat} = 0 AND {lon} = 0), false)"


def haversine_distance(a: str, b: str) -> str:
    """Return SQL for the haversine distance in metres between two rows or structs with ``lat`` and ``lon``."""
    return f"""(2 * 6371008.8 * asin(sqrt(pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
        + cos(radians({a}.lat)) * cos(radians({b}.lat))
        * pow(sin(radians({b}.lon - {a}.lon) / 2), 2))))"""


def first_row_per_key(table: str, *keys: str) -> str:
    """Return a subquery that drops null keys and deduplicates by feed and key, keeping the lowest ``row_id``."""
    keys_not_null = " AND ".join(f"{name} IS NOT NULL" for name in keys)
    return f"""(SELECT * FROM {table} WHERE {keys_not_null}
        QUALIFY row_number() OVER (PARTITION BY feed_id, {", ".join(keys)} ORDER BY row_id) = 1)"""


def ascii_ilike(expr: str, pattern: str) -> str:
    """Return a ``LIKE`` predicate that is case-insensitive for ASCII letters only."""
    translate_args = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
    return f"translate({expr}, {translate_args}) LIKE translate({pattern}, {translate_args})"


def csv_records(dataset: str, as_text: bool = False) -> str:
    """Return a subquery that parses records from a dataset's landed CSV files."""
    columns = CSV_DATASETS[dataset]
    first_header_field = (FLEET_FIELD_NAMES.get(dataset) or list(columns))[0].lower()
    is_data_row = (
        "true"
        if dataset == "route_relations"
        else f"n > 1 AND lower(f[1]) <> '{first_header_field}'"
    )
    select_list = ", ".join(
        f"""{try_cast(f"nullif(f[{n}], '')", "string" if as_text else sql_type)} AS "{name}" """
        for n, (name, sql_type) in enumerate(columns.items(), 1)
    )
    return f"""(
        WITH texts AS (
            SELECT *, regexp_extract_all(ltrim(body, chr(65279)), '(?:"[^"]*"|[^"\\r\\n])+') AS lines
            FROM landed_files WHERE file_format = 'csv' AND dataset = '{dataset}'),
        split AS (
            SELECT feed_id, file_id, snapshot_at, path, n, list_transform(
                regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
            FROM texts, unnest(lines) WITH ORDINALITY AS l(line, n))
        SELECT feed_id, file_id, snapshot_at, path,
            CAST(row_number() OVER (PARTITION BY file_id ORDER BY n) AS INT) AS record_no, {select_list}
        FROM split WHERE {is_data_row})"""


def json_records(dataset: str) -> str:
    """Return a subquery that parses records from a dataset's well-formed JSON files."""
    select_list = ", ".join(
        f"""{try_cast(f"nullif(r ->> '$.\"{field}\"', '')", sql_type)} AS "{name}" """
        for field, (name, sql_type) in zip(
            FLEET_FIELD_NAMES[dataset], FLEET_DATASETS[dataset].items()
        )
    )
    return f"""(
        SELECT feed_id, file_id, snapshot_at, path, CAST(n AS INT) AS record_no, {select_list}
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body -> '$.resources[*]' END AS resources
              FROM landed_files WHERE file_format = 'json' AND dataset = '{dataset}'),
            unnest(resources) WITH ORDINALITY AS l(r, n))"""


LOCATED_STOPS = f"""(
    SELECT *, stop_lat AS lat, stop_lon AS lon FROM {first_row_per_key("stops", "stop_id")}
    WHERE {is_valid_point("stop_lat", "stop_lon")})"""

BOARDING_STOPS = f"(SELECT * FROM {LOCATED_STOPS} WHERE coalesce(location_type, 0) = 0)"

USABLE_POSITIONS = f"""(
    SELECT * FROM positions WHERE vehicle_id IS NOT NULL AND observed_at IS NOT NULL AND {is_valid_point()})"""

DEDUPLICATED_POSITIONS = f"""(
    SELECT * FROM {USABLE_POSITIONS}
    QUALIFY row_number() OVER (PARTITION BY feed_id, vehicle_id, observed_at ORDER BY record_id) = 1)"""

"""DuckDB reference queries for the jobs in :mod:`routeloom.plans.sheets`."""

from routeloom.plans.terms_sql import csv_records, first_row_per_key, try_cast
from routeloom.schemas import STATIC_TABLES

_TRIP_VALUES = [name for name in STATIC_TABLES["trips"] if name != "trip_id"]


def _profile_sheet_sql(sheet: str) -> str:
    def profile_column_sql(name: str, sql_type: str) -> str:
        quoted_col = f'"{name}"'
        value_expr = (
            f"length({quoted_col})"
            if sql_type == "string"
            else try_cast(quoted_col, sql_type)
        )
        return f"""
            SELECT feed_id, '{sheet}' AS dataset, '{name}' AS column_name, count(*) AS record_count,
                count({value_expr}) AS filled_count, count({quoted_col}) - count({value_expr}) AS unreadable_count,
                CAST(coalesce(sum({value_expr}), 0) AS DOUBLE) AS total
            FROM records GROUP BY feed_id"""

    profiles_sql = " UNION ALL ".join(
        profile_column_sql(*field) for field in STATIC_TABLES[sheet].items()
    )
    return f"(WITH records AS MATERIALIZED {csv_records(sheet, as_text=True)} {profiles_sql})"


LOAD_STATIC_SHEETS = " UNION ALL ".join(map(_profile_sheet_sql, STATIC_TABLES))

READ_ROUTE_LISTS = f"""
    SELECT feed_id, file_id, record_no, shape_id, name, relation_id,
        relation_id IS NOT NULL AND row_number() OVER (
            PARTITION BY feed_id, relation_id ORDER BY file_id, record_no) = 1 AS first_use
    FROM {csv_records("route_relations")}"""

UPSERT_TRIP_SHEETS = f"""
    WITH incoming AS (
        SELECT * FROM {csv_records("trips")} WHERE trip_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY feed_id, trip_id ORDER BY snapshot_at DESC, file_id DESC, record_no) = 1)
    SELECT feed_id, trip_id,
        CASE WHEN row_id IS NULL THEN 'inserted' WHEN file_id IS NULL THEN 'kept'
            WHEN {" AND ".join(f"s.{name} IS NOT DISTINCT FROM i.{name}" for name in _TRIP_VALUES)}
            THEN 'unchanged' ELSE 'updated' END AS action,
        {", ".join(f"if(file_id IS NULL, s.{name}, i.{name}) AS {name}" for name in _TRIP_VALUES)}
    FROM {first_row_per_key("trips", "trip_id")} s FULL JOIN incoming i USING (feed_id, trip_id)"""

_STOP_FIELDS = ", ".join(
    f"nullif({name}, '') AS {name}" if sql_type == "string" else name
    for name, sql_type in STATIC_TABLES["stops"].items()
)

PUBLISH_STOPS = f"SELECT feed_id, {_STOP_FIELDS} FROM stops WHERE lower(stop_id) IS DISTINCT FROM 'stop_id'"

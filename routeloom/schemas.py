"""Explicit schemas for every table and file. Schemas are never inferred from data."""

from __future__ import annotations

Columns = dict[str, str]


def _parse_columns(spec: str) -> Columns:
    """Parse whitespace-separated ``name[:type]`` tokens into a name-to-type mapping, defaulting to string."""
    fields = (token.partition(":") for token in spec.split())
    return {name: sql_type or "string" for name, _, sql_type in fields}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


# Static tables maintained by planners, with columns in file order.
STATIC_TABLES = {
    "agency": _parse_columns(
        "agency_id agency_name agency_url agency_timezone agency_phone agency_lang agency_fare_url"
    ),
    "calendar": _parse_columns(
        """service_id monday:int tuesday:int wednesday:int thursday:int friday:int saturday:int
        sunday:int start_date:int end_date:int"""
    ),
    "calendar_dates": _parse_columns("service_id date:int exception_type:int"),
    "fare_attributes": _parse_columns(
        "fare_id price:double currency_type payment_method:int transfers:int transfer_duration:int"
    ),
    "fare_rules": _parse_columns(
        "fare_id route_id origin_id destination_id contains_id"
    ),
    "frequencies": _parse_columns(
        "trip_id start_time end_time headway_secs exact_times:int"
    ),
    "routes": _parse_columns(
        """route_id agency_id route_short_name route_long_name route_desc route_type:int route_url
        route_color route_text_color"""
    ),
    "stops": _parse_columns(
        """stop_id stop_code:bigint stop_name stop_desc stop_lat:double stop_lon:double zone_id
        stop_url location_type:int parent_station wheelchair_boarding:int"""
    ),
    "trips": _parse_columns(
        """route_id service_id trip_id trip_headsign direction_id:int block_id shape_id
        wheelchair_accessible:int timetable"""
    ),
    "trip_heads": _parse_columns(
        """trip_id arrival_time departure_time stop_id stop_sequence:int stop_headsign pickup_type
        drop_off_type shape_dist_traveled template_id"""
    ),
    "templates": _parse_columns(
        """line stop_sequence:int stop_id stop_name offset_time origin destination original_time
        computed_time template_id"""
    ),
}

# Tables copied to the published feed unchanged.
PASS_THROUGH_TABLES = (
    "agency",
    "calendar",
    "calendar_dates",
    "fare_attributes",
    "fare_rules",
    "frequencies",
    "routes",
)

# Lookup table mapping each shape to its OSM relation. Its source files have no header row.
ROUTE_RELATION_COLUMNS = _parse_columns("shape_id name relation_id:bigint")

# Upsert keys: records in a newer version of a table replace existing records that match on these columns.
STATIC_TABLE_KEYS = {
    "agency": ("agency_id",),
    "calendar": ("service_id",),
    "calendar_dates": ("service_id", "date"),
    "fare_attributes": ("fare_id",),
    "fare_rules": tuple(STATIC_TABLES["fare_rules"]),
    "frequencies": ("trip_id", "start_time"),
    "routes": ("route_id",),
    "stops": ("stop_id",),
    "trips": ("trip_id",),
    "trip_heads": ("trip_id",),
    "templates": ("template_id", "stop_sequence"),
    "route_relations": ("shape_id",),
}

# Datasets from the fleet management system, with columns in file order.
FLEET_DATASETS = {
    "positions": _parse_columns(
        """vehicle_id:bigint fix_index:int line:int run:int service x:double y:double lat:double
        lon:double status:int observed_at:timestamp speed_kmh:double modified_at:timestamp uri"""
    ),
    "estimates": _parse_columns(
        """estimate_id:bigint line observed_at:timestamp eta1_sec:int distance1:int stop_id:bigint
        destination1 eta2_sec:int distance2:int destination2 modified_at:timestamp uri"""
    ),
    "duty_schedule": _parse_columns(
        """trip_id modified_at:timestamp day_type line:int service:bigint trip_number:int
        stop_type:int stop_id:bigint stop_name event_code:int event_desc sched_sec:int uri"""
    ),
    "duty_cards": _parse_columns("card_id modified_at card day uri"),
    "work_calendar": _parse_columns("day_id modified_at day description day_type uri"),
}

# Fleet datasets that are polled; each file is one snapshot.
POLLED_DATASETS = ("positions", "estimates")

# Source field names in the fleet management system, in the same order as the FLEET_DATASETS columns.
FLEET_FIELD_NAMES = {
    "positions": """ayto:vehiculo ayto:indice ayto:linea ayto:coche ayto:servicio gn:coordX
        gn:coordY wgs84_pos:lat wgs84_pos:long ayto:estado ayto:instante ayto:velocidad
        dc:modified uri""".split(),
    "estimates": """dc:identifier ayto:etiqLinea ayto:fechActual ayto:tiempo1 ayto:distancia1
        ayto:paradaId ayto:destino1 ayto:tiempo2 ayto:distancia2 ayto:destino2 dc:modified
        uri""".split(),
    "duty_schedule": """dc:identifier dc:modified ayto:tipoDia ayto:linea ayto:servicio
        ayto:numViaje ayto:tipoParada ayto:idParada ayto:nombreParada ayto:idEvento
        ayto:descEvento ayto:hora uri""".split(),
    "duty_cards": "dc:identifier dc:modified ayto:tarjeta ayto:dia uri".split(),
    "work_calendar": "dc:identifier dc:modified ayto:dia dc:description ayto:tipo uri".split(),
}

CSV_DATASETS = {
    **STATIC_TABLES,
    "route_relations": ROUTE_RELATION_COLUMNS,
    **FLEET_DATASETS,
}

# Schemas of the files in a published GTFS feed.
GTFS_FILES = {
    **{name: STATIC_TABLES[name] for name in PASS_THROUGH_TABLES},
    "shapes": _parse_columns(
        """shape_id shape_pt_lat:double shape_pt_lon:double shape_pt_sequence:int
        shape_dist_traveled:bigint"""
    ),
    "stop_times": _parse_columns(
        """trip_id arrival_time departure_time stop_id stop_sequence:int stop_headsign pickup_type
        drop_off_type shape_dist_traveled"""
    ),
    "stops": STATIC_TABLES["stops"],
    "trips": {
        name: sql_type
        for name, sql_type in STATIC_TABLES["trips"].items()
        if name != "timetable"
    },
}

_ROW_METADATA_COLUMNS = _parse_columns("row_id:bigint feed_id")
_ARCHIVE_METADATA_COLUMNS = _parse_columns(
    "record_id:bigint feed_id snapshot_at:timestamp"
)

# Schemas of the Parquet tables in an input directory.
TABLES = {
    "feeds": _parse_columns(
        "feed_id route_prefix time_zone west:double south:double east:double north:double"
    ),
    "map_elements": _parse_columns(
        """element_id:bigint feed_id element_type version:int lat:double lon:double
        node_refs:array<bigint> members:array<struct<type:string,ref:bigint,role:string>>
        tags:array<struct<k:string,v:string>>"""
    ),
    "route_relations": _ROW_METADATA_COLUMNS | ROUTE_RELATION_COLUMNS,
    "stops": _ROW_METADATA_COLUMNS | STATIC_TABLES["stops"],
    "trips": _ROW_METADATA_COLUMNS | STATIC_TABLES["trips"],
    "trip_heads": _ROW_METADATA_COLUMNS | STATIC_TABLES["trip_heads"],
    "templates": _ROW_METADATA_COLUMNS | STATIC_TABLES["templates"],
    "edit_rules": _parse_columns(
        "rule_id:bigint feed_id kind target seq1:int seq2:int phrase hit_suffix miss_suffix"
    ),
    "duty_schedule": _parse_columns("feed_id") | FLEET_DATASETS["duty_schedule"],
    "positions": _ARCHIVE_METADATA_COLUMNS | FLEET_DATASETS["positions"],
    "estimates": _ARCHIVE_METADATA_COLUMNS | FLEET_DATASETS["estimates"],
    "landed_files": _parse_columns(
        "file_id:bigint feed_id dataset file_format snapshot_at:timestamp path body"
    ),
}

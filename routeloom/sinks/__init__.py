"""Writers for Parquet tables, GTFS text files and GTFS archives."""

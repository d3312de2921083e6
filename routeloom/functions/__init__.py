"""Column expressions for text parsing, time handling, geometry and GTFS Realtime serialization."""

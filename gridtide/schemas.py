"""Declared schemas for the input tables and the main output tables of the load jobs.

Each region is one grid with one time series. All timestamps are wall-clock time without a time zone. Power
is in MW, and a positive flow is an import.
"""

INPUT_TABLES = {
    # One row per feed provided by the service.
    "feed_catalog": "feed string, chart_type string, areas string, field_names array<string>",
    # One row per fetch attempt for a feed, region and day.
    "feed_responses": """
        response_id bigint, region string, date date, feed string, status int, body string, error string,
        fetched_at timestamp_ntz""",
    # One row per decoded record. Duplicate deliveries of a record share the same id.
    "feed_readings": """
        reading_id bigint, region string, date date, feed string, time timestamp_ntz, field string,
        value double, fetched_at timestamp_ntz""",
    # The feeds in wide format, one row per region and time.
    "grid_series": """
        region string, time timestamp_ntz, wind double, solar double, actual_demand double,
        inter_ewic double, inter_grnlk double, interconnection double, co2emission double""",
    # Append-only emissions table with numbers stored as strings. Reloaded days produce duplicates.
    "emissions_history": """
        row_id bigint, region string, time timestamp_ntz, actual_demand string, interconnection string,
        solar string, wind string, co2emission string, renewable_percentage double,
        loaded_at timestamp_ntz""",
    # Hourly table with day labels formatted like 09-Apr-2025.
    "hourly_history": """
        region string, day_label string, time timestamp_ntz, wind double, solar double,
        actual_demand double, interconnection double, renewable_ratio double""",
    # Archive of daily CSV files, one row per file.
    "daily_exports": """
        export_id bigint, region string, file_name string, content string, written_at timestamp_ntz""",
}

EMISSIONS_SCHEMA = """
    region string, date date, time timestamp_ntz, actual_demand double, interconnection double,
    solar double, wind double, co2emission double, renewable_contribution double,
    renewable_percentage double, interconnection_status string"""

# Shared by the quarter-hour ratio table and the hourly table.
RATIOS_SCHEMA = """
    region string, date date, time timestamp_ntz, solar double, wind double, actual_demand double,
    inter_ewic double, inter_grnlk double, interconnection double, hour int, renewable_ratio double,
    energy_status string, interconnection_status string, import_dependency double,
    sustainability_status string"""

REJECTED_RESPONSES_SCHEMA = """
    response_id bigint, region string, date date, feed string, fetched_at timestamp_ntz, status int,
    outcome string, error string, body string"""

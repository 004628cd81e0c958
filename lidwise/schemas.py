"""Column names and types of the input tables."""

GASES = ["ch4", "co2", "n2o"]

# Key columns for a reading and for a closure of a chamber's lid.
READING_KEY = ["chamber_id", "reading_time"]
CLOSURE_KEY = ["chamber_id", "active_start"]

PERIOD_TYPES = {
    "chamber_id": "bigint",
    "active_start": "timestamp_ntz",
    "active_end": "timestamp_ntz",
}
PERIOD_COLUMNS = list(PERIOD_TYPES)

# Maps each measurement column to its header in logger files, in logger column order.
LOGGER_HEADERS = {
    "reading_time": "TIMESTAMP",
    "chamber_id": "ChamberID",
    "chamber_status": "ChamberStatus",
    "chamber_tc": "ChamberTC",
    "ch4": "CH4",
    "co2": "CO2",
    "n2o": "N2O",
    "h2o_li7810": "H2O_LI7810",
    "h2o_li7820": "H2O_LI7820",
    "ppfd": "PPFD",
    "ps01": "PS01",
}
MEASUREMENT_COLUMNS = list(LOGGER_HEADERS)
VALUE_COLUMNS = MEASUREMENT_COLUMNS[2:]
MEASUREMENT_TYPES = {
    "reading_time": "timestamp_ntz",
    "chamber_id": "bigint",
    **dict.fromkeys(VALUE_COLUMNS, "double"),
}

TABLE_TYPES = {
    "readings": {**MEASUREMENT_TYPES, "loaded_at": "timestamp_ntz"},
    "logger_lines": {"file_id": "bigint", "line_no": "bigint", "line_text": "string"},
    "reading_fixes": {
        "fix_id": "bigint",
        "issued_at": "timestamp_ntz",
        "is_delete": "boolean",
        **MEASUREMENT_TYPES,
    },
    "slice_requests": {
        "request_id": "bigint",
        "chamber_id": "bigint",
        "from_time": "timestamp_ntz",
        "to_time": "timestamp_ntz",
    },
    "chambers": {
        "chamber_id": "bigint",
        "plot_id": "bigint",
        "analyser_id": "bigint",
        "volume_m3": "double",
        "area_m2": "double",
    },
    "plots": {
        "plot_id": "bigint",
        "site_id": "bigint",
        "treatment": "string",
        "planted_on": "date",
        "harvested_on": "date",
        "yield_t_ha": "double",
    },
    "soil_probes": {
        "plot_id": "bigint",
        "measured_at": "timestamp_ntz",
        "water_cm": "double",
        "soil_tc": "double",
    },
    "weather": {
        "site_id": "bigint",
        "observed_at": "timestamp_ntz",
        "air_tc": "double",
        "pressure_hpa": "double",
        "ppfd": "double",
        "rain_mm": "double",
    },
    "field_log": {
        "entry_id": "bigint",
        "plot_id": "bigint",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "activity": "string",
        "remark": "string",
    },
    "span_checks": {
        "check_id": "bigint",
        "analyser_id": "bigint",
        "checked_at": "timestamp_ntz",
        "gas": "string",
        "certified": "double",
        "measured": "double",
    },
    "closure_reviews": {
        "review_id": "bigint",
        "chamber_id": "bigint",
        "marked_time": "timestamp_ntz",
        "verdict": "string",
    },
}


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert a mapping from column name to data type into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())

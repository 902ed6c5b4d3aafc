"""Input schemas and column lists shared across jobs."""

# Position report fields, named and ordered as in the CSV header.
REPORT_FIELDS = {
    "MMSI": "bigint",
    "BaseDateTime": "string",
    "LAT": "double",
    "LON": "double",
    "SOG": "double",
    "COG": "double",
    "Heading": "double",
    "VesselName": "string",
    "IMO": "string",
    "CallSign": "string",
    "VesselType": "double",
    "Status": "double",
    "Length": "double",
    "Width": "double",
    "Draft": "double",
    "Cargo": "double",
    "TransceiverClass": "string",
}
RAW_TYPES = {name.lower(): data_type for name, data_type in REPORT_FIELDS.items()}
RAW_COLUMNS = tuple(RAW_TYPES)

RAW_REPORTS_SCHEMA = (
    ", ".join(f"{name} {data_type}" for name, data_type in RAW_TYPES.items())
    + ", ingested_at timestamp_ntz"
)
CSV_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
REQUESTS_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, endpoint string, mmsi bigint, start_text string, "
    "end_text string, since_text string, max_points int, page_limit int, page_no int"
)
HARBOURS_SCHEMA = "harbour_id bigint, harbour_name string, lat double, lon double"
SEA_AREAS_SCHEMA = "area_id bigint, area_name string, area_kind string, ring array<struct<lon: double, lat: double>>"

# Cleaned report columns, split into motion data and descriptive vessel attributes.
MOTION_COLUMNS = ("lat", "lon", "sog", "cog", "heading")
DESCRIPTIVE_COLUMNS = (
    "vessel_name",
    "call_sign",
    "imo",
    "vessel_type",
    "status",
    "length",
    "width",
    "draft",
    "cargo",
    "transceiver_class",
)
REPORT_COLUMNS = ("mmsi", "base_datetime", *MOTION_COLUMNS, *DESCRIPTIVE_COLUMNS)
POSITION_COLUMNS = ("position_timestamp", *MOTION_COLUMNS)

# A vessel's MMSI (Maritime Mobile Service Identity) has nine digits.
MIN_MMSI = 100_000_000
MAX_MMSI = 999_999_999

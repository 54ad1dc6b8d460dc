"""Schema definitions and column roles for the lead data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The 37 fields of a lead export, in file column order.
FIELD_TYPES = {
    "prospect_id": TEXT,
    "lead_number": BIGINT,
    "capture_channel": TEXT,
    "referral_source": TEXT,
    "opt_out_email": TEXT,
    "opt_out_call": TEXT,
    "contacted": BIGINT,
    "total_visits": BIGINT,
    "browse_time": BIGINT,
    "listings_per_session": DOUBLE,
    "last_action": TEXT,
    "country": TEXT,
    "specialization": TEXT,
    "heard_from": TEXT,
    "occupation": TEXT,
    "main_motive": TEXT,
    "seen_search": TEXT,
    "seen_magazine": TEXT,
    "seen_article": TEXT,
    "seen_forum": TEXT,
    "seen_newspaper": TEXT,
    "seen_digital_ad": TEXT,
    "recommended": TEXT,
    "wants_house_updates": TEXT,
    "status_tag": TEXT,
    "lead_quality": TEXT,
    "wants_site_content": TEXT,
    "wants_dm_content": TEXT,
    "lead_profile": TEXT,
    "city": TEXT,
    "activity_index": TEXT,
    "profile_index": TEXT,
    "activity_score": BIGINT,
    "profile_score": BIGINT,
    "pays_by_cheque": TEXT,
    "wants_free_guide": TEXT,
    "final_action": TEXT,
}
NUMERIC_FIELDS = tuple(
    name for name, data_type in FIELD_TYPES.items() if data_type != TEXT
)

# The 13 working columns: the label, ten features and two keys.
LABEL = "contacted"
NUMERIC_FEATURES = ("total_visits", "browse_time", "listings_per_session")
CATEGORICAL_FEATURES = (
    "capture_channel",
    "referral_source",
    "last_action",
    "final_action",
    "city",
    "country",
    "status_tag",
)
FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
WORKING_COLUMNS = (LABEL, *FEATURES, "prospect_id", "lead_number")
WORKING_TYPES = {name: FIELD_TYPES[name] for name in WORKING_COLUMNS}

EXPORT_SCHEMA = _build_schema(**FIELD_TYPES)
WORKING_SCHEMA = _build_schema(**WORKING_TYPES)

# Warehouse table schemas. All timestamps are in UTC.
TABLE_SCHEMAS = {
    "leads": _build_schema(record_id=BIGINT, **FIELD_TYPES, created_at=TIME),
    "lead_csv_lines": _build_schema(
        line_id=BIGINT, file_name=TEXT, line_no=BIGINT, line=TEXT
    ),
    "lead_feed": _build_schema(
        message_id=BIGINT, **WORKING_TYPES, event_time=TIME, arrived_at=TIME
    ),
    "topic_messages": _build_schema(topic_offset=BIGINT, payload=TEXT, arrived_at=TIME),
    "site_activity": _build_schema(
        event_id=BIGINT,
        prospect_id=TEXT,
        platform=TEXT,
        activity=TEXT,
        listing_id=BIGINT,
        dwell_seconds=BIGINT,
        event_time=TIME,
        arrived_at=TIME,
    ),
    "score_log": _build_schema(
        score_id=BIGINT,
        request_id=BIGINT,
        prospect_id=TEXT,
        contacted=BIGINT,
        model_version=TEXT,
        serving=TEXT,
        score=DOUBLE,
        error_code=TEXT,
        event_time=TIME,
        received_at=TIME,
        scored_at=TIME,
    ),
    "agent_contacts": _build_schema(
        contact_id=BIGINT,
        prospect_id=TEXT,
        agent_id=BIGINT,
        contacted_at=TIME,
        recorded_at=TIME,
    ),
    "agents": _build_schema(
        agent_id=BIGINT, city=TEXT, available=BooleanType(), open_slots=BIGINT
    ),
    "cities": _build_schema(city=TEXT, country=TEXT, sales_region=TEXT),
    "model_releases": _build_schema(
        release_id=BIGINT,
        model_version=TEXT,
        stage=TEXT,
        traffic_pct=BIGINT,
        started_at=TIME,
    ),
}


def to_ddl(schema: StructType) -> str:
    """Format a flat schema as DDL, e.g. 'city string, contacted bigint', without a SparkSession."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )

"""Explicit schemas for the stored tables. Schemas are never inferred from files."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()
FLAG = BooleanType()
BYTES = BinaryType()

# Expected score range. A score of FAVOURABLE_POINTS or higher counts as a recommendation.
LOWEST_POINTS = 80
FAVOURABLE_POINTS = 90
HIGHEST_POINTS = 100
POINTS_IN_RANGE = f"points BETWEEN {LOWEST_POINTS} AND {HIGHEST_POINTS}"


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts`` followed by nullable ``columns``."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


REVIEW_SCHEMA = build_schema(
    id=LONG,
    country=TEXT,
    description=TEXT,
    designation=TEXT,
    points=LONG,
    price=LONG,
    province=TEXT,
    region_1=TEXT,
    region_2=TEXT,
    taster_name=TEXT,
    taster_twitter_handle=TEXT,
    title=TEXT,
    variety=TEXT,
    winery=TEXT,
)
REVIEW_COLUMNS = tuple(REVIEW_SCHEMA.names)

BRONZE_REVIEW_SCHEMA = build_schema(REVIEW_SCHEMA, load_id=LONG, loaded_at=TIME)
BRONZE = build_schema(build_schema(file_name=TEXT), BRONZE_REVIEW_SCHEMA)
ENRICHMENT_SCHEMA = build_schema(description_summary=TEXT, description_sentiment=DOUBLE)
REJECT_SCHEMA = build_schema(file_name=TEXT, id_text=TEXT, reason=TEXT, raw_record=TEXT)
LOADED_FILE_SCHEMA = build_schema(file_name=TEXT, good_records=LONG, bad_records=LONG)
CHANGE_SCHEMA = build_schema(
    build_schema(change_id=LONG, changed_at=TIME, change_action=TEXT, is_update=FLAG),
    REVIEW_SCHEMA,
)

FACT_TABLE = "fact_wine_review"
STAR_SCHEMAS = {
    "dim_country": build_schema(country_key=LONG, country_name=TEXT),
    "dim_region": build_schema(
        region_key=LONG, country_key=LONG, province=TEXT, region_1=TEXT, region_2=TEXT
    ),
    "dim_taster": build_schema(taster_key=LONG, taster_name=TEXT, taster_twitter=TEXT),
    "dim_wine": build_schema(
        wine_key=LONG, variety=TEXT, winery=TEXT, designation=TEXT
    ),
    FACT_TABLE: build_schema(
        review_key=LONG,
        wine_key=LONG,
        taster_key=LONG,
        region_key=LONG,
        price=DOUBLE,
        points=LONG,
        description=TEXT,
        review_title=TEXT,
    ),
}

CHECK_RESULT_SCHEMA = build_schema(
    run_ts=TIME,
    check_name=TEXT,
    layer=TEXT,
    metric_value=DOUBLE,
    threshold=DOUBLE,
    status=TEXT,
)

# Schemas of the input tables that a data directory may contain.
INPUT_SCHEMAS = {
    **STAR_SCHEMAS,
    "bronze_reviews": BRONZE_REVIEW_SCHEMA,
    "bronze_changes": CHANGE_SCHEMA,
    "landing_files": build_schema(file_name=TEXT, landed_at=TIME, file_bytes=BYTES),
    "dq_log": CHECK_RESULT_SCHEMA,
    "lexicon": build_schema(
        term=TEXT,
        polarity=IntegerType(),
        is_negator=FLAG,
        embedding=ArrayType(FloatType()),
    ),
    "search_requests": build_schema(request_id=LONG, request_json=TEXT),
    "analyst_requests": build_schema(
        request_id=LONG,
        question=TEXT,
        dimensions=ArrayType(TEXT),
        filters=ArrayType(build_schema(dimension=TEXT, equal_to=TEXT)),
        min_reviews=LONG,
        order_metric=TEXT,
        row_limit=LONG,
    ),
}

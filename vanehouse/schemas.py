"""Table schemas and data model constants.

Forecasts are bitemporal: ``observation_time`` is the hour being forecast and ``ingestion_time`` is
when the forecast was fetched. Each fetch creates a *version* for its city and hour, and the
warehouse keeps all versions. Timestamps have no time zone: forecast hours are in local wall-clock
time, and all other timestamps are in UTC.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()
COORDINATE = DecimalType(8, 5)
MEASURE_SUM = DecimalType(20, 2)

# Hourly variables requested from the forecast service, in request order.
REQUESTED_VARIABLES = (
    "temperature_2m",
    "precipitation",
    "wind_speed_10m",
    "wind_direction_10m",
    "relative_humidity_2m",
    "pressure_msl",
    "soil_temperature_0_to_7cm",
    "soil_moisture_0_to_7cm",
    "cloud_cover",
)

# Variables loaded into the warehouse, with their column types.
MEASURE_TYPES: dict[str, DataType] = {
    "temperature_2m": DecimalType(5, 2),
    "precipitation": DecimalType(6, 2),
    "wind_speed_10m": DecimalType(5, 2),
    "wind_direction_10m": INT,
    "relative_humidity_2m": INT,
    "pressure_msl": DecimalType(7, 2),
    "cloud_cover": INT,
}
MEASURES = tuple(MEASURE_TYPES)
SOIL_VARIABLES = tuple(name for name in REQUESTED_VARIABLES if name not in MEASURES)

# Analyst-facing aliases for four of the variables.
ANALYSIS_METRICS = {
    "temperature": "temperature_2m",
    "precipitation": "precipitation",
    "humidity": "relative_humidity_2m",
    "wind_speed": "wind_speed_10m",
}

# Maximum string lengths in the warehouse, in code points.
MAX_NAME_LENGTH = 100
MAX_DOC_ID_LENGTH = 50

# A complete forecast covers seven days.
HOURS_PER_DOCUMENT = 168

CITY_HOUR_KEY = ("city_id", "observation_time")
FACT_KEY = ("city_id", "observation_time", "ingestion_time")
STAGING_KEY = ("city_name", "observation_time", "ingestion_time")
RECORD_VALUE_COLUMNS = (*MEASURES, "source_doc_id")


def struct_of(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def payload_schema(variables: tuple[str, ...] = REQUESTED_VARIABLES) -> StructType:
    """Build the API response schema. Index i of every ``hourly`` array refers to the same hour."""
    array_fields = {name: ArrayType(DOUBLE) for name in variables}
    return struct_of(
        latitude=DOUBLE,
        longitude=DOUBLE,
        timezone=STRING,
        elevation=DOUBLE,
        hourly=struct_of(time=ArrayType(STRING), **array_fields),
    )


LOCATIONS = struct_of(city=STRING, latitude=DOUBLE, longitude=DOUBLE)

CITY_CANDIDATES = struct_of(
    entry_id=LONG, city_name=STRING, latitude=DOUBLE, longitude=DOUBLE, region=STRING
)

CITIES = struct_of(
    city_id=LONG,
    city_name=STRING,
    latitude=COORDINATE,
    longitude=COORDINATE,
    region=STRING,
)

RESPONSES = struct_of(
    response_id=LONG,
    dag_run_id=STRING,
    execution_date=STRING,
    try_number=INT,
    city=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    fetched_at=TIMESTAMP_NTZ,
    elapsed_ms=INT,
    status_code=INT,
    body=STRING,
)

DOCUMENTS = struct_of(
    doc_id=STRING,
    city=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    doc_timestamp=TIMESTAMP_NTZ,
    ingestion_timestamp=TIMESTAMP_NTZ,
    execution_date=STRING,
    dag_run_id=STRING,
    payload=payload_schema(),
)

# Ingested documents also store the raw response body, to preserve keys missing from the schema.
INGESTED_DOCUMENTS = StructType([*DOCUMENTS, *struct_of(response_id=LONG, body=STRING)])

STAGING = struct_of(
    id=LONG,
    city_name=STRING,
    observation_time=TIMESTAMP_NTZ,
    ingestion_time=TIMESTAMP_NTZ,
    **MEASURE_TYPES,
    source_doc_id=STRING,
    created_at=TIMESTAMP_NTZ,
    processed=BOOLEAN,
)

# Rows staged from documents also have their batch's first id; see ``operators.staging``.
BATCHED_STAGING = StructType([*STAGING, StructField("batch_start", LONG)])

FACTS = struct_of(
    id=LONG,
    city_id=LONG,
    observation_time=TIMESTAMP_NTZ,
    ingestion_time=TIMESTAMP_NTZ,
    **MEASURE_TYPES,
    source_doc_id=STRING,
    created_at=TIMESTAMP_NTZ,
)

WATERMARKS = struct_of(
    id=LONG,
    job_name=STRING,
    last_processed_timestamp=TIMESTAMP_NTZ,
    updated_at=TIMESTAMP_NTZ,
)

VIOLATIONS = ArrayType(struct_of(column_name=STRING, rule_name=STRING))

QUARANTINE = struct_of(
    source_doc_id=STRING,
    hour_index=INT,
    city_name=STRING,
    observation_time=TIMESTAMP_NTZ,
    ingestion_time=TIMESTAMP_NTZ,
    **dict.fromkeys(MEASURES, DOUBLE),
    violations=VIOLATIONS,
    created_at=TIMESTAMP_NTZ,
)

REJECTED_CITIES = StructType([*CITY_CANDIDATES, StructField("violations", VIOLATIONS)])

UNKNOWN_CITIES = struct_of(city_name=STRING, n_rows=LONG, created_at=TIMESTAMP_NTZ)

CURRENT_FORECAST = struct_of(
    city_id=LONG,
    observation_time=TIMESTAMP_NTZ,
    ingestion_time=TIMESTAMP_NTZ,
    **MEASURE_TYPES,
    source_doc_id=STRING,
    change_kind=STRING,
)

LAKE_SUMMARY = struct_of(
    run_date=DateType(), city=STRING, n_documents=LONG, newest=TIMESTAMP_NTZ
)

LOADED_DOCUMENTS = struct_of(doc_id=STRING, ingestion_timestamp=TIMESTAMP_NTZ)

LOAD_RUNS = struct_of(
    run_time=TIMESTAMP_NTZ, ok=BOOLEAN, error_kind=STRING, facts_inserted=LONG
)

# One row per city with facts, plus one row with the staging row counts.
WAREHOUSE_LEVELS = struct_of(
    city_id=LONG,
    city_name=STRING,
    fact_rows=LONG,
    total_rows=LONG,
    unprocessed_rows=LONG,
)

GAUGES = struct_of(metric=STRING, city=STRING, sample_value=DOUBLE)

METRIC_SAMPLES = struct_of(
    sample_time=TIMESTAMP_NTZ,
    exporter=STRING,
    metric=STRING,
    city=STRING,
    source_name=STRING,
    sample_value=DOUBLE,
)

POLLS = struct_of(
    poll_time=TIMESTAMP_NTZ, exporter=STRING, source_name=STRING, ok=BOOLEAN
)

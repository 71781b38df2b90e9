"""Table schemas and the column lists shared by the jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def types_of(schema: StructType, *cols: str) -> dict[str, DataType]:
    """Return the data types of the given columns by name, defaulting to all columns in the schema."""
    return {name: schema[name].dataType for name in cols or schema.names}


SPLITS = ("train", "test")
NORMAL, ATTACK = LABELS = (0, 1)

# The attack categories of labelled flows, trimmed and lower-cased.
ATTACK_CATEGORIES = (
    "generic",
    "exploits",
    "fuzzers",
    "dos",
    "reconnaissance",
    "analysis",
    "backdoor",
    "shellcode",
    "worms",
)

# Feature columns for the intrusion classifier, the baseline model and the feature table, respectively.
MODEL_FEATURES = (
    "dur",
    "sbytes",
    "dbytes",
    "sttl",
    "dttl",
    "sloss",
    "dloss",
    "sload",
    "dload",
    "spkts",
    "dpkts",
)
BASELINE_FEATURES = ("dur", "spkts", "dpkts", "sbytes", "dbytes")
TABLE_FEATURES = (
    "dur",
    "spkts",
    "dpkts",
    "sbytes",
    "dbytes",
    "rate",
    "sload",
    "dload",
    "sttl",
    "dttl",
)

# Sensor-reported flow fields, shared by collector records and CSV files.
FLOW_FIELDS = {
    "srcip": STRING,
    "sport": INT,
    "dstip": STRING,
    "dsport": INT,
    "proto": STRING,
    "state": STRING,
    "service": STRING,
    "dur": DOUBLE,
    "sbytes": BIGINT,
    "dbytes": BIGINT,
    "spkts": INT,
    "dpkts": INT,
    "sttl": INT,
    "dttl": INT,
    "sloss": INT,
    "dloss": INT,
    "sload": DOUBLE,
    "dload": DOUBLE,
    "rate": DOUBLE,
    "attack_cat": STRING,
    "label": INT,
}
NUMERIC_FIELDS = tuple(
    name for name, data_type in FLOW_FIELDS.items() if data_type != STRING
)

FLOW_RECORDS = columns(
    flow_id=BIGINT,
    dataset_split=STRING,
    started_at=TIMESTAMP,
    received_at=TIMESTAMP,
    **FLOW_FIELDS,
)
CSV_FILES = columns(
    file_id=BIGINT, file_name=STRING, dataset_split=STRING, header_line=STRING
)
CSV_LINES = columns(line_id=BIGINT, file_id=BIGINT, line_text=STRING)
DETECTOR_SCORES = columns(
    score_id=BIGINT, flow_id=BIGINT, detector=STRING, scored_at=TIMESTAMP, score=DOUBLE
)
LABEL_REVIEWS = columns(
    review_id=BIGINT,
    flow_id=BIGINT,
    reviewed_at=TIMESTAMP,
    withdrawn=BOOLEAN,
    label=INT,
    attack_cat=STRING,
    remark=STRING,
)
TRAINING_RUNS = columns(
    run_id=BIGINT,
    experiment=STRING,
    run_name=STRING,
    run_status=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
)
RUN_ENTRIES = columns(
    entry_id=BIGINT,
    run_id=BIGINT,
    entry_kind=STRING,
    entry_name=STRING,
    text_value=STRING,
    number_value=DOUBLE,
    logged_at=TIMESTAMP,
)
SAVED_MODELS = columns(
    model_id=BIGINT, model_name=STRING, saved_at=TIMESTAMP, intercept=DOUBLE
)
MODEL_TERMS = columns(
    term_id=BIGINT,
    model_id=BIGINT,
    feature=STRING,
    center=DOUBLE,
    spread=DOUBLE,
    weight=DOUBLE,
)

# Flow fields stored in the lake and the warehouse, in addition to category and label.
STORED_FIELDS = (
    "srcip",
    "sport",
    "dstip",
    "dsport",
    "proto",
    "state",
    "dur",
    "sbytes",
    "dbytes",
    "sttl",
    "dttl",
    "sloss",
    "dloss",
    "service",
    "sload",
    "dload",
    "spkts",
    "dpkts",
)

LAKE_PARTITIONS = ("dataset_split", "traffic_volume")
CURATED_LAKE = columns(
    dataset_split=STRING,
    load_timestamp=TIMESTAMP,
    **types_of(FLOW_RECORDS, *STORED_FIELDS),
    duration_category=STRING,
    total_bytes=BIGINT,
    byte_ratio=DOUBLE,
    log_sbytes=DOUBLE,
    log_dbytes=DOUBLE,
    log_dur=DOUBLE,
    is_tcp=INT,
    is_udp=INT,
    is_established=INT,
    traffic_volume=STRING,
    label=INT,
    attack_cat=STRING,
    attack_type=STRING,
    is_attack=INT,
)

# flow_id is assigned by the collector. It is null for flows ingested from CSV files.
WAREHOUSE_FLOWS = columns(
    id=BIGINT,
    flow_id=BIGINT,
    dataset_split=STRING,
    traffic_volume=STRING,
    **types_of(FLOW_RECORDS, *STORED_FIELDS, "attack_cat", "label"),
    loaded_at=TIMESTAMP,
)

SUMMARY_KEY = ("dataset_split", "attack_cat", "label")
SUMMARY_COLUMNS = (*SUMMARY_KEY, "flow_count", "avg_duration", "total_bytes")
WAREHOUSE_SUMMARY = columns(
    id=BIGINT,
    **types_of(FLOW_RECORDS, *SUMMARY_KEY),
    flow_count=BIGINT,
    avg_duration=DOUBLE,
    total_bytes=BIGINT,
    updated_at=TIMESTAMP,
)

# VARCHAR lengths, in characters, of the text columns in a relational warehouse.
TEXT_LIMITS = {
    "dataset_split": 20,
    "traffic_volume": 20,
    "srcip": 45,
    "dstip": 45,
    "proto": 20,
    "state": 50,
    "service": 50,
    "attack_cat": 100,
}

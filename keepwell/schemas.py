"""Schemas for the input and feature tables, and shared column name constants."""

from pyspark.sql.types import (
    ArrayType,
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

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
STRING_ARRAY = ArrayType(STRING)

KEY = "msno"
LABEL = "is_churn"
PROBABILITY = "churn_probability"
PREDICTION = "churn_prediction"

# Play counts bucketed by track completion (up to 25, 50, 75, 98.5 and 100%), plus the distinct track count.
PLAY_COUNTS = ("num_25", "num_50", "num_75", "num_985", "num_100", "num_unq")

UNKNOWN = "unknown"
AGE_GROUP = "age_group"
# Each level's index is its category code.
AGE_LEVELS = ("0-18", "19-35", "36-50", "51+", UNKNOWN)


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``.

    A duplicate column name keeps its first position and takes the last type specified.
    """
    column_types = {
        field.name: field.dataType
        for base_schema in base_schemas
        for field in base_schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


LABELS = schema(msno=STRING, is_churn=INT)
MEMBERS = schema(
    msno=STRING,
    city=INT,
    bd=INT,
    gender=STRING,
    registered_via=INT,
    registration_init_time=INT,
)
PAYMENTS = schema(
    src_seq=LONG,
    msno=STRING,
    payment_plan_days=INT,
    plan_list_price=INT,
    actual_amount_paid=INT,
    is_auto_renew=INT,
    transaction_date=INT,
    membership_expire_date=INT,
    is_cancel=INT,
)
USER_LOGS = schema(
    msno=STRING, log_date=INT, **dict.fromkeys(PLAY_COUNTS, INT), total_secs=DOUBLE
)
RAW_FILES = schema(file_id=LONG, dataset=STRING, arrived_at=TIMESTAMP, content=STRING)
API_REQUESTS = schema(
    request_id=LONG, received_at=TIMESTAMP, endpoint=STRING, body=STRING
)
PREDICTION_LOG = schema(
    log_id=LONG,
    logged_at=TIMESTAMP,
    msno=STRING,
    features=STRING,
    probability=DOUBLE,
    prediction=INT,
)
MODEL_META = schema(
    model_id=LONG,
    model_name=STRING,
    model_version=STRING,
    trained_at=TIMESTAMP,
    val_logloss=DOUBLE,
    val_auc=DOUBLE,
    num_features=INT,
    num_trees=INT,
    run_id=STRING,
    feature_names=STRING_ARRAY,
)
TREE_NODES = schema(
    tree_no=INT,
    node_no=INT,
    feature=STRING,
    threshold=DOUBLE,
    left_levels=STRING_ARRAY,
    left_no=INT,
    right_no=INT,
    leaf_value=DOUBLE,
    cover=LONG,
)
MODEL_NODES = schema(schema(model_id=LONG), TREE_NODES)
RUN_METRICS = schema(
    run_id=STRING,
    run_name=STRING,
    metric=STRING,
    step=INT,
    metric_value=DOUBLE,
    logged_at=TIMESTAMP,
)
RUN_PARAMS = schema(run_id=STRING, param=STRING, param_value=STRING)

TABLE_SCHEMAS = {
    "train_labels": LABELS,
    "sample_submission": LABELS,
    "members": MEMBERS,
    "payments": PAYMENTS,
    "user_logs": USER_LOGS,
    "raw_files": RAW_FILES,
    "api_requests": API_REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "model_meta": MODEL_META,
    "model_nodes": MODEL_NODES,
    "run_metrics": RUN_METRICS,
    "run_params": RUN_PARAMS,
}

# Source tables for feature engineering. Delivered files are loaded into these tables.
FEATURE_SOURCES = ("train_labels", "members", "payments", "user_logs")
EXPORT_TABLES = (*FEATURE_SOURCES, "sample_submission")
DATE_COLUMNS = (
    "registration_init_time",
    "transaction_date",
    "membership_expire_date",
    "log_date",
)

LEDGER = schema(
    PAYMENTS,
    transaction_date=DATE,
    membership_expire_date=DATE,
    discount_amount=LONG,
    has_discount=INT,
)
MEMBER_FEATURES = schema(
    MEMBERS, registration_init_time=DATE, tenure_days=INT, age_group=STRING
)
PAYMENT_FEATURES = schema(
    msno=STRING,
    last_is_auto_renew=INT,
    last_is_cancel=INT,
    last_payment_plan_days=INT,
    last_actual_amount_paid=INT,
    last_has_discount=INT,
    cancel_count=LONG,
    avg_auto_renew_rate=DOUBLE,
    avg_paid=DOUBLE,
    total_paid=LONG,
    trans_count=LONG,
    trans_tenure_days=INT,
)
USAGE_FEATURES = schema(
    msno=STRING,
    **{f"{name}_sum": LONG for name in PLAY_COUNTS},
    total_secs_sum=DOUBLE,
    recent_total_secs=DOUBLE,
    recent_secs_ratio=DOUBLE,
)
FEATURES = schema(LABELS, MEMBER_FEATURES, PAYMENT_FEATURES, USAGE_FEATURES)
SCORES = schema(msno=STRING, churn_probability=DOUBLE, churn_prediction=INT)
STORED_SCORES = schema(SCORES, model_id=LONG)


def file_schema(table_name: str) -> StructType:
    """Return the CSV schema for ``table_name``, omitting ``src_seq`` because it is implied by line order."""
    return StructType(
        [field for field in TABLE_SCHEMAS[table_name] if field.name != "src_seq"]
    )

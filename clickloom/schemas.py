"""Input table schemas and schema validation."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()

VISITOR = "user_pseudo_id"
TIMESTAMP = "event_timestamp"
SHARD = "shard_day"
FACT_DAY = "event_date_parsed"
PAGE = "page_url_clean"
COMPANY = "user_company"

GEO_FIELDS = ("continent", "sub_continent", "country", "region", "city", "metro")
DEVICE_FIELDS = (
    "category",
    "operating_system",
    "operating_system_version",
    "web_info_browser",
    "browser",
    "browser_version",
    "language",
    "mobile_brand_name",
    "mobile_model_name",
)
GEO_COLUMNS = tuple(f"geo_{field}" for field in GEO_FIELDS)
DEVICE_COLUMNS = tuple(f"device_{field}" for field in DEVICE_FIELDS)


class SchemaError(ValueError):
    """Raised when a required column is missing or a column's type differs from the declared schema."""


def _struct(required: Sequence[str] = (), /, **field_types: DataType) -> StructType:
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in field_types.items()
        ]
    )


def _string_fields(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, STRING)


SCALAR_COLUMNS = {
    "shard_day": STRING,
    "event_date": STRING,
    "event_timestamp": LONG,
    "event_name": STRING,
    "event_previous_timestamp": LONG,
    "event_value_in_usd": DOUBLE,
    "event_bundle_sequence_id": LONG,
    "event_server_timestamp_offset": LONG,
    "user_id": STRING,
    "user_pseudo_id": STRING,
    "user_first_touch_timestamp": LONG,
    "stream_id": STRING,
    "platform": STRING,
    "is_active_user": BooleanType(),
    "batch_event_index": LONG,
    "batch_page_id": LONG,
    "batch_ordering_id": LONG,
}
STRUCT_COLUMNS = {
    "privacy_info": _struct(
        **_string_fields("analytics_storage", "ads_storage", "uses_transient_token")
    ),
    "user_ltv": _struct(revenue=DOUBLE, currency=STRING),
    "device": _struct(**_string_fields(*DEVICE_FIELDS)),
    "geo": _struct(**_string_fields(*GEO_FIELDS)),
}
PARAM_VALUE = _struct(string_value=STRING, int_value=LONG, double_value=DOUBLE)
_REQUIRED_EVENT_COLUMNS = ("shard_day", "event_date", "event_timestamp")

RAW_EVENTS = _struct(
    _REQUIRED_EVENT_COLUMNS,
    **SCALAR_COLUMNS,
    **STRUCT_COLUMNS,
    event_params=ArrayType(_struct(key=STRING, value=PARAM_VALUE)),
)

FLAT_EVENTS = _struct(
    _REQUIRED_EVENT_COLUMNS,
    **SCALAR_COLUMNS,
    **{
        f"{name}_{field.name}": field.dataType
        for name, struct in STRUCT_COLUMNS.items()
        for field in struct
    },
    event_params_key=STRING,
    **{f"event_params_value_{field.name}": field.dataType for field in PARAM_VALUE},
)

_FACT_KEYS = ("traffic_sk", "sk_geo", "device_sk", "event_sk", "page_sk")
EVENT_FACTS = _struct(
    (*_FACT_KEYS, "date_sk", "event_date_parsed", "event_timestamp", "event_ts_utc"),
    **dict.fromkeys(("fact_id", *_FACT_KEYS), LONG),
    **_string_fields(
        "date_sk", "user_id", "user_company", "user_plan", "is_pro_user_flag"
    ),
    event_date_parsed=DateType(),
    event_timestamp=LONG,
    event_ts_utc=TIME,
    **_string_fields("user_pseudo_id", "platform", "stream_id", "event_name"),
    event_value_in_usd=DOUBLE,
    **_string_fields(
        "traffic_source_source", "traffic_source_medium", "traffic_source_name"
    ),
    **_string_fields(*GEO_COLUMNS, "page_url_clean", "hostname"),
)

COMPANY_SHEET = _struct(
    ("sheet_row",),
    sheet_row=LONG,
    **_string_fields("company", "account_tier", "market_segment", "account_manager"),
    edited_at=TIME,
)

RUN_REQUESTS = _struct(
    ("run_id", "started_at"), run_id=LONG, started_at=TIME, run_date=STRING
)

ERASURE_REQUESTS = _struct(
    ("request_id", "requested_at"),
    request_id=LONG,
    requested_at=TIME,
    **_string_fields("user_pseudo_id", "user_id"),
)

SESSION_LABELS = _struct(
    ("label_id",),
    label_id=LONG,
    user_pseudo_id=STRING,
    session_id=LONG,
    automated=BooleanType(),
)

INPUT_TABLES = {
    "raw_events": RAW_EVENTS,
    "reissued_events": RAW_EVENTS,
    "flat_events": FLAT_EVENTS,
    "event_facts": EVENT_FACTS,
    "company_sheet": COMPANY_SHEET,
    "run_requests": RUN_REQUESTS,
    "erasure_requests": ERASURE_REQUESTS,
    "audit_events": RAW_EVENTS,
    "session_labels": SESSION_LABELS,
}


def in_order(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` in the given order. Unlike `select`, this avoids a JVM call per column."""
    return df.selectExpr(*(f"`{name}`" for name in columns))


def check_schema(actual: StructType, expected: StructType) -> None:
    """Raise a SchemaError listing every mismatch if `actual` cannot be read as `expected`.

    To allow schema evolution in exports, missing optional columns are read as null and extra columns
    are ignored. Type mismatches and missing required columns are errors.
    """
    errors = list(_find_schema_errors(actual, expected, ""))
    if errors:
        raise SchemaError("; ".join(errors))


def _find_schema_errors(
    actual: DataType, expected: DataType, path: str
) -> Iterator[str]:
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        actual_types = {field.name.lower(): field.dataType for field in actual}
        for field in expected:
            field_path = f"{path}.{field.name}" if path else field.name
            if field.name in actual_types:
                yield from _find_schema_errors(
                    actual_types[field.name], field.dataType, field_path
                )
            elif not field.nullable:
                yield f"{field_path} is missing"
    elif isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        yield from _find_schema_errors(actual.elementType, expected.elementType, path)
    elif actual != expected and (actual, expected) != (TimestampType(), TIME):
        yield f"{path} is {actual.simpleString()}, not {expected.simpleString()}"

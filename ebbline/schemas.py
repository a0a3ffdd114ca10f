"""Input table schemas and the column groups used throughout the study."""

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
    TimestampNTZType,
)


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_MEASURE_TYPES = {
    "completed_deliveries": LongType(),
    "cancelled_deliveries": LongType(),
    "working_hours": DoubleType(),
    "utr": DoubleType(),
    "avg_distance_pickup_to_vendor_m": DoubleType(),
    "stacked_orders": LongType(),
    "rider_delivery_time": DoubleType(),
    "late_shift_ratio": DoubleType(),
}

ACTIVITY_EXPORT = _build_schema(
    rider_id=LongType(),
    year=IntegerType(),
    week=IntegerType(),
    country_code=StringType(),
    city_id=LongType(),
    batch_number=IntegerType(),
    **_MEASURE_TYPES,
)
FIRST_ORDERS = _build_schema(rider_id=LongType(), first_order=DateType())
FILE_ARCHIVE = _build_schema(
    file_name=StringType(), exported_at=TimestampNTZType(), content=StringType()
)

TABLES = {
    "rider_weeks": StructType(
        [*ACTIVITY_EXPORT, StructField("exported_at", TimestampNTZType())]
    ),
    "rider_first_orders": FIRST_ORDERS,
    "activity_files": FILE_ARCHIVE,
    "first_order_files": FILE_ARCHIVE,
    "scored_weeks": _build_schema(
        rider_id=LongType(),
        year=IntegerType(),
        week=IntegerType(),
        model=StringType(),
        split=StringType(),
        label=IntegerType(),
        score=DoubleType(),
    ),
    "rider_risks": _build_schema(
        rider_id=LongType(),
        model=StringType(),
        split=StringType(),
        duration=IntegerType(),
        event=BooleanType(),
        risk=DoubleType(),
    ),
    "hazard_models": _build_schema(
        model=StringType(),
        feature=StringType(),
        center=DoubleType(),
        spread=DoubleType(),
        weight=DoubleType(),
    ),
    "orders": _build_schema(o_custkey=LongType(), o_orderdate=TimestampNTZType()),
}

PERIOD = ("year", "week")
ROW_KEY = ("rider_key", *PERIOD)
PEER_GROUP = (*PERIOD, "city_id")
CATEGORIES = ("country_code", "city_id", "batch_number")
MEASURES = tuple(_MEASURE_TYPES)
# Per-rider churn odds over the whole panel. Excluded from models and stored panels to prevent label leakage.
RIDER_ODDS = "_rider_odds"

EFFORT_FEATURES = (
    "sqr_orders_working_hours",
    "sqr_orders_tenure",
    "log_sqr_orders_working_hours",
    "log_sqr_orders_tenure",
)
COMPONENT_INPUTS = (*MEASURES, *EFFORT_FEATURES)
COMPONENT_SCORES = ("pca_1", "pca_2", "pca_3")

# Map each derived feature to its source column.
MINMAX_FEATURES = {
    "minmax_deliveries": "completed_deliveries",
    "minmax_working_hours": "working_hours",
    "minmax_cancelled_deliveries": "cancelled_deliveries",
}
VARIATION_FEATURES = {
    "orders_variation": "completed_deliveries",
    "hours_variation": "working_hours",
    "utr_variation": "utr",
}

NUMERIC_FEATURES = (
    *MEASURES,
    "tenure",
    *EFFORT_FEATURES,
    *COMPONENT_SCORES,
    *MINMAX_FEATURES,
    *VARIATION_FEATURES,
    "decile",
)

COVARIATES = (
    "completed_deliveries",
    "cancelled_deliveries",
    "avg_distance_pickup_to_vendor_m",
    "working_hours",
    "stacked_orders",
    "rider_delivery_time",
    "late_shift_ratio",
    "sqr_orders_working_hours",
    "log_sqr_orders_working_hours",
)

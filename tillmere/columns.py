"""Schemas, column names and keys shared across layers."""

from collections.abc import Iterable

from pyspark.sql.types import StructField, StructType


def build_schema(
    *field_groups: Iterable[StructField], **column_types: str
) -> StructType:
    """Build a schema from groups of existing fields, followed by columns given as ``name=type``."""
    schema = StructType([field for group in field_groups for field in group])
    for name, type_name in column_types.items():
        schema.add(name, type_name)
    return schema


# Columns provided by every source. Their order is also the tie-break order between versions of an order line.
SOURCE_SCHEMA = build_schema(
    row_id="long",
    order_id="string",
    order_date="string",
    ship_date="string",
    ship_mode="string",
    customer_id="string",
    customer_name="string",
    segment="string",
    country="string",
    city="string",
    postal_code="string",
    product_id="string",
    category="string",
    product_name="string",
    sales="double",
)
# Bronze and silver add lineage columns: the source path and the load timestamp in UTC.
LINE_SCHEMA = build_schema(
    SOURCE_SCHEMA, file_path="string", execution_datetime="timestamp_ntz"
)
# Silver audit columns: the first two preserve bronze lineage, and the third records the merge action.
AUDIT_SCHEMA = build_schema(
    delivery_path="string", loaded_at="timestamp_ntz", merge_action="string"
)
PARTITION_SCHEMA = build_schema(year="integer", month="integer", day="integer")

SOURCE_COLUMNS = tuple(SOURCE_SCHEMA.names)
LINE_COLUMNS = tuple(LINE_SCHEMA.names)
AUDIT_COLUMNS = tuple(AUDIT_SCHEMA.names)
PARTITION_COLUMNS = tuple(PARTITION_SCHEMA.names)
LINEAGE_COLUMNS = ("file_path", "execution_datetime")
# Only rows replayed from quarantine have this column.
REPAIRED_FROM = "mended_from"
DATE_COLUMNS = ("order_date", "ship_date")
CRITICAL_COLUMNS = ("order_id", "product_id", "order_date", "sales")

LINE_KEY = ("order_id", "product_id", "order_date")
# Deduplication keeps the highest row_id. The other columns are tie-breakers that make the result deterministic.
VERSION_ORDER = tuple(name for name in SOURCE_COLUMNS if name not in LINE_KEY)

# Gold order count columns and their lookback windows in days from the as-of date, inclusive at both ends.
ORDER_WINDOWS = {
    "order_quantity_last_30_days": 30,
    "order_quantity_last_6_months": 180,
    "order_quantity_last_12_months": 365,
}
TOTAL_ORDERS = "total_quantity_of_orders"
ORDER_COUNTS = (*ORDER_WINDOWS, TOTAL_ORDERS)
WINDOW_DAYS = tuple(ORDER_WINDOWS.values())

SALES_SCHEMA = build_schema(
    order_id="string",
    order_date="date",
    ship_date="string",
    ship_mode="string",
    city="string",
)
SHIPMENT_COLUMNS = tuple(SALES_SCHEMA.names)

CUSTOMER_KEY = (
    "customer_id",
    "customer_first_name",
    "customer_last_name",
    "segment",
    "country",
)
CUSTOMER_KEY_SCHEMA = build_schema(**dict.fromkeys(CUSTOMER_KEY, "string"))
CUSTOMER_SCHEMA = build_schema(
    CUSTOMER_KEY_SCHEMA, **dict.fromkeys(ORDER_COUNTS, "long")
)

"""Schema definitions for the library's input tables.

Every column is nullable: invalid rows must be readable so that the quality checks can report them.
"""

from __future__ import annotations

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
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


SALES = build_schema(
    sale_id=STRING,
    product_id=STRING,
    customer_id=STRING,
    quantity=INT,
    unit_price=DOUBLE,
    total_amount=DOUBLE,
    date=TIMESTAMP,
    region=STRING,
    payment_method=STRING,
    status=STRING,
)
PRODUCTS = build_schema(
    product_id=STRING, name=STRING, category=STRING, price=DOUBLE, stock=INT
)
REGISTRATIONS = build_schema(
    customer_id=STRING,
    name=STRING,
    email=STRING,
    region=STRING,
    registration_date=TIMESTAMP,
)
CUSTOMERS = build_schema(REGISTRATIONS, total_purchases=DOUBLE, status=STRING)

DELIVERY_METADATA = build_schema(row_id=LONG, received_at=TIMESTAMP)
INCOMING_SALES = build_schema(DELIVERY_METADATA, SALES)
INCOMING_PRODUCTS = build_schema(DELIVERY_METADATA, PRODUCTS)
INCOMING_CUSTOMERS = build_schema(DELIVERY_METADATA, REGISTRATIONS)

# Incoming records are ordered by arrival time, with row_id as the tiebreaker.
ARRIVAL_ORDER = ("received_at", "row_id")

# A store identifies each delivered record by its row_id and the feed that assigned it. A feed is a source type,
# followed by a colon and the source name if there are several of that type, e.g. "file:2026/01.csv".
DELIVERY_ID = build_schema(row_id=LONG, feed=STRING)
BATCH_FEED = "batch"
DOCUMENT_FEED = "document"
FILE_FEED = "file"

SALE_DOCUMENTS = build_schema(message_id=LONG, received_at=TIMESTAMP, body=STRING)
SNAPSHOTS = build_schema(
    snapshot_id=LONG,
    cluster_id=LONG,
    ts=TIMESTAMP,
    service=STRING,
    failed=BOOLEAN,
    http_status=INT,
    payload=STRING,
)
INCIDENTS = build_schema(
    report_id=LONG, cluster_id=LONG, noted_at=TIMESTAMP, reported_by=STRING
)

# Probes are ordered by timestamp, with snapshot_id as the tiebreaker.
PROBE_ORDER_COLUMNS = ("ts", "snapshot_id")

TABLE_SCHEMAS = {
    "sales_data": SALES,
    "product_data": PRODUCTS,
    "customer_data": CUSTOMERS,
    "incoming_sales": INCOMING_SALES,
    "incoming_products": INCOMING_PRODUCTS,
    "incoming_customers": INCOMING_CUSTOMERS,
    "sale_documents": SALE_DOCUMENTS,
    "cluster_snapshots": SNAPSHOTS,
    "steady_snapshots": SNAPSHOTS,
    "cluster_incidents": INCIDENTS,
}

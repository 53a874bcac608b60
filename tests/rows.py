"""Builders for small test inputs. All names, emails and payloads in the tests are synthetic."""

import json
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwright.schemas import SALES, SNAPSHOTS

NAN, INF = float("nan"), float("inf")
START = datetime(2025, 12, 18)


def parse_timestamp(text):
    return datetime.fromisoformat(text)


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_file(path, schema, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def make_sale(**overrides):
    defaults = {
        "sale_id": "S1",
        "product_id": "P1",
        "customer_id": "C1",
        "quantity": 1,
        "unit_price": 10.0,
        "total_amount": 10.0,
        "date": parse_timestamp("2025-03-01"),
        "region": "North",
        "payment_method": "cash",
        "status": "completed",
    }
    return defaults | overrides


def make_incoming_row(row_id, minute=None, **fields):
    return {
        "row_id": row_id,
        "received_at": START + timedelta(minutes=row_id if minute is None else minute),
        **fields,
    }


def make_snapshot(
    snapshot_id,
    second=None,
    service="hdfs",
    status="online",
    payload=None,
    cluster_id=1,
):
    return {
        "snapshot_id": snapshot_id,
        "cluster_id": cluster_id,
        "ts": START + timedelta(seconds=snapshot_id if second is None else second),
        "service": service,
        "failed": status == "error",
        "http_status": {"online": 200, "offline": 204, "error": None}[status],
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
    }


def make_storage_payload(used, total, **extra_fields):
    return {"beans": [{"CapacityUsed": used, "CapacityTotal": total, **extra_fields}]}


def make_sales_df(spark, *rows):
    return make_df(spark, SALES, rows)


def make_snapshots_df(spark, *rows):
    return make_df(spark, SNAPSHOTS, rows)

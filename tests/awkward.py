"""Edge-case values for augmenting a copy of a data directory. They are synthetic and deliberately malformed."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import INF, NAN, parse_timestamp

TEXTS = [
    None,
    "",
    " ",
    "North",
    "north ",
    'a,"b"',
    "two\nlines",
    "cr\rlf\r\n",
    "back\\",
    "#",
    "\uff5e",
    "\U0001f600",
]
PRODUCT_IDS = [
    None,
    "",
    "P001",
    "P002",
    "p001",
    "X1",
    "X2",
    "X3",
    "\uff5e",
    "\U0001f600",
]
CUSTOMER_IDS = [None, "", "C0001", "C0002 ", "Y1", "Y2", "Y3", "Y4", "Y5"]
EMAILS = [
    None,
    "",
    " ",
    "a@x.test",
    " A@x.test",
    "b@x.test",
    "É@x.test",
    "é@x.test",
    "\ta@x.test",
]
AMOUNTS = [
    None,
    NAN,
    INF,
    -INF,
    -5.0,
    0.0,
    0.004,
    0.5,
    10 / 3,
    863.0999999999999,
    863.1,
    1999.99,
    2000.0,
    5000.0,
]
QUANTITIES = [None, -(2**31), -1, 0, 1, 2, 3, 2**31 - 1]
INSTANTS = [None] + [
    parse_timestamp(text)
    for text in (
        "1500-02-28 12:00",
        "1969-12-31 23:59:59.999999",
        "2024-02-29",
        "2024-12-31 23:59:59.999999",
        "2025-01-01",
        "2025-10-01",
        "2025-10-03",
        "2025-12-17",
        "2025-12-16 23:59:59.999999",
        "2025-12-18 00:02",
        "2026-01-01",
        "9999-12-30",
    )
]
JSON_EDGE_VALUES = [
    *[
        "0",
        "7",
        "-3",
        "1536",
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "1.0",
        "2.5",
        "1e2",
    ],
    *[
        '"7"',
        '"n/a"',
        '""',
        '"true"',
        '"caf\\u00e9 \\"x\\""',
        "null",
        "true",
        "[]",
        "[1]",
        '{"a": 1}',
    ],
]
JSON_DATES = [
    *[
        '"2026-01-04T06:18:29Z"',
        '"2026-02-30T00:00:00.000Z"',
        '"2026-01-04"',
        '"2026-01-04T06:18:29.1Z"',
        "17",
    ],
    *[
        '{ "$date" : "2026-01-04T06:18:29.172Z" }',
        '{"$date": 17}',
        '"{\\"$date\\":\\"2026-01-04T06:18:29Z\\"}"',
    ],
]

"""Small made-up rows for unit tests. Every id, name and amount here is invented."""

from __future__ import annotations

import datetime as dt

from paylens.sources.schemas import CUSTOMER_SCHEMA, MESSAGE_SCHEMA, TRANSACTION_SCHEMA

UTC = dt.timezone.utc


def ts(text: str | None):
    if text is None:
        return None
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)


def tx_row(tid, cid, amount, status="SUCCESS", t="2025-03-01 10:00:00", u="2025-03-01 10:05:00"):
    when = ts(t)
    return (tid, cid, amount, status, when, ts(u), when.strftime("%Y-%m-%d") if when else None)


def transactions(spark, rows):
    return spark.createDataFrame(rows, TRANSACTION_SCHEMA)


def customers(spark, rows):
    return spark.createDataFrame([(c, n, p, ts(t) if t else None) for c, n, p, t in rows], CUSTOMER_SCHEMA)


def messages(spark, rows):
    """rows: (key text or None, value text or None, partition, offset, broker time)."""
    data = [(k.encode() if k is not None else None, v.encode() if v is not None else None,
             "payments.test", p, o, ts(t)) for k, v, p, o, t in rows]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)

"""Builders for small test inputs: DataFrames, table files, broker records and uploads."""

import json
import os
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodmill.sources.tables import SCHEMAS

START_TIME = datetime(2023, 3, 29, tzinfo=UTC)


def timestamp_at(minutes):
    return START_TIME + timedelta(minutes=minutes)


def to_epoch_millis(timestamp):
    return (timestamp - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts; missing dict keys become nulls.

    ``schema`` is a DDL string or a table name.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_table(folder, name, rows):
    pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")


def append_file(folder, name, rows):
    """Append a Parquet part file to a table directory."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), table_dir / "_incoming")
    (table_dir / "_incoming").rename(
        table_dir / f"part-{len(os.listdir(table_dir))}.parquet"
    )


def write_upload(path, text, uploaded_at=START_TIME):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    os.utime(path, ns=(to_epoch_millis(uploaded_at) * 1_000_000,) * 2)


def make_post_record(
    offset, post_id, minute, text="", *, arrived=None, project="tide", **members
):
    """Build a broker record for a post created at ``minute``, with no arrival delay by default."""
    message = {
        "id": post_id,
        "text": text,
        "timestamp_ms": str(to_epoch_millis(timestamp_at(minute))),
        **members,
    }
    appended_at = timestamp_at(minute if arrived is None else arrived)
    return f"tweets_{project}", 0, offset, appended_at, json.dumps(message).encode()

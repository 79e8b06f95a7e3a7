"""Tests for the shuffle cost and correctness of applying small and large sets of delete notices."""

import pytest

from moodmill.jobs import raw_store
from moodmill.stores.layouts import RAW_ONLINE_STORE, earliest_version
from tests.builders import timestamp_at, make_df
from tests.compare import assert_rows_equal
from tests.costs import get_shuffle_write_bytes

POSTS, DOCUMENT_BYTES = 500, 2560


@pytest.fixture
def store(spark, workspace):
    # Build synthetic documents from hashes so that shuffle compression can't shrink them.
    document = (
        "array_join(transform(sequence(1, 40), n -> sha2(concat(id, '/', n), 256)), '')"
    )
    literals = (
        "'tide' AS project",
        "'inserted' AS status",
        "'a' AS text",
        "'en' AS lang",
    )
    df = spark.range(POSTS).selectExpr(
        "string(id) tweet_id", f"{document} document", *literals
    )
    workspace.store(RAW_ONLINE_STORE).write(df.select("*", earliest_version()))
    return workspace.store(RAW_ONLINE_STORE)


@pytest.fixture
def notices(spark):
    payloads = (
        b'{"delete":{"status":{"id":0}}}',
        rb'{"del\u0065te":{"status":{"id":1}}}',
    )
    records = [
        ("tweets_tide", 0, n, timestamp_at(0), payload)
        for n, payload in enumerate(payloads)
    ]
    return make_df(spark, "broker_records", records)


def test_small_delete_does_not_shuffle_documents(
    spark, store, notices, workspace, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    bytes_before = get_shuffle_write_bytes(spark)
    summary = raw_store.apply_delete_notices(notices, workspace)
    assert (
        0 < get_shuffle_write_bytes(spark) - bytes_before < POSTS * DOCUMENT_BYTES / 10
    )
    assert_rows_equal(summary, [("tide", POSTS, 2, 2, 0, POSTS - 2)])
    assert_rows_equal(store.read("tweet_id"), zip(map(str, range(2, POSTS))))


def test_all_deletes_are_applied_above_broadcast_limit(
    store, notices, workspace, monkeypatch
):
    monkeypatch.setattr(raw_store, "MAX_BROADCAST_ROWS", 1)
    raw_store.apply_delete_notices(notices, workspace)
    assert_rows_equal(store.read("tweet_id"), zip(map(str, range(2, POSTS))))

"""Tests for the cost of loading topics and extracting delete notices, using synthetic messages."""

import pytest

from moodmill.jobs import raw_store
from moodmill.sources.tables import Tables
from moodmill.stores.layouts import RAW_ONLINE_STORE
from moodmill.streaming import consumers
from moodmill.streaming.runner import await_queries
from tests.builders import append_file, timestamp_at, make_df, make_post_record
from tests.compare import assert_rows_equal
from tests.costs import counted_rows

POSTS, FIRST_ID = 3000, 16 * 10**17


@pytest.fixture
def load(spark, workspace, tmp_path):
    """Import posts, then provide a function that loads records and returns all rejected offsets so far."""
    posts = [{"post_id": FIRST_ID + n, "project": "tide"} for n in range(POSTS)]
    raw_store.import_posts(make_df(spark, "stored_posts", posts), workspace)

    def load_records(*records):
        append_file(tmp_path, "broker_records", records)
        stream = Tables(spark, str(tmp_path)).stream("broker_records")
        await_queries(consumers.start_raw_loader(stream, workspace))
        return workspace.store(consumers.REJECTED_MESSAGES).read("offset_no")

    return load_records


def test_first_batch_prunes_imported_posts_by_id_range(spark, load):
    with counted_rows(spark) as row_counts:
        rejected = load(make_post_record(0, FIRST_ID, 0), make_post_record(1, 7, 0))
    assert 0 < row_counts["read"] < POSTS / 2
    assert_rows_equal(rejected, [(0,)])


def test_accepted_rows_are_shuffled_once_to_find_rejects(spark, load, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with counted_rows(spark) as row_counts:
        rejected = load(
            *(make_post_record(n, FIRST_ID + POSTS - 1 + n, 0) for n in range(POSTS))
        )
    # Six shuffles: repartition, lookup, deduplication, write, and one per side of the join.
    assert 0 < row_counts["shuffled"] < 6.5 * POSTS
    assert_rows_equal(rejected, [(0,)])


def test_rejects_superseded_messages_but_not_redeliveries(load, workspace):
    first = (
        make_post_record(5, 7, 5, "late"),
        make_post_record(6, None, 6),
        make_post_record(7, 8, 7, None),
    )
    assert_rows_equal(load(*first, *first), [])
    second = make_post_record(1, 7, 1, "early"), make_post_record(
        9, FIRST_ID, 9, "known"
    )
    assert_rows_equal(load(*second, *first), [(5,), (9,)])
    inserted = workspace.store(RAW_ONLINE_STORE).read().where("status = 'inserted'")
    assert_rows_equal(
        inserted.select("tweet_id", "text"), [("7", "early"), ("8", None)]
    )


def test_extracts_ids_only_from_valid_delete_notices(spark):
    # All payloads after the first two are intentionally invalid.
    payloads = [
        b'{"delete":{"status":{"id":1}}}',
        rb'{"delete":{"status":{"id":2}}}',
        b'{"delete":{"status":{"id":3}},"note":"\xff"}',
        b'{"delete":{"status":{"id":4}}',
        b'{"delete":{"status":{"id":null}}}',
        b"",
        None,
    ]
    records = [
        ("tweets_tide", 0, n, timestamp_at(0), payload)
        for n, payload in enumerate(payloads)
    ]
    delete_ids = raw_store.get_delete_notice_ids(
        make_df(spark, "broker_records", records * 2)
    )
    assert_rows_equal(delete_ids, [("tide", "1"), ("tide", "2")])

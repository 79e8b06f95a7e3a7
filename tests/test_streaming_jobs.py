"""Tests for the streaming jobs that consume the provider feed and broker topics."""

import json
from pathlib import Path

import pytest

from moodmill.jobs import raw_store
from moodmill.sources.broker import FolderBroker, KafkaBroker, from_kafka, to_kafka
from moodmill.sources.tables import Tables
from moodmill.stores.layouts import EMOTIONS_STORE, RAW_ONLINE_STORE
from moodmill.streaming import (
    consumers,
    dashboards,
    feeds,
    publisher,
    replies,
    sessions,
)
from moodmill.streaming.runner import await_queries
from tests.brute_force import streams
from tests.builders import append_file, timestamp_at, make_df, make_post_record
from tests.compare import assert_rows_equal, collect_rows


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that appends records to the broker log and returns the log as a stream."""

    def append_records(*records):
        append_file(tmp_path, "broker_records", records)
        return Tables(spark, str(tmp_path)).stream("broker_records")

    return append_records


def messages(spark, *records):
    records_df = make_df(spark, "broker_records", records).withColumnRenamed(
        "offset_no", "seq_no"
    )
    return records_df.selectExpr(
        "topic", "'7' AS key", "seq_no", "appended_at", "payload"
    )


def test_checkpoints_are_per_project_and_full_replay_is_idempotent(arrive, workspace):
    records_df = arrive(
        make_post_record(0, 1, 0, "a"), make_post_record(0, 1, 0, "b", project="vote")
    )
    store = workspace.store(RAW_ONLINE_STORE)
    await_queries(consumers.start_raw_loader(records_df, workspace, projects=["tide"]))
    assert_rows_equal(store.read("project", "text"), [("tide", "a")])
    await_queries(consumers.start_raw_loader(records_df, workspace, projects=["vote"]))
    await_queries(consumers.start_raw_loader(records_df, workspace))
    assert_rows_equal(
        store.versions().select("project", "text"), [("tide", "a"), ("vote", "b")]
    )
    assert workspace.store(consumers.REJECTED_MESSAGES).read().isEmpty()


def test_running_consumer_reads_topics_that_were_empty_at_startup(
    spark, scorer, workspace
):
    broker = FolderBroker(workspace)
    (query,) = consumers.start_classifier(
        broker, scorer, workspace, every="100 milliseconds"
    )
    try:
        broker.publish(messages(spark, make_post_record(0, 7, 0, "joy joy")))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        workspace.store(EMOTIONS_STORE).read("project", "joy"), [("tide", 2)]
    )


def test_running_dashboard_reflects_live_feed_updates(spark, scorer, workspace):
    broker = FolderBroker(workspace)
    trigger_interval = "100 milliseconds"
    queries = [
        feeds.start_latest_scores(
            broker.stream(), scorer, workspace, every=trigger_interval
        ),
        dashboards.start_project_totals(workspace, every=trigger_interval),
    ]

    def publish_and_get_totals(offset, text):
        broker.publish(messages(spark, make_post_record(offset, 7, 0, text)))
        for query in queries:
            query.processAllAvailable()
        return dashboards.project_totals(workspace).select(
            "messages", "documents", "joy", "fear"
        )

    try:
        assert_rows_equal(publish_and_get_totals(0, "joy"), [(1, 1, 1, 0)])
        assert_rows_equal(publish_and_get_totals(1, "fear"), [(2, 1, 0, 1)])
    finally:
        for query in queries:
            query.stop()


def test_extra_terms_apply_only_to_selected_project(spark, tables, workspace, tmp_path):
    texts = ["ferry", "new word", "word"]
    feed_rows = [
        (n, timestamp_at(0), f'{{"text": "{text}"}}') for n, text in enumerate(texts)
    ]
    append_file(tmp_path, "provider_feed", feed_rows)
    broker = FolderBroker(workspace)
    feed_df = Tables(spark, str(tmp_path)).stream("provider_feed")
    job_args = feed_df, tables["project_configs"], broker, workspace
    await_queries(
        publisher.start_publisher(*job_args, projects=["tide"], extra_terms="Word New")
    )
    published_df = broker.published().select("topic", "seq_no")
    assert_rows_equal(published_df, [("tweets_tide", 0), ("tweets_tide", 1)])
    with pytest.raises(LookupError, match="tied"):
        publisher.start_publisher(*job_args, projects=["tied"])


def test_publishes_test_messages_only_to_test_topics_regardless_of_batching(
    spark, tables, odd, workspace, tmp_path
):
    for batch_index in range(3):
        append_file(
            tmp_path, "provider_feed", map(vars, odd.provider_feed[batch_index::3])
        )
    feed_df = Tables(spark, str(tmp_path)).stream("provider_feed", files_per_batch=1)
    broker = FolderBroker(workspace)
    publisher.publish_test_messages(feed_df, tables["project_configs"], broker)
    expected = [
        (f"test_tweets_{row[0]}", row[2]) for row in streams.publish_test_batch(odd)
    ]
    assert_rows_equal(broker.published().select("topic", "seq_no"), expected)


def test_late_post_merges_sessions_and_its_retraction_splits_them(
    arrive, scorer, workspace
):
    def ingest_and_get_sessions(*records):
        await_queries(feeds.start_live_posts(arrive(*records), scorer, workspace))
        await_queries(sessions.start_author_sessions(workspace))
        return sessions.author_sessions(workspace).drop("project", "author_id")

    author = {"user": {"id": 1}}
    split_sessions = [
        (timestamp_at(0), timestamp_at(0), 1, 1, 1, 1),
        (timestamp_at(60), timestamp_at(60), 1, -1, -1, -1),
    ]
    initial_posts = make_post_record(0, 1, 0, "joy", **author), make_post_record(
        1, 2, 60, "fear", **author
    )
    assert_rows_equal(ingest_and_get_sessions(*initial_posts), split_sessions)
    late_post = make_post_record(3, 3, 30, arrived=100, **author)
    assert_rows_equal(
        ingest_and_get_sessions(late_post),
        [(timestamp_at(0), timestamp_at(60), 3, 0, 1, -1)],
    )
    earlier_copy_without_author = make_post_record(2, 3, 30, arrived=90)
    assert_rows_equal(
        ingest_and_get_sessions(earlier_copy_without_author), split_sessions
    )


def test_post_processed_one_month_late_is_not_dropped(arrive, scorer, workspace):
    tag_fields = {"entities": {"hashtags": [{"text": "tide"}]}}
    month_minutes = 30 * 24 * 60
    for records in (
        [
            make_post_record(2, 3, month_minutes, **tag_fields),
            make_post_record(1, 2, 5, in_reply_to_status_id=1),
        ],
        [make_post_record(0, 1, 0, "joy", **tag_fields)],
    ):
        await_queries(feeds.start_live_posts(arrive(*records), scorer, workspace))
        await_queries(
            dashboards.start_hourly_hashtags(workspace),
            replies.start_reply_pairs(workspace),
        )
    hours_df = dashboards.trending_hashtags(workspace).select("hour_start")
    assert_rows_equal(hours_df, [(timestamp_at(0),), (timestamp_at(month_minutes),)])
    assert_rows_equal(
        replies.reply_pairs(workspace), [("tide", "2", "1", 300_000, "joy", "none")]
    )


def test_deleted_posts_are_purged_and_never_reinserted(spark, arrive, workspace):
    def make_notice(offset, post_id):
        return (
            "tweets_tide",
            0,
            offset,
            timestamp_at(9),
            b'{"delete":{"status":{"id":%d}}}' % post_id,
        )

    store = workspace.store(RAW_ONLINE_STORE)
    posts = make_post_record(0, 1, 0, "regretted"), make_post_record(1, 2, 0, "kept")
    await_queries(consumers.start_raw_loader(arrive(*posts), workspace))
    notices_df = make_df(
        spark,
        "broker_records",
        [make_notice(2, 1), make_notice(3, 1), make_notice(4, 3)],
    )
    assert_rows_equal(
        raw_store.apply_delete_notices(notices_df, workspace), [("tide", 2, 2, 1, 1, 1)]
    )
    await_queries(
        consumers.start_raw_loader(
            arrive(*posts, make_post_record(5, 3, 10, "late")), workspace
        )
    )
    assert_rows_equal(
        raw_store.apply_delete_notices(notices_df, workspace), [("tide", 1, 2, 0, 2, 1)]
    )
    assert_rows_equal(store.versions().select("text").dropna(), [("kept",)])
    assert len(list(Path(store.path).glob("[0-9]*"))) == 3


def test_imported_posts_are_exported_unchanged(tables, odd, workspace):
    for _ in range(2):
        raw_store.import_posts(tables["stored_posts"], workspace)
    assert workspace.store(RAW_ONLINE_STORE).versions().count() == len(odd.stored_posts)
    assert_rows_equal(
        raw_store.export_posts(workspace), (vars(p).values() for p in odd.stored_posts)
    )


def test_export_skips_and_reports_documents_with_non_bigint_ids(arrive, workspace):
    records_df = arrive(
        make_post_record(0, 1, 0),
        make_post_record(1, "x1", 0),
        make_post_record(2, 2**63, 0),
    )
    await_queries(consumers.start_raw_loader(records_df, workspace))
    assert_rows_equal(raw_store.export_posts(workspace).select("post_id"), [(1,)])
    skipped_df = workspace.output(raw_store.UNNUMBERED_DOCUMENTS)
    assert_rows_equal(skipped_df, [("tide", "x1"), ("tide", str(2**63))])


def test_kafka_options_limit_subscribed_topics_and_sample_offsets(spark):
    kafka = KafkaBroker(spark, "broker.example:9092")
    assert kafka.subscription(["tide"])["subscribe"] == "tweets_tide"
    assert "subscribePattern" not in kafka.subscription(["tide"])
    options = kafka.sample_options(
        {"tweets_a": {0: 40, 1: 7}}, {"tweets_a": {0: 900, 1: 8}}, 2
    )
    assert json.loads(options["endingOffsets"]) == {"tweets_a": {"0": 42, "1": 8}}


def test_to_kafka_partitions_by_key_and_sorts_in_feed_order(spark):
    positions = [(5, 0), (9, 0), (2, 1), (1, 2)]
    records = [
        ("tweets_a", 0, seq_no, timestamp_at(minute), b"%d" % seq_no)
        for seq_no, minute in positions
    ]
    kafka_df = to_kafka(messages(spark, *records[::-1]).repartition(3))
    assert collect_rows(kafka_df) == [
        ("tweets_a", "7", record[4]) for record in records
    ]
    assert kafka_df.selectExpr("spark_partition_id()").distinct().count() == 1


def test_from_kafka_converts_rows_to_broker_records(spark, tables):
    schema = (
        "value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )
    records_df = from_kafka(
        make_df(spark, schema, [(b"{}", "tweets_tide", 3, 9, timestamp_at(0))])
    )
    assert records_df.dtypes == tables["broker_records"].dtypes
    assert_rows_equal(records_df, [("tweets_tide", 3, 9, timestamp_at(0), b"{}")])

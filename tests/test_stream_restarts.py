"""Verify that streaming results are unaffected by batch boundaries, restarts, crashes and replays."""

import random
from functools import partial
from pathlib import Path

import pytest

from moodmill.functions.emotions import EMOTIONS
from moodmill.jobs.raw_store import import_posts
from moodmill.session import run_in_parallel
from moodmill.sources.broker import FolderBroker
from moodmill.sources.tables import Tables
from moodmill.stores.layouts import BAD_RECORDS, EMOTIONS_STORE, RAW_ONLINE_STORE
from moodmill.stores.workspace import Workspace
from moodmill.streaming import (
    consumers,
    dashboards,
    feeds,
    publisher,
    replies,
    sessions,
)
from moodmill.streaming.runner import await_queries
from tests.brute_force import loads, streams
from tests.brute_force.data import group_by
from tests.builders import append_file
from tests.compare import assert_rows_equal, collect_rows

DASHBOARDS = {
    "stream_hourly_emotions": (
        dashboards.start_hourly_emotions,
        dashboards.hourly_emotions,
    ),
    "stream_negativity_alerts": (
        dashboards.start_negativity_alerts,
        dashboards.negativity_alerts,
    ),
    "stream_trending_hashtags": (
        dashboards.start_hourly_hashtags,
        dashboards.trending_hashtags,
    ),
    "stream_project_totals": (
        dashboards.start_project_totals,
        dashboards.project_totals,
    ),
    "stream_ingest_health": (dashboards.start_ingest_health, dashboards.ingest_health),
    "stream_author_sessions": (
        sessions.start_author_sessions,
        sessions.author_sessions,
    ),
    "stream_reply_pairs": (replies.start_reply_pairs, replies.reply_pairs),
}


def delete_last_commits(workspace):
    """Simulate every job crashing after writing its last batch but before the checkpoint commit."""
    for commits_dir in Path(workspace.path("progress")).glob("*/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def workspace(spark, tables, scorer, odd, tmp_path_factory):
    """Return a workspace whose jobs ran on two batches of out-of-order input, with a crash in between.

    Feeds and dashboards are compacted after the first batch.
    """
    folder = tmp_path_factory.mktemp("instalments")
    source_tables = Tables(spark, str(folder))
    workspace = Workspace(spark, str(folder / "workspace"))
    configs_df = tables["project_configs"]
    broker = FolderBroker(workspace)
    import_posts(tables["stored_posts"], workspace)

    def run_all_jobs():
        records_df = source_tables.stream("broker_records")
        feed_df = source_tables.stream("provider_feed")
        await_queries(
            consumers.start_classifier(records_df, scorer, workspace),
            consumers.start_raw_loader(records_df, workspace),
            publisher.start_publisher(feed_df, configs_df, broker, workspace),
            feeds.start_live_posts(records_df, scorer, workspace),
            feeds.start_latest_scores(records_df, scorer, workspace),
            feeds.start_arrivals(records_df, workspace),
        )
        start_fns = [
            partial(start_fn, workspace) for start_fn, _ in DASHBOARDS.values()
        ]
        await_queries(*run_in_parallel(spark, start_fns))

    for batch_index in range(2):
        for table in ("broker_records", "provider_feed"):
            rows = [vars(row) for row in getattr(odd, table)]
            random.Random(0).shuffle(rows)
            append_file(folder, table, rows[batch_index::2])
        run_all_jobs()
        delete_last_commits(workspace)
        if batch_index == 0:
            run_in_parallel(
                spark,
                [partial(module.compact, workspace) for module in (feeds, dashboards)],
            )
    return workspace


def test_later_batches_produce_retractions(workspace):
    for feed in (feeds.live_posts, feeds.latest_scores, feeds.arrivals):
        assert not feed(workspace).read().where("weight = -1").isEmpty()


@pytest.mark.parametrize("dashboard", DASHBOARDS)
def test_dashboard_matches_reference(workspace, odd, dashboard):
    assert_rows_equal(
        DASHBOARDS[dashboard][1](workspace), getattr(streams, dashboard)(odd)
    )


def test_each_alert_is_raised_once(workspace, odd):
    raised = collect_rows(
        dashboards.raised_alerts(workspace).read().select("project", "window_start")
    )
    assert len(raised) == len(set(raised))
    assert set(raised) >= {alert[:2] for alert in streams.stream_negativity_alerts(odd)}


def test_emotions_stores_match_reference(workspace, odd):
    stored_df = workspace.store(EMOTIONS_STORE).read(
        "project", "tweet_id", "tweet_text", *EMOTIONS
    )
    assert_rows_equal(stored_df, streams.online_classify(odd))


def test_raw_stores_match_reference(workspace, odd):
    stored_df = workspace.store(RAW_ONLINE_STORE).read()
    columns = "project", "tweet_id", "status = 'inserted'", "text", "lang"
    assert_rows_equal(stored_df.selectExpr(*columns), streams.online_raw_load(odd))


def test_raw_loader_inserts_full_payloads_and_rejects_duplicates(workspace, odd):
    existing_keys = {(post.project, str(post.post_id)) for post in odd.stored_posts}
    inserted, rejected = [], []
    for key, messages in group_by(odd.identified, "project id").items():
        inserted += (
            [] if key in existing_keys else [(*key, messages.pop(0).payload.decode())]
        )
        rejected += [(m.project, m.partition_no, m.offset_no, m.id) for m in messages]
    stored_df = workspace.store(RAW_ONLINE_STORE).read().where("status = 'inserted'")
    assert_rows_equal(stored_df.select("project", "tweet_id", "document"), inserted)
    assert_rows_equal(workspace.store(consumers.REJECTED_MESSAGES).read(), rejected)


def test_quarantine_matches_reference(workspace, odd):
    bad_records_df = workspace.store(BAD_RECORDS).read()
    actual_df = bad_records_df.selectExpr(
        "* EXCEPT (payload)", "coalesce(length(payload), 0)"
    )
    assert_rows_equal(actual_df, loads.bad_message_quarantine(odd))


def test_published_messages_and_delivery_counts_match_reference(workspace, odd):
    expected = streams.publish_tracked_messages(odd)
    published_df = FolderBroker(workspace).published()
    assert_rows_equal(
        published_df.selectExpr("topic", "seq_no", "string(payload)"), expected
    )
    counts = [
        (topic, len(rows))
        for topic, rows in group_by(expected, lambda row: row[0]).items()
    ]
    assert_rows_equal(publisher.get_delivery_counts(workspace), counts)

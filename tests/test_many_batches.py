"""Check that the historical rows scanned per batch do not grow with the number of batches."""

import random

import pytest

from moodmill.operators.lookups import filter_by_batch_ranges
from moodmill.sources.tables import Tables
from moodmill.streaming import dashboards, feeds, replies
from moodmill.streaming.runner import await_queries
from tests.brute_force import streams
from tests.brute_force.data import ReferenceTables
from tests.builders import append_file, make_df
from tests.compare import assert_rows_equal

BATCH_ROWS = 2000


def count_scanned_rows(df):
    """Execute ``df`` and count the rows output by its file scans, before Spark's own filters."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_single_old_id_does_not_trigger_full_scan(spark, workspace):
    def make_post_id(batch_no, index):
        return str(16 * 10**17 + batch_no * 10**13 + index * 10**9)

    def make_batch(batch_no):
        rng = random.Random(batch_no)
        ids = [
            make_post_id(batch_no, index)
            for index in rng.sample(range(BATCH_ROWS), BATCH_ROWS)
        ]
        old_id = make_post_id(
            rng.randrange(max(batch_no, 1)), rng.randrange(BATCH_ROWS)
        )
        return make_df(spark, "tweet_id STRING", zip([*ids, old_id])).coalesce(1)

    log = workspace.log("posts", "tweet_id STRING", "tweet_id")
    scanned = []
    for batch_no in range(24):
        if batch_no % 4 == 3:
            scanned.append(
                count_scanned_rows(
                    filter_by_batch_ranges(log.read(), make_batch(batch_no), "tweet_id")
                )
            )
        log.append(make_batch(batch_no))
    log.compact()
    scanned.append(
        count_scanned_rows(
            filter_by_batch_ranges(log.read(), make_batch(24), "tweet_id")
        )
    )
    assert all(0 < row_count < BATCH_ROWS / 2 for row_count in scanned)
    assert len(log.read().inputFiles()) <= 3 and log.read().count() == 24 * (
        BATCH_ROWS + 1
    )


@pytest.mark.parametrize("order", ["by topic", "newest first"])
def test_results_are_independent_of_batch_order(
    spark, sample_folder, workspace, tmp_path, order
):
    data = ReferenceTables(sample_folder)
    scorer = Tables(spark, sample_folder).scorer()
    key = (
        (lambda r: r.topic)
        if order == "by topic"
        else (lambda r: -r.appended_at.timestamp())
    )
    records = [vars(record) for record in sorted(data.broker_records, key=key)]
    for batch in (records[: len(records) // 3], records[len(records) // 3 :]):
        append_file(tmp_path, "broker_records", batch)
        stream = Tables(spark, str(tmp_path)).stream("broker_records")
        await_queries(feeds.start_live_posts(stream, scorer, workspace))
        await_queries(
            dashboards.start_hourly_hashtags(workspace),
            replies.start_reply_pairs(workspace),
        )
    assert_rows_equal(
        dashboards.trending_hashtags(workspace), streams.stream_trending_hashtags(data)
    )
    assert_rows_equal(replies.reply_pairs(workspace), streams.stream_reply_pairs(data))

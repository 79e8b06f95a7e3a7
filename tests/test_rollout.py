"""Tests for exactly-once publishing and consumption as projects are rolled out one at a time."""

import pytest
from moodmill.queries.streams import project_rollout
from moodmill.sources.broker import FolderBroker
from moodmill.streaming import consumers
from moodmill.streaming.cohorts import resolve_cohorts
from tests.brute_force import streams
from tests.brute_force.data import group_by
from tests.builders import timestamp_at
from tests.compare import assert_rows_equal


class SpyBroker(FolderBroker):
    """Broker that records messages passed to ``publish`` and can fail right after publishing."""

    def __init__(self, workspace):
        super().__init__(workspace)
        self.offered, self.outages = [], 0

    def publish(self, messages):
        self.offered += [
            tuple(row) for row in messages.select("project", "seq_no").collect()
        ]
        super().publish(messages)
        if self.outages:
            self.outages -= 1
            raise OSError("connection lost")


def test_rollout_processes_every_message_in_feed_order(spark, odd_folder, odd):
    rows = project_rollout(spark, odd_folder).collect()
    assert_rows_equal(
        [(*row[:3], *row[5:]) for row in rows], streams.message_outcomes(odd)
    )
    sort_keys = {row.seq_no: (row.received_at, row.seq_no) for row in odd.provider_feed}
    for partition in group_by(rows, "project partition_no").values():
        offsets = [
            row.offset_no
            for row in sorted(partition, key=lambda row: sort_keys[row.seq_no])
        ]
        assert offsets == sorted(set(offsets))
    for tweet_rows in group_by(rows, "project tweet_id").values():
        assert len({row.partition_no for row in tweet_rows}) == 1


def test_cohorts_contain_only_selected_projects(workspace):
    def get_members(projects):
        return [cohort[1:] for cohort in resolve_cohorts("job", projects, workspace)]

    assert get_members(None) == [(None, [])]
    assert get_members(["b", "a", "c"]) == [(["a", "b", "c"], ())]
    assert get_members(["b", "d"]) == [(["b"], ()), (["d"], ())]
    assert get_members(None) == [
        (None, list("abcd")),
        (["a", "c"], ()),
        (["b"], ()),
        (["d"], ()),
    ]


def test_project_cannot_leave_running_cohort(workspace):
    broker = FolderBroker(workspace)
    (query,) = consumers.start_raw_loader(broker, workspace, every="1 minute")
    try:
        with pytest.raises(RuntimeError, match="already running"):
            consumers.start_raw_loader(broker, workspace, projects=["tide"])
    finally:
        query.stop()

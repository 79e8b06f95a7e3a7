"""Check that each CLI command sequence produces the expected rows in a fresh workspace."""

from collections import Counter

import pytest

from moodmill import cli
from moodmill.functions.emotions import EMOTIONS
from moodmill.jobs import rescore, topic_export, topic_inspection
from moodmill.sources.broker import FolderBroker
from moodmill.stores.layouts import EMOTIONS_STORE, RAW_OFFLINE_STORE, RAW_ONLINE_STORE
from moodmill.streaming import sessions
from tests import odd_tables
from tests.brute_force import loads, reports, streams, text, uploads
from tests.brute_force.data import is_english, words
from tests.builders import write_upload

CHECKS = {}


def register_check(commands):
    """Register a check that returns the actual and expected rows after ``commands`` run."""
    return lambda check: CHECKS.setdefault(commands, check)


@register_check("update-dashboards")
def author_sessions(workspace, odd):
    return sessions.author_sessions(workspace), streams.stream_author_sessions(odd)


@register_check("publish --project vote; publish --files-per-batch 1")
def published(workspace, odd):
    topics = (
        FolderBroker(workspace)
        .published()
        .selectExpr("topic", "seq_no", "string(payload)")
    )
    return topics, streams.publish_tracked_messages(odd)


@register_check("publish --test")
def published_for_a_trial(workspace, odd):
    expected = Counter(
        f"test_tweets_{row[0]}" for row in streams.publish_test_batch(odd)
    )
    return FolderBroker(workspace).read().groupBy("topic").count(), expected.items()


@register_check("load-raw --project tide")
def raw_online(workspace, odd):
    expected = {(m.project, m.id) for m in odd.identified if m.project == "tide"}
    return workspace.store(RAW_ONLINE_STORE).read("project", "tweet_id"), expected


@register_check("import-posts; export-posts")
def exported_posts(workspace, odd):
    return workspace.output("stored_posts"), [
        vars(post).values() for post in odd.stored_posts
    ]


@register_check("rescore-posts")
@register_check("import-posts; learn-stems; rescore-posts --from-stores")
def rescored(workspace, odd):
    expected = [(p.project, str(p.post_id), *p.scores) for p in odd.english if p.hits]
    return (
        workspace.store(EMOTIONS_STORE).read("project", "tweet_id", *EMOTIONS),
        expected,
    )


@register_check(
    "import-posts; load-raw; load-uploads; load-archive {archive}; rescore-posts --with-archive"
)
def rescored_from_all_stores(workspace, odd):
    return workspace.store(
        rescore.COLLECTED_EMOTIONS
    ).read(), uploads.raw_stores_rescore(odd)


@register_check("update-lexicon")
def score_changes(workspace, odd):
    return workspace.output(rescore.SCORE_CHANGES), loads.lexicon_update_rescore(odd)


@register_check("load-archive {landing}/up/typed/later.csv --id-column id --into p")
def archived(workspace, odd):
    return workspace.store(RAW_OFFLINE_STORE).read("project", "tweet_id"), [
        ("p", "1"),
        ("p", "3"),
    ]


@register_check(
    "load-topics --export {topics}; load-topic-uploads --files-per-batch 5; report-topics"
)
def topic_shares(workspace, odd):
    assert workspace.output(topic_export.INVALID_TYPE_CELLS).isEmpty()
    return workspace.output("topic_shares"), uploads.topic_stores_report(odd)


@register_check(
    "import-posts; load-topics --export {topics}; query topic_daily_emotions --from-stores"
)
def report_from_stores(workspace, odd):
    return workspace.output("topic_daily_emotions"), reports.topic_daily_emotions(odd)


@register_check("load-backlog --project vote --files-per-turn 2")
def upload_ledger(workspace, odd):
    expected = [row for row in uploads.upload_backlog_ledger(odd) if row[0] == "vote"]
    return workspace.output("upload_ledger"), expected


@register_check("add-terms")
def added_terms(workspace, odd):
    terms = (
        workspace.output("project_configs")
        .where("project = 'bare'")
        .select("search_terms")
    )
    return terms, [(" , !!,joy",)]


@register_check("inspect-topics")
def message_schemas(workspace, odd):
    expected = [row[:4] for row in loads.message_schema_discovery(odd)]
    return workspace.store(topic_inspection.MESSAGE_SCHEMAS).read(), expected


@register_check("read-uploads; classify-uploads --project 007; export-uploads 007")
def typed_uploads(workspace, odd):
    expected = [
        (int(r[1]), r[3]) for r in uploads.offline_classify(odd) if r[0] == "007"
    ]
    return workspace.output("uploads_007").select("id0", "text"), expected


@register_check(
    "search --must text=joy --must-not lang=en --sort post_id=desc --offset 5"
)
def search(workspace, odd):
    hits = [
        p for p in odd.stored_posts if "joy" in words(p.text) and not is_english(p.lang)
    ]
    hits.sort(key=lambda post: (-post.post_id, post.project))
    expected = [(rank, post.text) for rank, post in enumerate(hits, 1)][5:15]
    return workspace.output("search").select("rank", "text"), expected


@register_check("page --offset 1000 --size 3")
def page(workspace, odd):
    expected = sorted((post.post_id, post.project, post.text) for post in odd.english)[
        1000:1003
    ]
    return workspace.output("page").select("post_id", "project", "text"), expected


@register_check("import-posts; load-raw; apply-deletes")
def deletions(workspace, odd):
    return workspace.output("deletion_summary"), streams.apply_delete_notices(odd)


@register_check("query lexicon_matrix")
def lexicon_matrix(workspace, odd):
    return workspace.output("lexicon_matrix"), text.lexicon_matrix(odd)


@pytest.fixture(scope="module")
def exports(odd, tmp_path_factory):
    """Write the archive and topic model rows to CSV files and return their paths."""
    folder = tmp_path_factory.mktemp("exports")
    archive = [list(vars(row).values())[1:] for row in odd.archive]
    topics = sorted(list(vars(row).values()) for row in odd.topic_rows)
    contents = {
        "archive": [list(vars(odd.archive[0]))[1:], *archive],
        "topics": [["", "X", *topic_export.MODEL_COLUMNS[1:]], *topics],
    }
    for name, rows in contents.items():
        write_upload(folder / name, "\n".join(map(odd_tables.csv_record, rows)))
    return {name: folder / name for name in contents}


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "post_emotion_scores" in capsys.readouterr().out

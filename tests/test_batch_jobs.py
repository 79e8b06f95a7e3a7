"""Tests for batch job side outputs, file entry points and reruns."""

from pathlib import Path

from moodmill.jobs import archive, rescore, search_terms, topic_export, topic_inspection
from moodmill.operators.lexicon import to_matrix
from moodmill.sources.exports import read_lexicon
from moodmill.stores.layouts import EMOTIONS_STORE, RAW_OFFLINE_STORE
from tests.brute_force import loads, text
from tests.builders import timestamp_at, make_df, write_upload
from tests.compare import assert_rows_equal

EXPORT_CSV = """tweetid,tweet_text,likes
1,"a ""quoted"",
two-line\\ text",NA
,without id,1
1,other,2
2,""
2,,,surplus
"""


def documents(workspace):
    stored = workspace.store(RAW_OFFLINE_STORE).versions()
    return stored.select(archive.document_columns(["tweetid", "tweet_text", "likes"]))


def test_archive_file_load_is_idempotent(workspace, tmp_path):
    write_upload(tmp_path / "export.csv", EXPORT_CSV)
    report = archive.load_archive_file(str(tmp_path / "export.csv"), workspace)
    assert (report.inserted, report.refused, report.complete) == (2, 3, False)
    rejected = [
        (2, None, "no_id", None),
        (3, "1", "conflict", 1),
        (5, "2", "repeat", 4),
    ]
    assert_rows_equal(report.refused_rows, rejected)

    rerun = archive.load_archive_file(str(tmp_path / "export.csv"), workspace)
    assert_rows_equal(
        rerun.refused_rows,
        [*rejected, (1, "1", "stored", None), (4, "2", "stored", None)],
    )
    assert_rows_equal(
        workspace.output(archive.LOAD_SUMMARY), [("archive", 0, 5, False)]
    )
    expected = [("1", 'a "quoted",\ntwo-line\\ text', "NA"), ("2", None, None)]
    assert_rows_equal(documents(workspace), expected)


def test_empty_file_loads_nothing_and_trial_respects_row_limit(workspace, tmp_path):
    write_upload(tmp_path / "empty.csv", "")
    write_upload(tmp_path / "export.csv", EXPORT_CSV)
    report = archive.load_archive_file(str(tmp_path / "empty.csv"), workspace)
    assert (report.inserted, report.complete) == (0, True) and documents(
        workspace
    ).isEmpty()
    trial = archive.load_archive_file(
        str(tmp_path / "export.csv"), workspace, trial_rows=1
    )
    assert (trial.inserted, trial.complete) == (1, True)


def test_topic_export_is_upserted_from_default_path(workspace):
    rows = ["9,10,a,1,0.5,x", "1,10.0,b,3.0,NaN,y", "2,11,c,NA,1", "3,,d,1,1"]
    export = "\n".join([",X,tweet_text,topic,topic_weight,model", *rows])
    write_upload(Path(workspace.path(topic_export.DEFAULT_EXPORT)), export)
    for _ in range(2):
        topic_export.load_topic_file(None, workspace)
    stored = workspace.store(topic_export.MODELLED_POSTS).read()
    expected = (10, None, "b", 3, None, [("model", "y")]), (
        11,
        None,
        "c",
        None,
        1.0,
        [("model", None)],
    )
    assert_rows_equal(stored, expected)
    assert_rows_equal(
        workspace.output(topic_export.INVALID_TYPE_CELLS), [(3, "topic", "NA")]
    )
    assert_rows_equal(
        workspace.output(topic_export.MISSING_KEY_ROWS).select("tweet_text"), [("d",)]
    )


def test_rescoring_reports_unmatched_posts_and_is_idempotent(
    tables, scorer, odd, workspace
):
    for _ in range(2):
        read_count = rescore.rescore_english(tables["stored_posts"], scorer, workspace)
    unmatched = workspace.output(rescore.unmatched_output_name(EMOTIONS_STORE))
    assert_rows_equal(
        unmatched, [(row[0], str(row[1])) for row in text.unmatched_posts(odd)]
    )
    assert read_count == len(odd.english)
    assert (
        read_count == workspace.store(EMOTIONS_STORE).read().count() + unmatched.count()
    )


def test_lexicon_update_saves_lexicon_and_only_changed_posts(
    spark, tables, scorer, odd, workspace
):
    rescore.update_lexicon(
        tables["stored_posts"], tables["lexicon_edits"], scorer, workspace
    )
    saved = read_lexicon(spark, workspace.latest_output_path(rescore.REVISED_LEXICON))
    assert_rows_equal(
        to_matrix(saved),
        [(w, *values) for w, values in loads.build_updated_lexicon(odd).items()],
    )
    changed = {(row[0], str(row[1])) for row in loads.lexicon_update_rescore(odd)}
    assert_rows_equal(
        workspace.store(EMOTIONS_STORE).read("project", "tweet_id"), changed
    )


def test_appending_search_terms_is_idempotent(tables, odd, workspace):
    configs = tables["project_configs"]
    uploads = tables["track_uploads"]
    search_terms.append_terms(configs, uploads, workspace)
    updated = search_terms.load_current_configs(configs, workspace)
    terms = search_terms.append_terms(updated, uploads, workspace)
    assert_rows_equal(
        terms, [(*row[:2], None) for row in loads.track_terms_append(odd)]
    )
    assert workspace.output(search_terms.UPDATED_CONFIGS).exceptAll(updated).isEmpty()
    assert_rows_equal(
        workspace.output(search_terms.REJECTED_UPLOADS).select("upload_id"),
        [(8,), (9,)],
    )


def records(spark, *payloads, topic="tweets_a"):
    rows = [
        (topic, 0, offset, timestamp_at(0), payload)
        for offset, payload in enumerate(payloads)
    ]
    return make_df(spark, "broker_records", rows)


def test_topic_sample_is_saved_as_text_lines(spark, workspace):
    topic_inspection.sample_topics(
        records(spark, b"{}\r\n", b"plain", b"third"), workspace
    )
    lines = spark.read.text(
        workspace.latest_output_path(topic_inspection.SAMPLED_MESSAGES)
    )
    assert_rows_equal(lines, [("{}",), ("plain",)])


def test_saved_schema_is_reused_and_wide_schema_logs_warning(spark, workspace, caplog):
    topic_inspection.discover_schemas(records(spark, b'{"old": 1}'), workspace)
    new_records = records(spark, b'{"new": 1}').union(
        records(spark, b'{"x": [1.5]}', topic="tweets_b")
    )
    assert_rows_equal(
        topic_inspection.discover_schemas(new_records, workspace, field_limit=1),
        [
            ("a", "old", "integer", 1, 1),
            ("b", "x", "array", 1, 2),
            ("b", "x[]", "float", 1, 2),
        ],
    )
    assert "Project b has 2 fields" in caplog.text and "Project a" not in caplog.text

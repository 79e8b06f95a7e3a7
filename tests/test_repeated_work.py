"""Check archive loading and rescoring for redundant scans and shuffles, using synthetic posts."""

from moodmill.jobs import archive, raw_store, rescore
from moodmill.stores.keyed import StoreSpec
from moodmill.stores.layouts import RAW_OFFLINE_STORE, RAW_ONLINE_STORE, message_version
from tests.builders import timestamp_at, make_df
from tests.compare import assert_rows_equal
from tests.costs import counted_rows

NUM_ROWS = 3000


def export(spark, rows):
    schema = "row_no BIGINT, tweetid STRING, tweet_language STRING, tweet_text STRING"
    return archive.cells_to_documents(make_df(spark, schema, rows))


def import_posts(workspace, ids, project="tide"):
    posts = [
        {"post_id": n, "project": project, "lang": "en", "text": "joy"} for n in ids
    ]
    raw_store.import_posts(make_df(workspace.spark, "stored_posts", posts), workspace)


def test_archive_rows_without_id_need_no_extra_scan(spark, workspace):
    export_df = export(
        spark, [(n, str(n) if n % 10 else None, "en", "joy") for n in range(NUM_ROWS)]
    )
    with counted_rows(spark) as row_counts:
        report = archive.load_archive(export_df, workspace)
    assert (report.inserted, report.refused) == (
        NUM_ROWS - NUM_ROWS // 10,
        NUM_ROWS // 10,
    )
    assert 0 < row_counts["read"] < 3.5 * NUM_ROWS


def test_archive_rows_without_id_are_rejected_including_duplicates(spark, workspace):
    rows = [
        (1, None, "en", "a"),
        (2, "7", None, None),
        (3, "", "en", "a"),
        (4, "7", "", ""),
    ]
    report = archive.load_archive(
        export(spark, [*rows * 2, (5, "7", "en", "b")]), workspace
    )
    rejected = [
        (1, None, "no_id", None),
        (3, None, "no_id", None),
        (4, "7", "repeat", 2),
    ]
    assert_rows_equal(report.refused_rows, [*rejected * 2, (5, "7", "conflict", 2)])
    assert_rows_equal(
        workspace.store(RAW_OFFLINE_STORE).versions().select("tweet_id"), [("7",)]
    )


def test_rescoring_shuffles_each_document_once(spark, scorer, workspace):
    import_posts(workspace, range(NUM_ROWS))
    archived = [(n, str(2 * n), "en", "fear") for n in range(NUM_ROWS)]
    archive.load_archive(export(spark, archived), workspace)
    texts = {str(n): "joy" for n in range(NUM_ROWS)} | {
        str(2 * n): "fear" for n in range(NUM_ROWS)
    }
    emotions_store = workspace.store(rescore.COLLECTED_EMOTIONS)
    with counted_rows(spark) as row_counts:
        rescore.rescore_raw_stores(scorer, workspace)
        assert_rows_equal(emotions_store.read("tweet_id", "tweet_text"), texts.items())
    assert 2 * NUM_ROWS <= row_counts["shuffled"] < 2.1 * NUM_ROWS


def test_second_unique_write_still_upserts(spark, workspace):
    store = workspace.store(
        StoreSpec("notes", "id BIGINT, note STRING", ("id",), version="BIGINT")
    )
    for rows in ([(1, "old", 1), (None, "old", 1)], [(1, None, 2), (None, "new", 2)]):
        store.write(
            make_df(spark, "id BIGINT, note STRING, version BIGINT", rows), unique=True
        )
        assert_rows_equal(store.read("id", "note", "version"), rows)


def test_rescoring_uses_only_current_versions_in_edge_cases(spark, scorer, workspace):
    assert_rows_equal(rescore.rescore_raw_stores(scorer, workspace), [])
    documents = [
        ("a", "1", "inserted", "joy", "en"),
        ("b", "1", "inserted", "fear", "en"),
        ("c", "1", "inserted", "love", None),
        ("c", "1", "inserted", "love", "en"),
        ("a", "2", "inserted", "joy", "en"),
        ("b", "2", "inserted", None, "en"),
        ("a", "3", "deleted", None, None),
        ("a", "3", "inserted", "joy", "en"),
        ("a", None, "inserted", "joy", "en"),
    ]
    position_schema = "appended_at TIMESTAMP, partition_no BIGINT, offset_no BIGINT"
    rows = [
        (*document, "{}", timestamp_at(n), 0, n) for n, document in enumerate(documents)
    ]
    versions = make_df(
        spark, f"{RAW_ONLINE_STORE.columns}, {position_schema}", rows * 2
    )
    workspace.store(RAW_ONLINE_STORE).write(versions.select("*", message_version()))

    summary = rescore.rescore_raw_stores(scorer, workspace)
    assert_rows_equal(
        summary,
        [("raw_online_a", 3, 3), ("raw_online_b", 2, 2), ("raw_online_c", 1, 0)],
    )
    emotions_store = workspace.store(rescore.COLLECTED_EMOTIONS)
    assert_rows_equal(
        emotions_store.read("tweet_id", "tweet_text"), [("1", "fear"), (None, "joy")]
    )
    assert_rows_equal(
        workspace.output(rescore.unmatched_output_name(emotions_store.layout)), [("2",)]
    )

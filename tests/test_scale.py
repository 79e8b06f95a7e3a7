"""Scalability tests: shuffles, scan pruning and data skew."""

import random
import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from moodmill.operators import keyed, lookups, ordering, search
from moodmill.operators.threads import resolve_thread_roots
from moodmill.reports import authors, posts
from moodmill.session import broadcast_if_small, materialize
from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def stored(spark, odd_folder):
    return spark.read.parquet(f"{odd_folder}/stored_posts.parquet")


def test_scoring_prunes_columns_and_avoids_shuffles_and_python_udfs(
    stored, scorer, plan_of
):
    plan = plan_of(
        posts.post_scores(stored, scorer).where("project = 'tide' AND joy > fear")
    )
    assert not re.search("Exchange|Join|Python", plan)
    assert "ReadSchema: struct<post_id:bigint,project:string,text:string>" in plan
    assert "EqualTo(project,tide)" in plan
    assert plan.count("regexp_extract_all") == 1


def test_top_posts_applies_partial_limit_before_shuffle(stored, scorer, plan_of):
    assert re.search(
        r"row_number\(\), 5, Partial", plan_of(posts.top_posts(stored, scorer))
    )


def test_batch_key_ranges_are_pushed_down_to_history_scan(spark, stored, plan_of):
    batch_df = spark.range(10**6, 10**6 + 3000).union(spark.range(7, 8)).toDF("post_id")
    plan = plan_of(lookups.filter_by_batch_keys(stored, batch_df, ["post_id"]))
    assert (
        "GreaterThanOrEqual(post_id,1000000), LessThanOrEqual(post_id,1002999)" in plan
    )
    assert "EqualTo(post_id,7)" in plan


@pytest.mark.parametrize(("max_blocks", "max_ranges"), [(4096, 32), (20, 3)])
def test_lookup_matches_edge_case_and_sparse_keys(
    spark, monkeypatch, max_blocks, max_ranges
):
    monkeypatch.setattr(lookups, "MAX_BLOCKS", max_blocks)
    monkeypatch.setattr(lookups, "MAX_RANGES", max_ranges)
    rng = random.Random(1)
    ids = {str(rng.randrange(10 ** rng.randint(1, 19))) for _ in range(500)}
    ids = sorted(
        {
            *ids,
            *map(str, range(10**18, 10**18 + 500)),
            "",
            " 7",
            "-3",
            "007",
            "1e5",
            "é",
        }
    )
    history_df = materialize(make_df(spark, "id STRING", zip([*ids, None])))
    batch_df = make_df(spark, "id STRING", zip([*ids[::2], "", "é", "unknown", None]))
    assert_rows_equal(
        lookups.filter_by_batch_keys(history_df, batch_df, ["id"]),
        zip({*ids[::2], "", "é"}),
    )


def test_broadcasts_only_within_row_limit(spark, settings, plan_of):
    settings(MANY_PARTITIONS_CONF)
    for row_count, strategy in ((10, "BroadcastHashJoin"), (11, "SortMergeJoin")):
        right_df = broadcast_if_small(spark.range(row_count), max_rows=10)
        assert strategy in plan_of(spark.range(100).join(right_df, "id"))


def test_hot_key_duplicates_are_spread_across_partitions(spark, settings):
    settings(MANY_PARTITIONS_CONF)
    df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    duplicates_df = keyed.find_duplicates(df, ["key"], "id")
    counts = collect_rows(
        duplicates_df.groupBy(F.spark_partition_id(), "first.id").count()
    )
    assert {first_id for _, first_id, _ in counts} == {0} and sum(
        count for *_, count in counts
    ) == 2999
    assert max(count for *_, count in counts) < 1000


def test_row_indexing_and_pagination_across_many_partitions(spark, settings):
    settings(MANY_PARTITIONS_CONF)
    df = spark.range(2500).selectExpr("least(id % 7, 2) AS hot", "id").repartition(5)
    sorted_rows = sorted(collect_rows(df))
    indexed_df = ordering.with_row_index(df, ["hot", "id"], "index")
    assert_rows_equal(
        indexed_df, [(*row, index) for index, row in enumerate(sorted_rows)]
    )
    assert (
        collect_rows(search.fetch_page(df, df.columns, df.columns, 2490, 99))
        == sorted_rows[2490:]
    )
    last_page_df = search.page_bounds(df, ["hot", "id"], 1000).where("page_no = 3")
    assert_rows_equal(last_page_df, [(3, 500, *sorted_rows[2000], *sorted_rows[-1])])


def test_search_supports_deep_pagination(spark):
    df = spark.range(4000).selectExpr("id", "if(id % 2 = 0, 'Even one', NULL) AS text")
    deep_search = search.Search(
        must=[search.Match("text", "EVEN, other")], offset=1500, size=2
    )
    page_df = search.run_searches(df, {"deep": deep_search}, ["id"], ["id"]).drop(
        "search_name"
    )
    assert_rows_equal(page_df, [(3000, 1501, 2000), (3002, 1502, 2000)])


def test_flips_are_counted_across_chunks_for_high_volume_author(
    spark, scorer, settings
):
    settings(MANY_PARTITIONS_CONF)
    text_expr = "CASE WHEN id BETWEEN 300 AND 700 THEN '' WHEN hash(id) > 0 THEN 'joy' ELSE 'fear' END"
    timeline_df = spark.range(1000).selectExpr(
        "id AS post_id",
        "'p' AS project",
        "1L AS author_id",
        "timestamp_seconds(0) AS created_at",
        f"{text_expr} AS text",
    )
    tones = [row.text for row in timeline_df.collect() if row.text]
    profile = authors.author_profiles(timeline_df, scorer).first()
    assert (profile.posts, profile.flips) == (
        1000,
        sum(a != b for a, b in pairwise(tones)),
    )


def test_resolves_deep_thread_and_excludes_long_cycle(spark):
    parent_expr = "CASE WHEN id = 3000 THEN 3999 ELSE id - 1 END AS reply_to_id"
    chain_and_cycle_df = spark.range(4000).selectExpr(
        "'p' AS project", "id AS post_id", parent_expr
    )
    assert_rows_equal(
        resolve_thread_roots(chain_and_cycle_df), [("p", n, 0, n) for n in range(3000)]
    )


def test_searches_scan_text_once_and_pagination_sorts_only_keys(
    stored, plan_of, monkeypatch
):
    keys, sorted_columns = ["post_id", "project"], []
    joy_search = search.Search(must=[search.Match("text", "joy")])
    pages_df = search.run_searches(
        stored, {"all": search.Search(), "joy": joy_search}, keys, keys
    )
    assert "stored_posts" not in plan_of(pages_df)

    def spy_with_row_index(df, *args):
        sorted_columns.append(df.columns)
        return ordering.with_row_index(df, *args)

    monkeypatch.setattr(search, "with_row_index", spy_with_row_index)
    page_df = search.fetch_page(stored, keys, keys, 5, 2)
    assert collect_rows(page_df) == collect_rows(stored.orderBy(keys))[
        5:7
    ] and sorted_columns == [keys]

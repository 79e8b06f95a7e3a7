"""Compare sketches with exact results on the edge-case tables and beyond a sketch's exact range."""

from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from moodmill.queries import reports
from moodmill.reports import estimates
from tests.brute_force.data import EMOTIONS, authors, group_by
from tests.compare import assert_rows_equal, collect_rows


def test_small_daily_author_counts_are_exact(spark, odd_folder, odd):
    valid_posts = (post for post in odd.posts if post.created_at and post.author_id)
    by_day = group_by(valid_posts, lambda post: (post.project, post.created_at.date()))
    expected = []
    for (project, day), posts in by_day.items():
        week = [
            p
            for lag in range(7)
            for p in by_day.get((project, day - timedelta(lag)), [])
        ]
        negative = [post for post in posts if post.net < 0]
        expected.append(
            (project, day, len(posts), *map(authors, (posts, negative, week)))
        )
    assert_rows_equal(reports.approx_daily_authors(spark, odd_folder), expected)


def test_large_daily_author_counts_are_within_tolerance_and_ignore_duplicates(
    spark, scorer
):
    posts = spark.range(120_000).selectExpr(
        "'p' AS project",
        "timestamp_seconds(id % 2 * 86400) AS created_at",
        "id AS author_id",
    )
    posts = posts.withColumn("text", F.lit(None).cast("string"))
    baseline = sorted(
        collect_rows(estimates.daily_authors(posts, scorer).drop("posts"))
    )
    with_duplicates = estimates.daily_authors(
        posts.union(posts).repartition(5), scorer
    ).drop("posts")
    assert baseline[1][2:] == pytest.approx((60_000, 0, 120_000), rel=0.03)
    assert_rows_equal(with_duplicates, baseline)


def test_small_audience_overlap_is_exact(spark, odd_folder, odd):
    by_project = group_by(
        (post for post in odd.stored_posts if post.author_id), "project"
    )
    audiences = {
        name: {post.author_id for post in posts}
        for name, posts in sorted(by_project.items())
    }
    expected = [
        (first, second, len(a | b), len(a & b) / len(a | b))
        for (first, a), (second, b) in combinations(audiences.items(), 2)
    ]
    assert_rows_equal(reports.approx_audience_overlap(spark, odd_folder), expected)


def test_large_audience_overlap_is_within_tolerance(spark):
    first = spark.range(0, 300_000).selectExpr("'a' AS project", "id AS author_id")
    second = spark.range(200_000, 400_000).selectExpr(
        "'b' AS project", "id AS author_id"
    )
    pair = estimates.audience_overlap(first.union(second)).first()
    assert pair.either_authors == pytest.approx(400_000, rel=0.03)
    assert pair.overlap == pytest.approx(0.25, abs=0.02)


def test_intensity_percentiles_are_observed_values_within_rank_error(
    spark, odd_folder, odd
):
    groups = {
        (project, name): values
        for project, posts in group_by(odd.posts, "project").items()
        for name in EMOTIONS
        if (
            values := [
                p.by_name[name] / len(p.terms) for p in posts if p.by_name[name] > 0
            ]
        )
    }
    rows = collect_rows(reports.approx_intensity_percentiles(spark, odd_folder))
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*key, len(values)) for key, values in groups.items()],
    )
    for project, name, size, *percentiles in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            values = groups[project, name]
            assert estimate in values
            assert sum(value < estimate for value in values) / size <= quantile + 0.01
            assert sum(value <= estimate for value in values) / size >= quantile - 0.01


def test_frequent_terms_have_no_false_negatives(spark, odd_folder, odd):
    by_project = group_by(
        reports.approx_frequent_terms(spark, odd_folder).collect(), "project"
    )
    for project, posts in group_by(odd.posts, "project").items():
        counts = Counter(term for post in posts for term in post.terms)
        total, rows = counts.total(), by_project.get(project, [])
        assert {row.term for row in rows} >= {
            t for t in counts if counts[t] >= 0.005 * total
        }
        for row in rows:
            assert counts[row.term] >= 0.004 * total
            assert row[2:] == (counts[row.term], total, row.term in odd.lexicon)


def test_frequent_terms_are_found_when_vocabulary_exceeds_sketch_capacity(
    spark, scorer
):
    text = """CASE WHEN id % 200 = 0 THEN 'joy' WHEN id % 260 = 1 THEN 'rare' ELSE string(id) END"""
    posts = spark.range(200_000).selectExpr("'p' AS project", f"{text} AS text")
    (row,) = estimates.frequent_terms(posts, scorer).collect()
    assert (row.term, row.total_terms, row.in_lexicon) == ("joy", 200_000, True)
    assert row.estimate == pytest.approx(1000, abs=200)

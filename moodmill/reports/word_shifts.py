"""Per-word contributions to emotion score differences between a project and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.emotions import explode_emotions
from moodmill.functions.text import is_english
from moodmill.operators.ordering import top_per_group
from moodmill.operators.scoring import Scorer
from moodmill.session import materialize

MAX_SHIFT_WORDS = 20


def top_shifted_words(
    posts: DataFrame, archive: DataFrame, scorer: Scorer, limit: int = MAX_SHIFT_WORDS
) -> DataFrame:
    """Return the words with the largest shift in score per English post, by project and emotion.

    ``total_shift`` sums the shifts of all words and equals the difference of the two mean scores.
    Both inputs are scanned once and aggregated to counts per lexicon word before comparison.
    """
    collected = posts.where(is_english("lang")).select("project", "text")
    archived = archive.where(is_english("tweet_language")).select(
        F.col("tweet_text").alias("text")
    )
    texts = collected.unionByName(archived, allowMissingColumns=True)
    matches = scorer.with_known_terms(scorer.preprocessor.with_terms(texts), "words")
    # Append a null sentinel to each post's words, so the null count gives the post count.
    word = F.explode(F.array_append("words", F.lit(None).cast("string"))).alias("word")
    counts = materialize(
        matches.select("project", word).groupBy("project", "word").count()
    )

    archive_freq = counts.where("project IS NULL")
    project_freq = counts.where("project IS NOT NULL")
    archive_post_count = archive_freq.where("word IS NULL").agg(F.max("count")).scalar()
    # The collected list is bounded by the lexicon size.
    archive_words = archive_freq.agg(F.collect_list(F.struct("word", "count"))).scalar()
    sizes = project_freq.where("word IS NULL").select(
        "project", "count", archive_post_count
    )
    sizes = sizes.toDF("project", "posts", "archive_posts").dropna()
    baseline = sizes.select(
        "project", F.inline(archive_words).alias("word", "archive_count")
    )
    joined = (
        project_freq.dropna()
        .join(baseline.dropna(), ["project", "word"], "full")
        .fillna(0)
    )

    count, size, archive_count, archive_size = (
        F.col(name).cast("decimal(14, 0)")
        for name in ("count", "posts", "archive_count", "archive_posts")
    )
    # Rank and sum shifts by their numerators so that equal values tie exactly.
    numerator = F.col("excess")
    denominator = (size * archive_size).cast("double")
    group_keys = ["project", "emotion"]
    shifts = (
        scorer.with_word_values(joined.join(sizes, "project"), "word")
        .select("*", explode_emotions(value=F.col))
        .withColumn(
            "excess", (count * archive_size - archive_count * size) * F.col("value")
        )
        .where(numerator != 0)
        .withColumn("total", F.sum(numerator).over(Window.partitionBy(group_keys)))
    )
    return top_per_group(
        shifts, group_keys, [F.abs(numerator).desc(), "word"], limit
    ).select(
        *group_keys,
        "rank",
        "word",
        F.expr("count * value / posts").alias("project_rate"),
        F.expr("archive_count * value / archive_posts").alias("archive_rate"),
        (numerator.cast("double") / denominator).alias("shift"),
        (F.col("total").cast("double") / denominator).alias("total_shift"),
    )

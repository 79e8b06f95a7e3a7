"""Reports on lexicon contents, coverage, score contributions and out-of-vocabulary terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.emotions import EMOTIONS, explode_emotions
from moodmill.functions.text import is_english, primary_language, words
from moodmill.operators.lexicon import is_valid_word, stem_matrix
from moodmill.operators.ordering import top_per_group, with_row_index
from moodmill.operators.scoring import Scorer
from moodmill.reports.posts import word_occurrences


def emotion_summary(entries: DataFrame) -> DataFrame:
    """Count the listed, associated and missing words for each emotion in the lexicon file."""
    valid_entries = entries.where(is_valid_word())
    total_words = valid_entries.agg(F.countDistinct("word")).scalar()
    emotion_counts = valid_entries.groupBy("emotion").agg(
        F.count("*").alias("listed_words"),
        F.count_if(F.col("association") > 0).alias("associated_words"),
    )
    return with_row_index(emotion_counts, ["emotion"], "position").select(
        "emotion",
        F.col("position").cast("int"),
        "listed_words",
        "associated_words",
        (total_words - F.col("listed_words")).alias("missing_words"),
    )


def stemmed_lexicon_scores(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Score each post against a stemmed lexicon, with the unstemmed match count for comparison."""
    stemmed_scorer = Scorer(
        scorer.preprocessor, stem_matrix(scorer.matrix, scorer.preprocessor)
    )
    baseline = scorer.score(posts).withColumnRenamed(
        "matched_terms", "plain_matched_terms"
    )
    return stemmed_scorer.score_terms(baseline).select(
        "project", "post_id", "matched_terms", "plain_matched_terms", *EMOTIONS
    )


def unreachable_words(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Return emotion words altered by preprocessing, with their occurrence counts in the posts."""
    has_emotion = F.exists(F.array(*EMOTIONS), lambda value: value != 0)
    changed_words = (
        scorer.score(scorer.matrix.where(has_emotion).select("word"), "word")
        .where(F.col("term_list") != F.array("word"))
        .withColumn("lowered", F.lower("word"))
    )
    word_counts = (
        posts.select(F.explode(words("text")).alias("lowered"))
        .groupBy("lowered")
        .agg(F.count("*").alias("occurrences"))
    )
    return changed_words.join(word_counts, "lowered", "left").select(
        "word",
        F.array_join("term_list", " ").alias("becomes"),
        ((F.col("terms") == 1) & (F.col("matched_terms") == 1)).alias(
            "hits_other_word"
        ),
        F.zeroifnull("occurrences").alias("occurrences"),
    )


def coverage(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute lexicon coverage of posts and terms per project and language.

    Both levels are computed in one pass: post metrics are counted only on the first term's row.
    """
    post_metrics = {
        "posts": F.lit(1),
        "matched_posts": F.col("matched_terms") > 0,
        "scored_posts": F.greatest(*EMOTIONS) > 0,
        "terms": F.col("terms"),
        "matched_terms": F.col("matched_terms"),
    }
    is_first_term = F.zeroifnull("place") == 0
    term_totals = (
        scorer.score(posts)
        .withColumns(
            {name: value.cast("bigint") for name, value in post_metrics.items()}
        )
        .select(
            "project",
            primary_language("lang").alias("language"),
            "term_list",
            *post_metrics,
        )
        .select(
            "*",
            F.posexplode_outer(F.array_distinct("term_list")).alias("place", "term"),
        )
        .groupBy("project", "language", "term")
        .agg(
            *(
                F.sum(F.when(is_first_term, F.col(name))).alias(name)
                for name in post_metrics
            )
        )
    )
    return (
        scorer.with_word_values(term_totals, "term")
        .groupBy("project", "language")
        .agg(
            *(F.sum(name).alias(name) for name in post_metrics),
            F.count("term").alias("distinct_terms"),
            F.count_if("in_lexicon").alias("distinct_matched"),
        )
        .withColumn("coverage", F.try_divide("matched_terms", "terms"))
    )


def gap_terms(posts: DataFrame, scorer: Scorer, limit: int = 50) -> DataFrame:
    """Return each project's most frequent English out-of-vocabulary terms, excluding stop words."""
    posts_with_unknown_terms = scorer.with_unknown_terms(
        scorer.preprocessor.with_terms(posts.where(is_english("lang"))), "unknown"
    )
    term_counts = (
        posts_with_unknown_terms.withColumn(
            "is_unmatched", F.size("unknown") == F.size("term_list")
        )
        .withColumn("term", F.explode(F.array_distinct("unknown")))
        .groupBy("project", "term")
        .agg(
            F.count("*").alias("posts"),
            F.count_if("is_unmatched").alias("unmatched_posts"),
            F.countDistinct("author_id").alias("authors"),
        )
    )
    flagged_terms = scorer.preprocessor.stop_words.with_value(
        term_counts, "term", "is_stop_word"
    )
    candidates = flagged_terms.where(F.col("is_stop_word").isNull())
    ranked = top_per_group(candidates, ["project"], [F.desc("posts"), "term"], limit)
    return ranked.select(
        "project", "rank", "term", "posts", "unmatched_posts", "authors"
    )


def top_emotion_words(posts: DataFrame, scorer: Scorer, limit: int = 10) -> DataFrame:
    """Return the top contributing words per project and emotion, with their share of the score."""
    word_counts = (
        word_occurrences(posts, scorer)
        .groupBy("project", "word")
        .agg(F.sum("occurrences").alias("occurrences"), F.count("*").alias("posts"))
    )
    # Each window partition is bounded by the size of the lexicon.
    share = F.col("score") / F.sum("score").over(
        Window.partitionBy("project", "emotion")
    )
    scores = (
        scorer.with_word_values(word_counts, "word", F.col("occurrences"))
        .select("project", "word", "posts", explode_emotions(score=F.col))
        .where(F.col("score") > 0)
        .withColumn("share", share)
    )
    ranked = top_per_group(
        scores, ["project", "emotion"], [F.desc("score"), "word"], limit
    )
    return ranked.select(
        "project", "emotion", "rank", "word", "score", "posts", "share"
    )

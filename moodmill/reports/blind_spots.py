"""Reports on how text truncation and negation affect emotion score accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.emotions import EMOTIONS, explode_emotions, polarity, score_sums
from moodmill.functions.text import TOKEN_PATTERN
from moodmill.operators import messages
from moodmill.operators.keyed import last_per_key
from moodmill.operators.scoring import Scorer

# English negation words (in addition to "n't") and the size of their scope in tokens.
NEGATORS = ("not", "no", "nor", "never", "without", "cannot")
NEGATION_WINDOW = 3

_NEGATOR = rf"(?i:(?<![\p{{L}}\p{{N}}_])(?:{'|'.join(NEGATORS)})|(?<=n)['’]t)"
# A negator inside another's scope opens a new scope, so a span extends through the whole chain.
_NEXT_NEGATOR = rf"(?: +{TOKEN_PATTERN}+){{0,{NEGATION_WINDOW - 1}}}? +(?:{TOKEN_PATTERN}+)??{_NEGATOR}(?![\p{{L}}\p{{N}}_])"
_NEGATED_SPAN = (
    rf"{_NEGATOR}((?:{_NEXT_NEGATOR})*+(?: +{TOKEN_PATTERN}){{0,{NEGATION_WINDOW}}})"
)


def truncation_losses(records: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute the scores lost per project by classifying ``text`` instead of ``full_text``.

    The provider truncates long posts and sends the full text in a separate field. Using the
    latest message per ID, this counts ``truncated_posts`` and those whose polarity changes with
    the full text, and sums the score difference (full minus truncated) for each emotion.
    """
    key_cols = ["project", "tweet_id"]
    order_cols = messages.ARRIVAL_ORDER
    posts = messages.parse_records(records).where(messages.has_id())
    latest = last_per_key(
        posts.select(*key_cols, *order_cols, "text", "full_text"), key_cols, order_cols
    )
    truncated_scores = scorer.score(
        latest.where(F.col("full_text").isNotNull())
    ).select(
        "project",
        "full_text",
        F.struct(polarity().alias("polarity"), *EMOTIONS).alias("cut"),
    )
    return (
        scorer.score(truncated_scores, "full_text")
        .groupBy("project")
        .agg(
            F.count("*").alias("truncated_posts"),
            F.count_if(polarity() != F.col("cut.polarity")).alias("polarity_changes"),
            *(F.sum(F.col(name) - F.col("cut")[name]).alias(name) for name in EMOTIONS),
        )
    )


def negated_shares(english_posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute the share of the score from negated words (e.g. "no joy") per project and emotion.

    A negation's scope is the next ``NEGATION_WINDOW`` tokens and ends early at punctuation.
    Tokens in overlapping scopes are counted once.
    """
    negated_spans = F.regexp_extract_all("text", F.lit(_NEGATED_SPAN))
    scored = scorer.score(english_posts).select(
        "project",
        F.array_join(negated_spans, " ").alias("negated"),
        F.struct(*EMOTIONS).alias("all"),
    )
    totals = (
        scorer.score(scored, "negated")
        .groupBy("project")
        .agg(
            *score_sums(),
            *(F.sum(f"all.{name}").alias(f"all_{name}") for name in EMOTIONS),
        )
    )
    emotion_metrics = explode_emotions(
        score=lambda name: F.col(f"all_{name}"), negated_score=F.col
    )
    share = F.try_divide("negated_score", "score")
    return totals.select("project", emotion_metrics).withColumn("negated_share", share)

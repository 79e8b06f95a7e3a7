"""The ten emotion score columns, and the labels and aggregates derived from them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lexicon's two polarities and eight basic emotions, in alphabetical order.
EMOTIONS = (
    "anger",
    "anticipation",
    "disgust",
    "fear",
    "joy",
    "negative",
    "positive",
    "sadness",
    "surprise",
    "trust",
)
BASIC_EMOTIONS = tuple(
    name for name in EMOTIONS if name not in ("negative", "positive")
)
SCORE_COLUMNS = ", ".join(f"{name} BIGINT" for name in EMOTIONS)


def net() -> Column:
    """Return the net sentiment score: positive minus negative."""
    return F.col("positive") - F.col("negative")


def polarity() -> Column:
    """Return ``positive``, ``negative`` or ``neutral`` based on the sign of the net score."""
    return (
        F.when(net() > 0, "positive").when(net() < 0, "negative").otherwise("neutral")
    )


def dominant() -> Column:
    """Return the top-scoring basic emotion (the first on a tie), or ``none`` if none exceeds 0."""
    max_score = F.greatest(*BASIC_EMOTIONS)
    pos = F.array_position(F.array(*BASIC_EMOTIONS), max_score).cast("int")
    return F.when(
        max_score > 0, F.element_at(F.lit(list(BASIC_EMOTIONS)), pos)
    ).otherwise("none")


def dominant_is_tied() -> Column:
    """Check whether another basic emotion has the same score as the dominant one."""
    sorted_scores = F.sort_array(F.array(*BASIC_EMOTIONS), asc=False)
    return (sorted_scores[0] > 0) & (sorted_scores[0] == sorted_scores[1])


def score_sums(weight: Column | None = None) -> list[Column]:
    """Build an optionally weighted sum for each emotion, aliased to the emotion's name."""
    return [
        F.sum(name if weight is None else F.col(name) * weight).alias(name)
        for name in EMOTIONS
    ]


def explode_emotions(**column_builders: Callable[[str], Column]) -> Column:
    """Explode into one row per emotion, with ``emotion`` and one column per keyword argument."""
    return F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(emotion).alias("emotion"),
                    *(
                        builder(emotion).alias(name)
                        for name, builder in column_builders.items()
                    ),
                )
                for emotion in EMOTIONS
            )
        )
    )

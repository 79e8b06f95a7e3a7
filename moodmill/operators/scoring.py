"""Compute emotion scores by summing the lexicon values of a text's terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.columns import evaluate_once
from moodmill.functions.emotions import EMOTIONS
from moodmill.operators.terms import Preprocessor
from moodmill.operators.word_table import MAX_INLINE_WORDS, WordTable


class Scorer:
    """Scores texts against one lexicon matrix, which is loaded and validated on creation.

    Rows are scored independently, so duplicates are allowed and no key is required.
    """

    def __init__(
        self,
        preprocessor: Preprocessor,
        matrix: DataFrame,
        max_inline: int = MAX_INLINE_WORDS,
    ):
        self.preprocessor = preprocessor
        self.matrix = matrix
        self._lexicon = WordTable(
            matrix.withColumn("value", F.array(*EMOTIONS)), max_inline
        )
        WordTable.load(self._lexicon, preprocessor.stop_words, preprocessor.lemmas)

    def score(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Extract ``term_list`` from ``text_col`` and add the columns from ``score_terms``."""
        return self.score_terms(self.preprocessor.with_terms(df, text_col))

    def score_terms(self, df: DataFrame) -> DataFrame:
        """Add the ten emotion scores and the ``terms`` and ``matched_terms`` counts for ``term_list``.

        Repeated terms count each time. A word with all-zero values still counts as a match. Rows
        with no matches score zero.
        """
        matched = self._lexicon.translate(df, F.col("term_list"), "_hits")
        counts = {
            "terms": F.size("term_list").cast("bigint"),
            "matched_terms": F.size("_hits").cast("bigint"),
        }
        scores = {
            name: F.expr(f"aggregate(_hits, 0L, (total, hit) -> total + hit[{index}])")
            for index, name in enumerate(EMOTIONS)
        }
        matched = matched.withColumn("_hits", evaluate_once(F.col("_hits")))
        return matched.withColumns(counts | scores).drop("_hits")

    def with_known_terms(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the ``term_list`` terms found in the lexicon as the array ``output_col``."""
        return self._lexicon.translate(
            df,
            F.col("term_list"),
            output_col,
            lambda term, entry: F.when(entry.isNotNull(), term),
        )

    def with_unknown_terms(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the ``term_list`` terms missing from the lexicon as the array ``output_col``."""
        return self._lexicon.translate(
            df,
            F.col("term_list"),
            output_col,
            lambda term, entry: F.when(entry.isNull(), term),
        )

    def with_word_values(
        self, df: DataFrame, word_col: str, multiplier: Column | int = 1
    ) -> DataFrame:
        """Add ``in_lexicon`` and the ten emotion values for ``word_col``, scaled by ``multiplier``.

        The values are null for words missing from the lexicon.
        """
        entry = F.col("_row")
        values = {
            name: entry[index] * multiplier for index, name in enumerate(EMOTIONS)
        }
        enriched = self._lexicon.with_value(df, word_col, "_row")
        return enriched.withColumns({"in_lexicon": entry.isNotNull(), **values}).drop(
            "_row"
        )

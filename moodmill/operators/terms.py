"""Text preprocessing: tokenisation, stop word removal, stemming and lemmatisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.columns import evaluate_once
from moodmill.functions.porter import stem_all, fill_missing_stems
from moodmill.functions.text import tokens
from moodmill.operators.word_table import MAX_INLINE_WORDS, WordTable


def stop_word_table(
    stop_words: DataFrame, max_inline: int = MAX_INLINE_WORDS
) -> WordTable:
    """Build a lookup table that maps every stop word to true."""
    return WordTable(
        stop_words.select("word", F.lit(True).alias("value")).distinct(), max_inline
    )


def noun_lemmas(lemma_forms: DataFrame) -> DataFrame:
    """Map each noun form (``word``) to its shortest lemma (``value``), with ties broken lexically."""
    return (
        lemma_forms.where(F.col("pos") == "n")
        .groupBy(F.col("surface").alias("word"))
        .agg(F.min_by("lemma", F.struct(F.length("lemma"), "lemma")).alias("value"))
    )


def common_stems(texts: DataFrame, limit: int = MAX_INLINE_WORDS) -> DataFrame:
    """Return the most frequent raw tokens in the ``text`` column and their stems as (word, value)."""
    counts = (
        texts.select(F.explode(tokens("text")).alias("word")).groupBy("word").count()
    )
    top_tokens = counts.orderBy(F.desc("count"), "word").limit(limit)
    return top_tokens.select("word", stem_all("array(word)")[0].alias("value"))


class Preprocessor:
    """Converts texts into terms for lexicon lookup.

    Stop words are removed before lowercasing, so "the" is dropped but "The" is kept. Stems are
    then treated as nouns and replaced by their lemma if the dictionary has one.

    Tokens in ``known_stems`` (the output of ``common_stems``) are looked up instead of stemmed.
    The result is the same. This saves work per row but enlarges the query plan, so it suits large jobs.
    """

    def __init__(
        self,
        stop_words: DataFrame,
        lemma_forms: DataFrame,
        max_inline: int = MAX_INLINE_WORDS,
        known_stems: DataFrame | None = None,
    ):
        self._stems = (
            None if known_stems is None else WordTable(known_stems, max_inline)
        )
        self.stop_words = stop_word_table(stop_words, max_inline)
        self.lemmas = WordTable(noun_lemmas(lemma_forms), max_inline)

    def with_terms(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the terms of ``text_col`` as ``term_list``, preserving order and duplicates."""
        filtered = self.stop_words.translate(
            df,
            tokens(text_col),
            "_kept",
            lambda token, is_stop: F.when(is_stop.isNull(), token),
        )
        return self._with_term_list(filtered, "_kept").drop("_kept")

    def with_term_of(self, df: DataFrame, word_col: str) -> DataFrame:
        """Add the ``term`` for a column of single words, without removing stop words."""
        preprocessed = self._with_term_list(df, f"array({word_col})")
        return preprocessed.withColumn("term", F.col("term_list")[0]).drop("term_list")

    def _with_term_list(self, df: DataFrame, tokens_expr: str) -> DataFrame:
        def to_stem_struct(token: Column, stem: Column) -> Column:
            return F.struct(token.alias("token"), stem.alias("stem"))

        if self._stems:
            df = self._stems.translate(
                df, F.expr(tokens_expr), "term_list", to_stem_struct
            )
        stems = (
            fill_missing_stems("term_list") if self._stems else stem_all(tokens_expr)
        )
        lemmatised = self.lemmas.translate(
            df, stems, "term_list", lambda stem, lemma: F.coalesce(lemma, stem)
        )
        return lemmatised.withColumn("term_list", evaluate_once(F.col("term_list")))

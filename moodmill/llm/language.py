"""Identify a text's language by selecting the byte-level PPM model that compresses it best."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.llm import ppm
from moodmill.llm.arrays import Batches, lengths_to_offsets, chunk_slices, split_batches
from moodmill.llm.frames import utf8_bytes, written
from moodmill.session import temporary_folder

UNDETERMINED = "und"

_BATCH_BYTES = 2 * 10**6
_MAX_PENDING_COUNTS = 2**19
# Sum code lengths in fixed point so that totals do not depend on batch boundaries.
_FIXED_POINT_SCALE = 2**24


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    trees: dict[str, ppm.ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each full text (row) in each language (column)."""
        totals = np.zeros((len(texts), len(self.trees)), np.int64)
        for chunk in chunk_slices(pc.binary_length(texts).to_numpy(), _BATCH_BYTES):
            for ngrams, offsets in ppm.iter_ngrams(texts[chunk], self.order):
                encoded = pa.array(ngrams).dictionary_encode()
                distinct, indices = np.unique(
                    encoded.dictionary.to_numpy(), return_inverse=True
                )
                indices = indices[encoded.indices.to_numpy()]
                for lang_index, tree in enumerate(self.trees.values()):
                    costs = np.rint(
                        tree.code_lengths(distinct.astype(np.int64))
                        * _FIXED_POINT_SCALE
                    )
                    cumulative_costs = lengths_to_offsets(
                        costs.astype(np.int64).take(indices)
                    )
                    totals[chunk, lang_index] += np.diff(cumulative_costs[offsets])
        return totals / _FIXED_POINT_SCALE


def train_language_model(
    docs: DataFrame, order: int = 3, max_nodes: int = 2**21
) -> LanguageModel:
    """Train a PPM model per language on all ``docs`` (text, lang), with up to ``order`` context bytes.

    The model is sent to every task, so its size is capped: ``max_nodes`` is split evenly across
    languages. Larger trees have their rarest nodes pruned and back off to shorter contexts.

    Rows with a null language or no text are skipped. Duplicate rows are each counted, and other
    columns are ignored. Empty input produces a model with no languages.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {ppm.MAX_ORDER}.")
    texts_df = docs.where("lang IS NOT NULL").select(
        F.col("lang").cast("string"), utf8_bytes()
    )
    ngrams_df = texts_df.mapInArrow(
        partial(_count_ngrams, order), "lang STRING, gram BIGINT, times BIGINT"
    )
    suffixes = F.array(
        *(ppm.suffix_node_keys(F.col("gram"), length) for length in range(1, order + 2))
    )
    counts_df = (
        ngrams_df.select("lang", F.explode(suffixes).alias("node"), "times")
        .groupBy("lang", "node")
        .agg(F.sum("times").alias("times"))
    )
    with temporary_folder(docs.sparkSession, "languages") as temp_dir:
        pruned_counts = _prune_counts(written(counts_df, temp_dir), max_nodes).toArrow()
    trees = {}
    for lang in sorted(pruned_counts["lang"].unique().to_pylist()):
        lang_counts = pruned_counts.filter(pc.equal(pruned_counts["lang"], lang))
        trees[lang] = ppm.ContextTree(
            lang_counts["node"].to_numpy(), lang_counts["times"].to_numpy(), order
        )
    return LanguageModel(trees, order)


def detect_language(model: LanguageModel, text_col: str = "text") -> Column:
    """Detect the language of each full text, returning a struct of lang, score and bits_per_byte.

    Selects the language with the shortest code length, breaking ties by name. ``score`` is its
    posterior probability under a uniform prior. If the text is null or has no letters, or the
    model has no languages, the result is ``und`` with score 0 and null bits_per_byte.
    """
    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))

    @F.arrow_udf("lang STRING, score DOUBLE, bits_per_byte DOUBLE")
    def detect_udf(texts: pa.Array, has_letters: pa.Array) -> pa.Array:
        return _detect_batch(model, texts, has_letters.to_numpy(zero_copy_only=False))

    return detect_udf(utf8_bytes(text_col), has_letter)


def _detect_batch(
    model: LanguageModel, texts: pa.Array, has_letter: np.ndarray
) -> pa.Array:
    bits = model.code_lengths(texts) if model.trees else np.zeros((len(texts), 1))
    is_detectable = has_letter & bool(model.trees)
    min_bits = bits.min(axis=1)
    languages = pa.array([UNDETERMINED, *model.trees])
    fields = {
        "lang": languages.take(np.where(is_detectable, bits.argmin(axis=1) + 1, 0)),
        "score": pa.array(
            is_detectable / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        ),
        "bits_per_byte": pa.array(
            min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1),
            mask=~is_detectable,
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _prune_counts(counts_df: DataFrame, max_nodes: int) -> DataFrame:
    """Prune each language at the lowest count threshold that fits its share of ``max_nodes``."""
    max_nodes_per_lang = max_nodes // max(
        counts_df.select("lang").distinct().count(), 1
    )
    cumulative_nodes = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("times"))
    )
    # n bytes yield fewer than sqrt(2 n (order + 1)) distinct counts, so window partitions are small.
    thresholds_df = (
        counts_df.groupBy("lang", "times")
        .count()
        .withColumn("nodes", cumulative_nodes)
        .where(F.col("nodes") <= max_nodes_per_lang)
        .groupBy("lang")
        .agg(F.min("times").alias("floor"))
    )
    # Safe to broadcast: a threshold needs a nonzero node budget, so at most ``max_nodes`` exist.
    return (
        counts_df.join(thresholds_df.hint("broadcast"), "lang")
        .where("times >= floor")
        .drop("floor")
    )


def _count_ngrams(order: int, batches: Batches) -> Batches:
    """Count n-grams by language with map-side aggregation, flushing when the buffer is full."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by(["lang", "gram"], use_threads=False)
        return groups.aggregate([("times", "sum")]).rename_columns(
            ["lang", "gram", "times"]
        )

    pending = []
    for batch in split_batches(batches, "text", 4 * _BATCH_BYTES):
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for ngrams, _ in ppm.iter_ngrams(texts, order):
                ngrams, counts = np.unique(
                    ngrams[ngrams & 0xFF != ppm.START], return_counts=True
                )
                columns = [
                    pa.repeat(lang, len(ngrams)),
                    ngrams.astype(np.int64),
                    counts,
                ]
                pending.append(pa.table(columns, ["lang", "gram", "times"]))
        if sum(map(len, pending)) > 2 * _MAX_PENDING_COUNTS:
            pending = [merge_counts(pending)]
            if len(pending[0]) > _MAX_PENDING_COUNTS:
                yield from pending.pop().to_batches()
    if pending:
        yield from merge_counts(pending).to_batches()

"""Classify text quality using attention pooling over all of a text's passages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.llm import attention
from moodmill.llm.arrays import (
    Batches,
    binary_array,
    lengths_to_offsets,
    flatten_binary,
    list_array,
    chunk_slices,
    split_batches,
)
from moodmill.llm.attention import AttentionModel
from moodmill.llm.frames import utf8_bytes, written
from moodmill.llm.passages import NUM_FEATURES, Passages
from moodmill.session import temporary_folder

THRESHOLD = 0.5

_BATCH_BYTES = 2**21


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 8192,
    max_passages: int = 65536,
    steps: int = 800,
    seed: int = 0,
) -> AttentionModel:
    """Train a binary classifier for ``label_col`` of ``labels`` on ``docs``, joined on doc_id.

    The model is fitted on a random sample of at most ``max_documents`` full documents. If the
    sample exceeds ``max_passages`` passages (under 600 bytes of features each), the longest
    documents are dropped. Sampling and training depend only on the input rows and ``seed``.

    Labels other than 0 and 1, null ids and ids with no matching document are skipped. Null text is
    treated as empty. Duplicate rows are separate examples, even if their labels conflict. Other
    columns are ignored. With no examples, the model scores every text 0.5, which meets ``THRESHOLD``.
    """
    sample_key = F.xxhash64(F.lit(seed), "doc_id").alias("lot")
    sampled_labels_df = (
        labels.select("doc_id", F.col(label_col).try_cast("double").alias("label"))
        .where("label IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_key, "label")
        .limit(max_documents)
    )
    texts_df = docs.select("doc_id", utf8_bytes()).join(
        sampled_labels_df.hint("broadcast"), "doc_id"
    )
    features_df = texts_df.select(sample_key, "label", "text").mapInArrow(
        _extract_features, "lot BIGINT, label DOUBLE, passages BIGINT, features BINARY"
    )
    with temporary_folder(docs.sparkSession, "quality") as temp_dir:
        sample = _collect_shortest_documents(
            written(features_df, temp_dir), max_documents, max_passages
        )
    features = flatten_binary(sample["features"].combine_chunks())[0].reshape(
        -1, NUM_FEATURES
    )
    passage_counts = sample["passages"].to_numpy()
    targets = sample["label"].to_numpy()
    return attention.fit(features, passage_counts, targets, steps, seed)


def score_quality(model: AttentionModel, text_col: str = "text") -> Column:
    """Score each full text, returning a struct of ``score`` and per-passage ``attention`` weights.

    The score is the probability of label 1 and depends only on the text. A null or empty text is
    scored as one empty passage.
    """

    @F.arrow_udf("score DOUBLE, attention ARRAY<FLOAT>")
    def score_udf(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy()
        return pa.concat_arrays(
            [
                _score_batch(model, texts[chunk])
                for chunk in chunk_slices(sizes, _BATCH_BYTES)
            ]
        )

    return score_udf(utf8_bytes(text_col))


def drop_low_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Filter ``docs`` to rows whose text scores at least ``THRESHOLD``, preserving all columns."""
    return docs.where(score_quality(model).score >= THRESHOLD)


def _collect_shortest_documents(
    features_df: DataFrame, max_documents: int, max_passages: int
) -> pa.Table:
    """Collect the shortest documents that fit within both limits, in a deterministic order."""
    keyed_df = features_df.withColumn("tie", F.xxhash64("lot", "label", "features"))
    sort_cols = ["passages", "tie"]
    candidates = (
        keyed_df.select(sort_cols).orderBy(sort_cols).limit(max_documents + 1).collect()
    )
    cumulative_passages = np.cumsum(
        [row.passages for row in candidates[:max_documents]]
    )
    num_selected = int((cumulative_passages <= max_passages).sum())
    if num_selected < len(candidates):
        cutoff_key = [
            F.lit(candidates[num_selected][name]).cast("long").alias(name)
            for name in sort_cols
        ]
        keyed_df = keyed_df.where(F.struct(*sort_cols) < F.struct(*cutoff_key))
    return keyed_df.toArrow().sort_by("tie")


def _extract_features(batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        passages = Passages(batch["text"])
        features = np.concatenate(list(passages.features()), axis=None)
        offsets = lengths_to_offsets(passages.counts) * NUM_FEATURES
        yield (
            batch.drop_columns("text")
            .append_column("passages", pa.array(passages.counts))
            .append_column("features", binary_array(features, offsets))
        )


def _score_batch(model: AttentionModel, texts: pa.Array) -> pa.Array:
    passages = Passages(texts)
    encodings = np.concatenate(
        [model.encode(features) for features in passages.features()]
    )
    scores, weights = model.pool(encodings, passages.counts)
    weights = list_array(
        weights.astype(np.float32), lengths_to_offsets(passages.counts)
    )
    return pa.StructArray.from_arrays(
        [pa.array(scores), weights], ["score", "attention"]
    )

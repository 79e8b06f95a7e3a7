"""Write and read a corpus as compressed token ids.

A token folder contains two Parquet tables, so writes use Spark's commit protocol and any number of
tasks can read it in parallel.

``documents/shard=<n>/`` has one row per document, in ascending id order within and across shards:

- ``doc_id``; ``start``, the total token count of all preceding documents; ``n_tokens``;
- ``payload``, the little-endian rANS words of the document's blocks. A block has at most
  ``block_tokens`` ids;
- ``checkpoints``, one ``CHECKPOINT_DTYPE`` record per block, which allows each block to be decoded
  and verified independently.

``header/`` has one row with the format version and the frequency table shared by all blocks. It is
written last, so a missing header indicates an incomplete write.
"""

from __future__ import annotations

import zlib
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.llm import rans
from moodmill.llm.arrays import (
    Batches,
    binary_array,
    lengths_to_offsets,
    flatten_binary,
    split_batches,
)
from moodmill.llm.frames import utf8_bytes, with_prefix_sum, written
from moodmill.llm.memory import returning_memory
from moodmill.llm.tokenizing import TextEncoder
from moodmill.session import get_shuffle_partitions, temporary_folder

FORMAT_VERSION = 1
CHECKPOINT_DTYPE = np.dtype(
    [
        ("tokens", "<u4"),
        ("words", "<u4"),
        ("crc32", "<u4"),
        ("states", "<u8", rans.LANES),
    ]
)

_DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, start BIGINT, n_tokens BIGINT, checkpoints BINARY, payload BINARY"
)
_HEADER_SCHEMA = "version INT, end_id INT, frequencies BINARY"
# Each row is either a document or a per-task count of a single token.
_TOKENIZED_SCHEMA = (
    "doc_id BIGINT, row_no BIGINT, n_tokens BIGINT, ids BINARY, token INT"
)
_SORT_KEY_DTYPE = np.dtype([("has_id", "i8"), ("id", "i8"), ("row_no", "i8")])
_BATCH_BYTES = 3 * 2**20


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    block_tokens: int = 2048,
    shard_tokens: int = 2**27,
) -> None:
    """Tokenize ``docs`` (doc_id, text) without truncation and write the result to a new ``folder``.

    ``end_id`` is appended to each document, so a null or empty text yields only that id. Invalid
    UTF-8 is replaced with U+FFFD. Every row is written: rows with duplicate ids keep their input
    order, and null ids sort first. Other columns are ignored. Empty input produces a folder that
    reads back as an empty DataFrame.

    Texts are tokenized once and never shuffled. The frequency table is computed over the whole
    corpus, and only the encoded blocks are shuffled into shards of up to roughly ``shard_tokens``
    ids. Each shard is written by a separate task.
    """
    if end_id < 0 or block_tokens < 1 or shard_tokens < 1:
        raise ValueError(
            "end_id must not be negative, and blocks and shards must hold some ids."
        )
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    symbols = max(TextEncoder(definition).vocabulary_size, end_id + 1)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    texts = texts.select(
        "doc_id", F.monotonically_increasing_id().alias("row_no"), utf8_bytes()
    )
    with temporary_folder(spark, "tokens") as temp_dir:
        tokenize = partial(_tokenize, definition, symbols, end_id)
        tokenized = written(texts.mapInArrow(tokenize, _TOKENIZED_SCHEMA), temp_dir)
        counts = _collect_token_counts(tokenized, symbols)
        frequencies = rans.normalise(counts)
        documents = tokenized.where("token IS NULL").withColumns(
            {
                "has_id": F.isnotnull("doc_id").cast("long"),
                "id": F.coalesce("doc_id", F.lit(0)),
            }
        )
        tokens_per_partition = int(counts.sum()) // get_shuffle_partitions(spark) + 1
        keys, starts = _compute_shard_boundaries(
            documents, min(shard_tokens, tokens_per_partition), temp_dir
        )
        encoded = documents.mapInArrow(
            partial(_encode, frequencies, block_tokens, keys, starts),
            f"{_DOCUMENTS_SCHEMA}, row_no BIGINT, shard INT",
        )
        shard_window = Window.partitionBy("shard").orderBy("doc_id", "row_no")
        running_total = F.sum("n_tokens").over(
            shard_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        (
            encoded.repartitionById(max(len(starts), 1), "shard")
            .withColumn("start", F.col("start") + running_total - F.col("n_tokens"))
            .sortWithinPartitions("shard", "doc_id", "row_no")
            .drop("row_no")
            .write.parquet(f"{folder}/documents", partitionBy="shard")
        )
    header = (FORMAT_VERSION, end_id, frequencies.astype("<u4").tobytes())
    header_df = spark.range(1, numPartitions=1).select(*map(F.lit, header))
    header_df.toDF("version", "end_id", "frequencies").write.parquet(f"{folder}/header")


def read_tokens(spark: SparkSession, folder: str, where: str = "true") -> DataFrame:
    """Read the documents in a token folder as (doc_id, start, n_tokens, ids).

    ``ids`` contains little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``.
    ``where`` is a predicate on the other three columns. It is pushed down to the scan, so only
    matching rows are decoded. A checksum mismatch in any decoded block fails the job.
    """
    header = spark.read.schema(_HEADER_SCHEMA).parquet(f"{folder}/header").first()
    if header.version != FORMAT_VERSION:
        raise ValueError(
            f"{folder} has format version {header.version}, not {FORMAT_VERSION}."
        )
    frequencies = np.frombuffer(header.frequencies, "<u4").astype(np.int64)
    encoded = (
        spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{folder}/documents").where(where)
    )
    return encoded.mapInArrow(
        partial(_decode, frequencies),
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
    )


def _collect_token_counts(tokenized: DataFrame, symbols: int) -> np.ndarray:
    """Return the corpus-wide count of each token id, collecting at most one row per id."""
    totals = (
        tokenized.where("token IS NOT NULL").groupBy("token").sum("n_tokens").toArrow()
    )
    counts = np.zeros(symbols, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _compute_shard_boundaries(
    documents: DataFrame, shard_tokens: int, temp_dir: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shard's first sort key and start offset, collecting one row per output file."""
    keys = list(_SORT_KEY_DTYPE.names)
    with_offsets = with_prefix_sum(
        documents.select(*keys, "n_tokens"), "n_tokens", [], keys, temp_dir
    )
    shard = F.expr(f"sum_before DIV {shard_tokens}")
    first_docs = with_offsets.groupBy(shard).agg(
        F.min(F.struct("sum_before", *keys)).alias("first")
    )
    rows = sorted(first_docs.select("first.*").collect())
    return np.array([row[1:] for row in rows], _SORT_KEY_DTYPE), np.array(
        [row[0] for row in rows], np.int64
    )


def _token_id_dtype(symbols: int) -> str:
    return "<u2" if symbols <= 2**16 else "<u4"


@returning_memory
def _tokenize(definition: str, symbols: int, end_id: int, batches: Batches) -> Batches:
    """Yield each document's token ids, then a final batch with this task's token counts."""
    encoder = None
    counts = np.zeros(symbols, np.int64)
    column_names = ["doc_id", "row_no", "n_tokens", "ids", "token"]
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        encoder = encoder or TextEncoder(definition)
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids.astype(_token_id_dtype(symbols)), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        counts += np.bincount(ids, minlength=symbols)
        token_columns = [
            np.diff(offsets),
            binary_array(ids, offsets),
            pa.nulls(len(batch), pa.int32()),
        ]
        yield pa.record_batch(
            [batch["doc_id"], batch["row_no"], *token_columns], column_names
        )
    seen_ids = np.flatnonzero(counts).astype(np.int32)
    null_longs = pa.nulls(len(seen_ids), pa.int64())
    null_binary = pa.nulls(len(seen_ids), pa.binary())
    yield pa.record_batch(
        [null_longs, null_longs, counts[seen_ids], null_binary, seen_ids], column_names
    )


def _checksums(ids: np.ndarray, lengths: np.ndarray) -> list[int]:
    return [
        zlib.crc32(ids[start:end])
        for start, end in pairwise(lengths_to_offsets(lengths).tolist())
    ]


@returning_memory
def _encode(
    frequencies: np.ndarray,
    block_tokens: int,
    shard_keys: np.ndarray,
    shard_starts: np.ndarray,
    batches: Batches,
) -> Batches:
    """Encode documents as blocks and assign shards. At this stage, ``start`` is the shard's offset."""
    coder = rans.Coder(frequencies)
    for batch in split_batches(batches, "ids", _BATCH_BYTES):
        ids = (
            flatten_binary(batch["ids"])[0]
            .view(_token_id_dtype(len(frequencies)))
            .astype("<u4")
        )
        full_blocks, remainder = np.divmod(
            batch["n_tokens"].to_numpy() - 1, block_tokens
        )
        block_offsets = lengths_to_offsets(full_blocks + 1)
        lengths = np.full(block_offsets[-1], block_tokens)
        lengths[block_offsets[1:] - 1] = remainder + 1
        blocks = coder.encode(ids, lengths)
        checkpoints = np.zeros(len(lengths), CHECKPOINT_DTYPE)
        checkpoints["tokens"], checkpoints["words"] = lengths, blocks.word_counts
        checkpoints["crc32"], checkpoints["states"] = (
            _checksums(ids, lengths),
            blocks.states,
        )
        keys = np.rec.fromarrays(
            [batch[name].to_numpy() for name in _SORT_KEY_DTYPE.names], _SORT_KEY_DTYPE
        )
        shard_ids = np.searchsorted(shard_keys, keys, side="right") - 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "start": shard_starts[shard_ids],
                "n_tokens": batch["n_tokens"],
                "checkpoints": binary_array(checkpoints, block_offsets),
                "payload": binary_array(
                    blocks.words, lengths_to_offsets(blocks.word_counts)[block_offsets]
                ),
                "row_no": batch["row_no"],
                "shard": shard_ids.astype(np.int32),
            }
        )


@returning_memory
def _decode(frequencies: np.ndarray, batches: Batches) -> Batches:
    coder = rans.Coder(frequencies)
    for batch in split_batches(batches, "payload", _BATCH_BYTES // 2):
        checkpoints = flatten_binary(batch["checkpoints"])[0].view(CHECKPOINT_DTYPE)
        words = flatten_binary(batch["payload"])[0].view("<u4")
        lengths = checkpoints["tokens"].astype(np.int64)
        ids = coder.decode(
            rans.EncodedBlocks(
                lengths, checkpoints["states"], checkpoints["words"], words
            )
        )
        offsets = lengths_to_offsets(batch["n_tokens"].to_numpy())
        if (
            offsets[-1] != len(ids)
            or _checksums(ids, lengths) != checkpoints["crc32"].tolist()
        ):
            raise ValueError("A block is damaged: its ids don't match its checksum.")
        metadata = batch.select(["doc_id", "start", "n_tokens"])
        yield metadata.append_column("ids", binary_array(ids, offsets))

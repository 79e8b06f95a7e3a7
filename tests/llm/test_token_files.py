"""Tests for tokenization, rANS entropy coding and token file round trips."""

import os
import random
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from moodmill.llm import rans, tokenizing
from moodmill.llm.tables import default_tokenizer
from moodmill.llm.token_files import CHECKPOINT_DTYPE, read_tokens, write_tokens
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose

TEXT_FRAGMENTS = [
    *" \n\t.,'-!<aZ9é\u00a0\u2003\u3000\x1c\x85語😀",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return tokenizing.TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_token_ids_equal(encoders, texts):
    ids, bounds = encoders[0].encode(pa.array([text.encode() for text in texts]))
    expected = [
        encoders[1].encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected


@given(texts=TEXTS)
@settings(deadline=None, max_examples=300)
def test_chunked_encoding_matches_full_text_encoding(both_encoders, texts):
    assert_token_ids_equal(both_encoders, texts)


def test_cache_eviction_does_not_change_token_ids(both_encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_KNOWN_BYTES", 3000)
    for seed in range(6):
        assert_token_ids_equal(
            both_encoders, [generate_prose(random.Random(seed), 200, "de")]
        )


@pytest.mark.parametrize("alphabet", [1, 2, 70_000])
def test_blocks_decode_independently_and_approach_entropy_bound(alphabet):
    lengths = np.array([1, 3, 4, 5, 2000, 17, 30_000])
    symbols = np.random.default_rng(1).zipf(1.3, lengths.sum()) % alphabet
    counts = np.bincount(symbols)
    coder = rans.Coder(rans.normalise(counts))
    blocks = coder.encode(symbols, lengths)
    assert (coder.decode(blocks) == symbols).all()
    words = blocks.words[blocks.word_counts[:-1].sum() :]
    last_block = rans.EncodedBlocks(
        lengths[-1:], blocks.states[-1:], blocks.word_counts[-1:], words
    )
    assert (coder.decode(last_block) == symbols[-30_000:]).all()
    assert (
        32 * len(blocks.words) <= 1.01 * -np.log2(counts[symbols] / len(symbols)).sum()
    )


def test_writes_all_rows_in_doc_id_order(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 30_000),
        *(generate_prose(rng, n, "ru") for n in range(60)),
    ]
    rows = [(rng.randrange(-(2**62), 2**62), text) for text in texts]
    rows += [(None, "no id"), rows[20], rows[20]]
    write_tokens(
        documents(spark, rows), str(tmp_path), default_tokenizer(), 0, 64, 2000
    )

    tokenizer = Tokenizer.from_file(default_tokenizer())
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for _, text in rows
    ]
    expected = [
        (row[0], start, len(doc_tokens), np.array(doc_tokens, "<u4").tobytes())
        for row, doc_tokens, start in zip(
            rows, ids, accumulate(map(len, ids), initial=0)
        )
    ]
    assert collect_rows(read_tokens(spark, str(tmp_path)).orderBy("start")) == expected
    assert (
        collect_rows(read_tokens(spark, str(tmp_path), "doc_id IS NULL"))
        == expected[:1]
    )
    files = sorted(
        tmp_path.glob("documents/*/*.parquet"), key=lambda f: int(f.parent.name[6:])
    )
    stored_offsets = [
        start for file in files for start in pq.read_table(file)["start"].to_pylist()
    ]
    assert len(files) > 3 and stored_offsets == [row[1] for row in expected]
    writer_task_ids = {file.name.split("-")[1] for file in files}
    assert len(writer_task_ids) == len(files)


@pytest.mark.parametrize("damaged", ["crc32", "states"])
def test_detects_corrupted_blocks(spark, tmp_path, damaged):
    docs_df = documents(spark, [generate_prose(random.Random(1), 100)])
    write_tokens(docs_df, str(tmp_path), default_tokenizer())
    (file,) = tmp_path.glob("documents/*/*.parquet")
    columns = pq.ParquetFile(file).read().to_pydict()
    checkpoints = np.frombuffer(columns["checkpoints"][0], CHECKPOINT_DTYPE).copy()
    checkpoints[damaged] ^= 1
    pq.write_table(pa.table(columns | {"checkpoints": [checkpoints.tobytes()]}), file)
    with pytest.raises(PythonException, match="A block is damaged"):
        read_tokens(spark, str(tmp_path)).collect()

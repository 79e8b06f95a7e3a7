"""Tests for the pipeline from raw documents to token files, using a synthetic corpus with known defects."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from moodmill.llm.frames import written
from moodmill.llm.tables import read_table
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_low_quality_text,
    generate_prose,
    write_tables,
)

CLEAN = range(120)
JUNK = range(200, 260)
COPIES = range(300, 310)
LEAKS = range(400, 405)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    texts = {doc_id: generate_prose(rng, 200) for doc_id in CLEAN}
    benchmark_rows = [(doc_id, generate_prose(rng, 20)) for doc_id in LEAKS]
    texts |= {doc_id: generate_low_quality_text(rng, 200) for doc_id in JUNK}
    texts |= {doc_id: texts[doc_id % 3].capitalize() for doc_id in COPIES}
    texts |= {
        doc_id: f"{generate_prose(rng, 100)} {text} {generate_prose(rng, 80)}"
        for doc_id, text in benchmark_rows
    }
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (n, text, "en", f"source {n % 3}", len(text)) for n, text in texts.items()
        ],
        labels=[(doc_id, int(doc_id in CLEAN)) for doc_id in [*CLEAN, *JUNK]],
        benchmark=benchmark_rows,
    )


def test_each_stage_removes_expected_documents(spark, folder):
    docs_df = source_df = read_table(spark, folder, "documents")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == source_df.columns
        docs_df = written(stage(spark, docs_df, folder))
        ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert ids_by_stage[:3] == [[*CLEAN, *COPIES, *LEAKS], [*CLEAN, *LEAKS], [*CLEAN]]
    assert Counter(doc_id % 3 for doc_id in ids_by_stage[3]) == {0: 75, 1: 30, 2: 15}
    assert ids_by_stage[4] == ids_by_stage[3]
    assert_rows_equal(corpus_pipeline.run(spark, folder), collect_rows(docs_df))


@pytest.fixture(scope="module")
def on_odd_rows(spark, folder, in_background):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (50, "twice"), (50, "twice")]
    docs_df = documents(spark, [*rows, (60, generate_prose(random.Random(2), 50_000))])

    def run_stage(name):
        stage = dict(corpus_pipeline.STAGES)[name]
        return (
            docs_df,
            stage(spark, docs_df, folder),
            stage(spark, documents(spark, []), folder),
        )

    return in_background(run_stage)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_handle_edge_cases_and_empty_input(name, on_odd_rows):
    docs_df, result_df, empty_result_df = on_odd_rows[name].result()
    assert empty_result_df.isEmpty() and 60 in {
        row.doc_id for row in result_df.collect()
    }
    if name == "token_output":
        assert result_df.count() == docs_df.count()
    else:
        assert result_df.columns == docs_df.columns and set(
            collect_rows(result_df)
        ) <= set(collect_rows(docs_df))

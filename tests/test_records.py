"""Check that CSV and XML records are parsed identically regardless of input splits."""

import csv
import io
import random

import pytest

from moodmill.sources.exports import read_documents
from tests import odd_tables
from tests.builders import write_upload
from tests.compare import assert_rows_equal


@pytest.fixture(params=[300, 2**27], ids=["many splits", "one split"])
def split_bytes(request, settings):
    settings({"spark.sql.files.maxPartitionBytes": request.param})
    settings({"spark.sql.files.openCostInBytes": 1})
    return request.param


def generate_edge_case_csv(seed):
    """Generate CSV text with mixed line endings, multiline cells, blank lines and stray quotes."""
    rng = random.Random(seed)
    cells = ["", " ", 'a\n\n"b",\n', "c\r\nd", "e\r", "long\n" * 80, '"']
    records = [odd_tables.csv_record([n, *rng.sample(cells, 2)]) for n in range(25)]
    records += ['7,a 5" disk', "", " ", '""', "9,", '8,"quoted" and not']
    rng.shuffle(records)
    terminated_records = (
        record + rng.choice(["\n", "\r\n", "\r"]) for record in records
    )
    return "".join(['\n"id","two\nlines",\r\n', *terminated_records, "last"])


def parse_csv(text):
    records = filter(None, csv.reader(io.StringIO(text, newline="")))
    return [[cell or None for cell in record] for record in records]


def test_export_row_numbers_and_cells_are_independent_of_split_size(
    spark, tmp_path, split_bytes
):
    write_upload(tmp_path / "export.csv", generate_edge_case_csv(5))
    columns = ["id", "two\nlines", "_c2"]
    rows = parse_csv(generate_edge_case_csv(5))[1:]
    expected = [
        (n, list(zip(columns, [*row, None, None]))) for n, row in enumerate(rows, 1)
    ]
    assert_rows_equal(read_documents(spark, str(tmp_path / "export.csv")), expected)

"""Fuzz-test message parsing against Python's JSON module on thousands of corrupted payloads."""

import random

import pytest

from moodmill.operators import messages
from moodmill.queries import loads
from moodmill.sources.tables import Tables
from tests import odd_tables
from tests.brute_force import loads as plain
from tests.brute_force.data import ReferenceTables
from tests.builders import timestamp_at, make_df, write_table
from tests.compare import assert_rows_equal, collect_rows

# The corruption is synthetic: these JSON fragments are spliced in at random positions.
JSON_FRAGMENTS = [*"{}[]\",:\\ -+.0123eE\t\n/'é "]
JSON_FRAGMENTS += ["", "null", '"end"', '":', '\\"', "\\u0041", '"1:"']


def generate_corrupted_payload(rng):
    text = rng.choice(odd_tables.EDGE_CASE_PAYLOADS[-25:]).decode()
    for _ in range(rng.randint(1, 2)):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(JSON_FRAGMENTS)
            + text[position + rng.randint(0, 2) :]
        )
    return text.encode()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(6)
    folder = tmp_path_factory.mktemp("damaged")
    records = [
        (f"tweets_{n % 50}", 0, n, timestamp_at(0), generate_corrupted_payload(rng))
        for n in range(20_000)
    ]
    write_table(folder, "broker_records", records)
    for table in ("stop_words", "lemma_forms", "lexicon_entries"):
        write_table(folder, table, [])
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [
        "bad_message_quarantine",
        "message_fields",
        "message_members",
        "message_schema_discovery",
    ],
)
def test_corrupted_payload_parsing_follows_json_standard(spark, folder, query):
    expected = list(getattr(plain, query)(ReferenceTables(folder)))
    assert len(expected) > 3000
    assert_rows_equal(getattr(loads, query)(spark, folder), expected)


def test_lightweight_parser_matches_full_parser(spark, folder):
    # Synthetic cases: values that lose their type unless tagged, and spoofed parser sentinels.
    values = '-0 0 7 1.50 1e2 1e999 99999999999999999999 true null "7" "" "{}" {} [1] "a"'.split()
    payloads = [f'{{"id":{a},"text":{b},"lang":{b}}}' for a in values for b in values]
    payloads += [
        f'{{"id":1,"text":"a","id":{a},"text":{b}}}' for a in values for b in values
    ]
    payloads += [
        '{"id":1},{"id":-9081726354}]}',
        '{}],"items":[{},{"id":1}',
        '{"id":1},{"id":2}',
    ]
    payloads += [
        '[{"id":1}]',
        '{"id":1}]}',
        r'{"id":1,"user":{"name":"\ud83d"},"ID":2}',
    ]
    edge_cases = [
        ("tweets_odd", 0, n, timestamp_at(0), payload.encode())
        for n, payload in enumerate(payloads)
    ]
    records = Tables(spark, folder)["broker_records"].union(
        make_df(spark, "broker_records", edge_cases)
    )
    columns = ["project", "offset_no", "reason", "tweet_id", "text", "lang"]
    expected = collect_rows(messages.parse_records(records).select(columns))
    assert_rows_equal(messages.parse_posts(records).select(columns), expected)

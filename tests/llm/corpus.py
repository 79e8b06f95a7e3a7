"""Small synthetic test corpora, including deliberately malformed and edge-case texts."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from moodmill.llm.tables import SCHEMAS
from tests.builders import make_arrow_table, make_df

SYLLABLES = {
    "en": "th er an re on ing tion ble wh sh ea ly".split(),
    "de": "sch ein ung ver keit lich pf tz ü ö ß ach".split(),
    "fr": "eau que ment elle aux oi é è ç ier tre ou".split(),
    "ru": "ст но то на ен ов ни ра во ко ы щ".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\x0b\x0c\r",
    "a",
    "Ün\u00a0ï \U0001f600 \u2003x\x00y\x1f",
    "1 2",
]
# Column names that the operators also use for their own columns.
CONFLICTING_COLUMNS = """row_key offset start end spans size copies label score hash window key row lot chunk
    fingerprint text_hash host shard dimension part rank""".split()


def words(rng, count, lang="en"):
    syllables = SYLLABLES[lang]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng, count, lang="en"):
    return " ".join(words(rng, count, lang))


def generate_low_quality_text(rng, count):
    base_words = words(rng, count)
    return rng.choice(
        [
            " ".join(word + rng.choice(["###", "$$$", "***"]) for word in base_words),
            " ".join(word.upper() + "!!" for word in base_words),
            " ".join(base_words[i // 25] for i in range(count)),
        ]
    )


def generate_repetitive_texts(seed, count=60):
    """Generate exact and near duplicates, shared passages at varying offsets, and periodic runs."""
    rng = random.Random(seed)
    passages = [
        words(rng, rng.randint(20, 120), rng.choice(["en", "ru"])) for _ in range(4)
    ]
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(count):
        tokens = []
        for _ in range(rng.randint(1, 3)):
            passage = rng.choice(passages)
            tokens += words(rng, rng.randint(0, 30))
            tokens += passage[rng.randint(0, 9) : len(passage) - rng.randint(0, 9)]
        if rng.random() < 0.2:
            tokens += words(rng, rng.randint(1, 3)) * rng.randint(10, 150)
        if rng.random() < 0.3:
            tokens[rng.randrange(len(tokens))] = "changed"
        texts.append(rng.choice([" ", " ", " ", "\n", " \t"]).join(tokens))
    return texts + rng.sample(texts, 5)


def documents(spark, rows):
    """Build a documents DataFrame with extra columns to expose name collisions.

    Each row is a tuple or a bare text, which gets its index as its id.
    """
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return with_conflicting_columns(
        make_df(spark, SCHEMAS["documents"], rows).repartition(3)
    )


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def write_tables(folder, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_sample_rows(folder, table, *columns):
    arrow_table = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))

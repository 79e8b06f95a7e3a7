"""Input tables, stored in a folder with one Parquet file or subfolder per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from moodmill.operators.lexicon import to_matrix
from moodmill.operators.scoring import Scorer
from moodmill.operators.terms import Preprocessor
from moodmill.sources import files
from moodmill.sources.exports import LEXICON_SCHEMA, read_lexicon

LEXICON_FILE = "lexicon.tsv"

SCHEMAS = {
    "broker_records": """
        topic STRING, partition_no BIGINT, offset_no BIGINT, appended_at TIMESTAMP, payload BINARY
    """,
    "provider_feed": "seq_no BIGINT, received_at TIMESTAMP, body STRING",
    "stored_posts": """
        post_id BIGINT, project STRING, created_at TIMESTAMP, lang STRING, text STRING,
        author_id BIGINT, author_name STRING, reply_to_id BIGINT, repost_of_id BIGINT,
        repost_author_id BIGINT, hashtags ARRAY<STRING>,
        place STRUCT<country_code: STRING, name: STRING>
    """,
    "landing_records": """
        folder STRING, file_name STRING, uploaded_at TIMESTAMP, record_no BIGINT, record_text STRING
    """,
    "archive_rows": """
        row_no BIGINT, tweetid STRING, userid STRING, user_screen_name STRING,
        tweet_language STRING, tweet_text STRING, tweet_time STRING, is_retweet STRING,
        like_count STRING, retweet_count STRING
    """,
    "topic_rows": """
        row_no BIGINT, x BIGINT, tweetid BIGINT, tweet_text STRING, topic INT, topic_weight DOUBLE
    """,
    "project_configs": """
        project STRING, storage STRING, file_type STRING, folder STRING, field_mappings STRING,
        offline_jobs ARRAY<STRING>, search_terms STRING, online_jobs ARRAY<STRING>,
        created_at TIMESTAMP
    """,
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING",
    "track_uploads": "upload_id BIGINT, project STRING, submitted_at TIMESTAMP, tracks STRING",
    "lexicon_entries": LEXICON_SCHEMA,
    "lexicon_edits": f"edit_no BIGINT, {LEXICON_SCHEMA}",
    "stop_words": "word STRING",
    "lemma_forms": "surface STRING, pos STRING, lemma STRING",
}

# Evenly distributed repartition keys for tables that cost far more to parse or score than to read.
_TEXT_TABLES = {
    "broker_records": "offset_no",
    "provider_feed": "seq_no",
    "stored_posts": "post_id",
    "documents": "doc_id",
}
_SMALL_TABLE_BYTES = 2**30


@dataclass(frozen=True)
class Tables:
    """Reads the tables in ``folder`` as batch or streaming DataFrames."""

    spark: SparkSession
    folder: str
    lexicon_file: str | None = None

    def __contains__(self, name: str) -> bool:
        return files.exists(self.spark, self._path(name))

    def __getitem__(self, name: str) -> DataFrame:
        return self._spread(
            self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name)), name
        )

    def stream(
        self, name: str, files_per_batch: int | None = files.FILES_PER_BATCH
    ) -> DataFrame:
        """Stream the table's existing files, followed by new files as they arrive."""
        reader = files.file_stream_reader(self.spark, SCHEMAS[name], files_per_batch)
        return self._spread(reader.parquet(files.to_exact_glob(self._path(name))), name)

    def preprocessor(self, known_stems: DataFrame | None = None) -> Preprocessor:
        """Build a preprocessor from the stop word and lemma tables."""
        return Preprocessor(
            self["stop_words"], self["lemma_forms"], known_stems=known_stems
        )

    def lexicon_entries(self) -> DataFrame:
        """Read the long-format lexicon from its TSV file if there is one, or else its table."""
        default_file = f"{self.folder}/{LEXICON_FILE}"
        if self.lexicon_file or files.exists(self.spark, default_file):
            return read_lexicon(self.spark, self.lexicon_file or default_file)
        return self["lexicon_entries"]

    def scorer(self, known_stems: DataFrame | None = None) -> Scorer:
        """Validate the lexicon and build a scorer from it."""
        return Scorer(self.preprocessor(known_stems), to_matrix(self.lexicon_entries()))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _spread(self, df: DataFrame, name: str) -> DataFrame:
        """Repartition text tables too small to use all cores. Return other tables unchanged."""
        if name not in _TEXT_TABLES:
            return df
        cores = self.spark.sparkContext.defaultParallelism
        is_small = files.is_smaller_than(
            self.spark, self._path(name), cores, _SMALL_TABLE_BYTES
        )
        return df.repartition(cores, _TEXT_TABLES[name]) if is_small else df

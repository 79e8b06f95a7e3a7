"""Extract the main text of web pages using per-host voting on container paths.

Scoring a page in isolation is unreliable: its comments may be longer than its article. Pages from
one host share a few templates, so each page votes for the path of its highest-scoring container,
votes are aggregated by host, and every page is re-extracted using the winning paths. The HTML is
parsed only once; voting and re-extraction are DataFrame operations on the parsed text blocks.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.llm.arrays import Batches, split_batches
from moodmill.llm.frames import extend_schema, utf8_bytes, written
from moodmill.llm.html_containers import Container, read_page
from moodmill.session import broadcast_if_small

MAX_BROADCAST_HOSTS = 200_000

_HOST = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
_BATCH_BYTES = 2**21
_CONTAINER = "STRUCT<path_hash: BIGINT, first: INT, blocks: INT>"
_PARSED = f"blocks ARRAY<STRING>, containers ARRAY<{_CONTAINER}>, own {_CONTAINER}, own_path STRING"


def extract_main_text(
    pages: DataFrame, min_share: float = 0.2, min_votes: int = 2
) -> DataFrame:
    """Extract the article text from ``pages`` (page_id, url, html), one block per line.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. Character references are decoded, and whitespace within a block, including
    ``<br>``, is collapsed to a single space.

    A path wins if it has at least ``min_votes`` votes and ``min_share`` of its host's votes. Each
    page uses its non-empty winning container with the most votes, preferring its own choice on a
    tie. If all its winning containers are empty, the text is empty. If it has no winning
    containers, it falls back to its own choice.

    Returns one row per input row: page_id, url, text, own_path (the path the page voted for) and
    overruled. Null or empty HTML produces empty text and no vote. Pages whose URL is null or has
    no host use their own choice. Duplicate rows each vote, null ids are preserved, other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1.")
    host = F.nullif(F.lower(F.regexp_extract("url", _HOST, 1)), F.lit("")).alias("host")
    html_df = pages.select("page_id", "url", host, utf8_bytes("html"))
    schema = extend_schema(html_df, ["page_id", "url", "host"], _PARSED)
    parsed_df = written(html_df.mapInArrow(_parse_pages, schema))
    winners_df = broadcast_if_small(
        _winning_paths_by_host(parsed_df, min_share, min_votes), MAX_BROADCAST_HOSTS
    )
    chosen = F.col("chosen")
    return (
        parsed_df.join(winners_df, "host", "left")
        .withColumn("chosen", F.coalesce(_best_winning_container(), "own"))
        .select(
            "page_id",
            "url",
            F.array_join(
                F.slice("blocks", chosen.first + 1, chosen.blocks), "\n"
            ).alias("text"),
            "own_path",
            (chosen != F.col("own")).alias("overruled"),
        )
    )


def _winning_paths_by_host(
    parsed_df: DataFrame, min_share: float, min_votes: int
) -> DataFrame:
    """Map each host's winning path hashes to vote counts (at most 1 / ``min_share`` entries)."""
    voting_pages_df = parsed_df.where("host IS NOT NULL AND own.blocks > 0")
    votes_df = voting_pages_df.groupBy("host", "own.path_hash").agg(
        F.count("*").alias("votes")
    )
    host_totals_df = votes_df.groupBy("host").agg(F.sum("votes").alias("turnout"))
    return (
        votes_df.where(F.col("votes") >= min_votes)
        .join(host_totals_df, "host")
        .where(F.col("votes") >= min_share * F.col("turnout"))
        .groupBy("host")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("path_hash", "votes"))).alias(
                "winners"
            )
        )
    )


def _best_winning_container() -> Column:
    def get_votes(container: Column) -> Column:
        return F.try_element_at("winners", container.path_hash)

    def sort_key(container: Column) -> Column:
        is_own = container == F.col("own")
        return F.struct(
            container.blocks > 0, get_votes(container), is_own, container.alias("it")
        )

    candidates = F.filter(
        "containers", lambda container: get_votes(container).isNotNull()
    )
    return F.array_max(F.transform(candidates, sort_key)).it


def _parse_pages(batches: Batches) -> Batches:
    def to_record(container: Container) -> tuple[int, int, int]:
        return container.path_hash, container.first, container.end - container.first

    container_type = pa.struct(
        {"path_hash": pa.int64(), "first": pa.int32(), "blocks": pa.int32()}
    )
    for batch in split_batches(batches, "html", _BATCH_BYTES):
        decoded_pages = (
            html.decode(errors="replace") for html in batch["html"].to_pylist()
        )
        blocks, containers, best_containers = zip(*map(read_page, decoded_pages))
        records = [
            list(map(to_record, page_containers)) for page_containers in containers
        ]
        yield (
            batch.drop_columns("html")
            .append_column("blocks", pa.array(blocks, pa.list_(pa.string())))
            .append_column("containers", pa.array(records, pa.list_(container_type)))
            .append_column(
                "own", pa.array(map(to_record, best_containers), container_type)
            )
            .append_column(
                "own_path", pa.array([container.path for container in best_containers])
            )
        )

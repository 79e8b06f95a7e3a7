"""Boolean keyword search over posts, and sorted pagination for any table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.text import words
from moodmill.operators.ordering import Order, top_per_group, with_row_index
from moodmill.session import broadcast_if_small, materialize


class Match(NamedTuple):
    """A clause that matches if column ``field`` contains any word of ``query``, ignoring case."""

    field: str
    query: str


@dataclass(frozen=True)
class Search:
    """A boolean query with pagination settings.

    A hit matches every ``must`` clause and no ``must_not`` clause. Without a ``must`` clause it
    also has to match at least one ``should`` clause, if there are any.
    """

    must: Sequence[Match] = ()
    must_not: Sequence[Match] = ()
    should: Sequence[Match] = ()
    offset: int = 0
    size: int = 10

    def fields(self) -> set[str]:
        """Return the columns referenced by the clauses."""
        return {clause.field for clause in (*self.must, *self.must_not, *self.should)}

    def condition(self, words_by_field: Mapping[str, Column]) -> Column:
        """Build the search predicate from each field's tokenised words."""

        def matches(clause: Match) -> Column:
            return F.arrays_overlap(
                words_by_field[clause.field], words(F.lit(clause.query))
            )

        predicates = [
            *map(matches, self.must),
            *(~matches(clause) for clause in self.must_not),
        ]
        if self.should and not self.must:
            predicates.append(reduce(or_, map(matches, self.should)))
        return reduce(and_, predicates, F.lit(True))


def run_searches(
    rows: DataFrame, searches: Mapping[str, Search], key: Sequence[str], sort: Order
) -> DataFrame:
    """Return each search's page as ``search_name``, ``rank``, ``total_hits`` and the ``key`` columns.

    ``key`` must include all columns used by ``sort``. Texts are read and tokenised once for all
    searches. Each task shuffles only its partial counts and the keys of its local top hits.
    """
    fields = sorted(set().union(*(search.fields() for search in searches.values())))
    tokenised = rows.withColumns({f"_words_{field}": words(field) for field in fields})
    words_by_field = {field: F.col(f"_words_{field}") for field in fields}
    matched_names = [
        F.when(search.condition(words_by_field), name)
        for name, search in searches.items()
    ]
    search_name = F.explode(F.array_compact(F.array(*matched_names))).alias(
        "search_name"
    )
    hits = materialize(tokenised.select(search_name, *key))
    max_rank = max(search.offset + search.size for search in searches.values())
    page_filters = (
        (F.col("search_name") == name)
        & F.col("rank").between(search.offset + 1, search.offset + search.size)
        for name, search in searches.items()
    )
    pages = top_per_group(hits, ["search_name"], sort, max_rank).where(
        reduce(or_, page_filters)
    )
    totals = hits.groupBy("search_name").agg(F.count("*").alias("total_hits"))
    return pages.join(totals, "search_name").withColumn(
        "rank", F.col("rank").cast("bigint")
    )


def join_full_rows(rows: DataFrame, page: DataFrame, key: Sequence[str]) -> DataFrame:
    """Join a ``page`` of keys back to ``rows`` to get the other columns. The join is null-safe."""
    page_keys = broadcast_if_small(page.withColumn("_key", F.struct(*key)).drop(*key))
    return rows.withColumn("_key", F.struct(*key)).join(page_keys, "_key").drop("_key")


def fetch_page(
    rows: DataFrame, key: Sequence[str], order_by: Order, offset: int, size: int
) -> DataFrame:
    """Return ``size`` rows starting at ``offset``. The cost does not depend on the offset.

    ``key`` must be unique and include all columns used by ``order_by``. Only the keys are sorted.
    """
    indexed = with_row_index(rows.select(*key), order_by, "_index")
    page = indexed.where(F.col("_index").between(offset, offset + size - 1))
    return materialize(join_full_rows(rows, page, key)).orderBy("_index").drop("_index")


def page_bounds(rows: DataFrame, order_by: Sequence[str], size: int) -> DataFrame:
    """Return the ``hits`` count and the first and last ``order_by`` values for each ``page_no``."""
    indexed = with_row_index(rows.select(*order_by), order_by, "_index")
    page_no = F.call_function("div", F.col("_index"), F.lit(size)) + 1
    return indexed.groupBy(page_no.alias("page_no")).agg(
        F.count("*").alias("hits"),
        *(F.min_by(name, "_index").alias(f"first_{name}") for name in order_by),
        *(F.max_by(name, "_index").alias(f"last_{name}") for name in order_by),
    )

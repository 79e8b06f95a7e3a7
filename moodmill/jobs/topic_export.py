"""Load a topic model's export of labelled posts, keyed by column X."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.cells import whole_number
from moodmill.operators.keyed import last_per_key
from moodmill.sources.exports import read_documents
from moodmill.stores.keyed import StoreSpec
from moodmill.stores.workspace import Workspace

MODEL_COLUMNS = ("x", "tweetid", "tweet_text", "topic", "topic_weight")
MODELLED_POSTS = StoreSpec(
    "modelled_posts",
    """x BIGINT, tweetid BIGINT, tweet_text STRING, topic INT, topic_weight DOUBLE,
    other_cells MAP<STRING, STRING>""",
    key=("x",),
)
MISSING_KEY_ROWS = "topic_rows_without_key"
INVALID_TYPE_CELLS = "topic_cells_of_wrong_type"
DEFAULT_EXPORT = "inbox/topics.csv"


def deduplicate_modelled_posts(df: DataFrame) -> DataFrame:
    """Keep the last row per non-null key, drop ``row_no``, and replace NaN weights with null."""
    latest = last_per_key(df.where(F.col("x").isNotNull()), ["x"], ["row_no"]).drop(
        "row_no"
    )
    return latest.withColumn("topic_weight", F.nanvl("topic_weight", F.lit(None)))


def read_modelled_posts(workspace: Workspace) -> DataFrame:
    """Read the stored modelled posts with the columns the topic reports and models expect."""
    return workspace.store(MODELLED_POSTS).read(*MODEL_COLUMNS)


def load_topic_export(df: DataFrame, workspace: Workspace) -> None:
    """Upsert the export's typed rows by key, saving rows with a null key to ``MISSING_KEY_ROWS``."""
    if "other_cells" not in df.columns:
        df = df.withColumn("other_cells", F.create_map().cast("map<string, string>"))
    workspace.store(MODELLED_POSTS).write(deduplicate_modelled_posts(df))
    workspace.save_output(MISSING_KEY_ROWS, df.where(F.col("x").isNull()))


def load_topic_file(path: str | None, workspace: Workspace) -> None:
    """Run ``load_topic_export`` on a CSV file, by default the one in the workspace's inbox.

    The first column is the file's index and is dropped unless it is a model column. All other
    non-model columns are kept as strings in ``other_cells``. A cell that cannot be cast to its
    column's type is stored as null and listed in ``INVALID_TYPE_CELLS``.
    """
    documents = read_documents(workspace.spark, path or workspace.path(DEFAULT_EXPORT))
    cells = F.col("document")
    model_columns = _cast_model_columns(F.col("document"))
    other_cells = F.map_filter(
        cells, lambda name, _: ~name.isin(*model_columns, F.map_keys(cells)[0])
    )
    typed_columns = (
        column.alias(name.lower()) for name, column in model_columns.items()
    )
    load_topic_export(
        documents.select("row_no", *typed_columns, other_cells.alias("other_cells")),
        workspace,
    )

    invalid_cells = F.array(
        *(
            F.when(column.isNull(), cells[name])
            for name, column in model_columns.items()
        )
    )
    entries = F.explode(
        F.map_from_arrays(F.lit(list(model_columns)), invalid_cells)
    ).alias("column_name", "cell")
    workspace.save_output(
        INVALID_TYPE_CELLS, documents.select("row_no", entries).dropna()
    )


def _cast_model_columns(cells: Column) -> dict[str, Column]:
    return {
        "X": whole_number(cells["X"], "bigint"),
        "tweetid": whole_number(cells["tweetid"], "bigint"),
        "tweet_text": cells["tweet_text"],
        "topic": whole_number(cells["topic"], "int"),
        "topic_weight": cells["topic_weight"].try_cast("double"),
    }

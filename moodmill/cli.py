"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.text import is_english
from moodmill.jobs import (
    archive,
    raw_store,
    rescore,
    search_terms,
    topic_export,
    topic_inspection,
)
from moodmill.jobs.store_tables import export_store_tables
from moodmill.jobs.upload_schemas import infer_schemas, typed_uploads
from moodmill.jobs.uploads import read_posts
from moodmill.operators.ordering import Order
from moodmill.operators.scoring import Scorer
from moodmill.operators.search import (
    Match,
    Search,
    fetch_page,
    run_searches,
    join_full_rows,
)
from moodmill.operators.terms import common_stems
from moodmill.operators.tracking import live_collection_projects
from moodmill.plans.live_path import record_outcomes
from moodmill.plans.projects import collect_projects
from moodmill.plans.run_all import OUTCOMES, Deployment, run_projects
from moodmill.queries.catalog import QUERIES
from moodmill.reports.topic_stores import topic_shares
from moodmill.session import build_session, materialize, temporary_folder
from moodmill.sources.broker import Broker, FolderBroker, KafkaBroker, RecordedLogBroker
from moodmill.sources.files import FILES_PER_BATCH
from moodmill.sources.landing import open_landing
from moodmill.sources.tables import Tables
from moodmill.stores.layouts import PROJECT_STORES
from moodmill.stores.workspace import Workspace
from moodmill.streaming import (
    consumers,
    dashboards,
    feeds,
    publisher,
    replies,
    sessions,
    uploads,
)
from moodmill.streaming.ledger import LEDGER
from moodmill.streaming.runner import await_queries

KNOWN_STEMS = "known_stems"


class Context:
    """Job inputs and outputs resolved from the command-line arguments."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.args = args
        self.tables = Tables(spark, args.tables, args.lexicon)
        self.workspace = Workspace(spark, args.workspace)
        self.landing = open_landing(
            spark, args.landing or args.tables, dict(args.storage_root)
        )

    @cached_property
    def broker(self) -> Broker:
        """The Kafka or folder broker, combined with the ``broker_records`` table if it exists."""
        tables = self.tables
        servers = self.args.kafka
        files_per_batch = self.args.files_per_batch
        if servers:
            live = KafkaBroker(tables.spark, servers)
        else:
            live = FolderBroker(self.workspace, files_per_batch)
        return (
            RecordedLogBroker(live, tables, files_per_batch)
            if "broker_records" in tables
            else live
        )

    @cached_property
    def scorer(self) -> Scorer:
        has_stems = self.workspace.has_output(KNOWN_STEMS)
        return self.tables.scorer(
            self.workspace.output(KNOWN_STEMS) if has_stems else None
        )

    @cached_property
    def configs(self) -> DataFrame:
        return search_terms.load_current_configs(
            self.tables["project_configs"], self.workspace
        )

    def feed(self) -> DataFrame:
        """Read the provider feed as a stream with bounded micro-batches."""
        return self.tables.stream("provider_feed", self.args.files_per_batch)

    def subscribers(self) -> Sequence[str] | None:
        """Return the projects to consume for. Brokers without shared streams need them listed."""
        if self.args.projects or self.broker.shares_streams:
            return self.args.projects
        return [
            row.project
            for row in collect_projects(live_collection_projects(self.configs))
        ]

    def posts(self) -> DataFrame:
        """Read the ``stored_posts`` table, or the raw online stores if ``--from-stores`` is set."""
        if self.args.from_stores:
            return raw_store.export_posts(self.workspace)
        return self.tables["stored_posts"]

    def options(self, *names: str) -> dict:
        """Return the named CLI arguments as keyword arguments for a job."""
        return {name: getattr(self.args, name) for name in names}


def run(context: Context) -> None:
    """Run each project's configured jobs on all available input and show the target sizes."""
    tables = context.tables
    deployment = Deployment(
        configs=context.configs,
        scorer=context.scorer,
        feed=context.feed(),
        broker=context.broker,
        records=context.broker,
        landing=context.landing,
        workspace=context.workspace,
        stored_posts=tables["stored_posts"] if "stored_posts" in tables else None,
        files_per_batch=context.args.files_per_batch,
    )
    _show_and_save(
        context, "target_sizes", run_projects(deployment, context.args.projects)
    )
    if (
        failed_count := context.workspace.output(OUTCOMES)
        .where("status = 'failed'")
        .count()
    ):
        raise SystemExit(f"{failed_count} jobs failed; see the output '{OUTCOMES}'.")


def publish(context: Context) -> None:
    """Publish the provider's messages that match a project's search terms to its topic."""
    inputs = context.feed(), context.configs, context.broker
    options = context.options("projects", "extra_terms")
    if context.args.test:
        publisher.publish_test_messages(*inputs, **options).groupBy(
            "topic"
        ).count().show()
        return
    interval = context.args.every
    await_queries(
        publisher.start_publisher(*inputs, context.workspace, every=interval, **options)
    )
    publisher.get_delivery_counts(context.workspace).show()


def load_raw(context: Context) -> None:
    """Insert broker messages into the raw online stores."""
    options = {"projects": context.subscribers(), "every": context.args.every}
    await_queries(
        consumers.start_raw_loader(context.broker, context.workspace, **options)
    )


def classify(context: Context) -> None:
    """Score broker messages and write them to the emotions stores."""
    options = {"projects": context.subscribers(), "every": context.args.every}
    broker, scorer = context.broker, context.scorer
    await_queries(
        consumers.start_classifier(broker, scorer, context.workspace, **options)
    )


def classify_uploads(context: Context) -> None:
    """Score uploaded CSV files and write them to the raw offline and emotions stores."""
    inputs = context.landing, context.configs, context.scorer
    options = context.options("projects", "every", "files_per_batch")
    await_queries(uploads.start_classifier(*inputs, context.workspace, **options))


def load_uploads(context: Context) -> None:
    """Upsert uploaded CSV files into the raw offline stores as typed rows, without scoring."""
    inputs = context.landing, context.configs
    options = context.options("projects", "every", "files_per_batch")
    await_queries(uploads.start_raw_loader(*inputs, context.workspace, **options))


def load_topic_uploads(context: Context) -> None:
    """Upsert uploaded CSV files of topic-modelled posts into the topic stores."""
    inputs = context.landing, context.configs
    options = context.options("projects", "every", "files_per_batch")
    await_queries(uploads.start_topic_loader(*inputs, context.workspace, **options))


def load_backlog(context: Context) -> None:
    """Load all pending uploads, oldest first, and record each file's inserts and updates."""
    inputs = context.landing, context.configs, context.workspace
    options = context.options("projects", "files_per_batch")
    _show_and_save(
        context, "upload_ledger", uploads.work_off_backlog(*inputs, **options)
    )


def update_dashboards(context: Context) -> None:
    """Update the change feeds and all live dashboards."""
    records = context.broker.stream()
    workspace = context.workspace
    interval = context.args.every
    feed_queries = [
        feeds.start_live_posts(records, context.scorer, workspace, every=interval),
        feeds.start_latest_scores(records, context.scorer, workspace, every=interval),
        feeds.start_arrivals(records, workspace, every=interval),
    ]
    if interval is None:
        await_queries(*feed_queries)
    downstream_jobs = (
        dashboards.start_hourly_emotions,
        dashboards.start_negativity_alerts,
        dashboards.start_hourly_hashtags,
        dashboards.start_project_totals,
        dashboards.start_ingest_health,
        sessions.start_author_sessions,
        replies.start_reply_pairs,
    )
    await_queries(
        *feed_queries, *(start(workspace, every=interval) for start in downstream_jobs)
    )


def trace_messages(context: Context) -> None:
    """Record both consumers' outcomes for each message on the workspace's folder-backed topics."""
    record_outcomes(FolderBroker(context.workspace), context.workspace).show()


def import_posts(context: Context) -> None:
    """Seed the raw online stores from the stored posts table."""
    raw_store.import_posts(context.tables["stored_posts"], context.workspace)


def export_posts(context: Context) -> None:
    """Export the raw online stores as a posts table for reporting."""
    _show_and_save(context, "stored_posts", raw_store.export_posts(context.workspace))


def learn_stems(context: Context) -> None:
    """Precompute stems of the most frequent tokens as a lookup table for large batches."""
    _show_and_save(context, KNOWN_STEMS, common_stems(context.posts()))


def rescore_posts(context: Context) -> None:
    """Rescore all English posts, either per project or with all raw stores merged into one."""
    if context.args.with_archive:
        rescore.rescore_raw_stores(context.scorer, context.workspace).show()
    else:
        rescore.rescore_english(context.posts(), context.scorer, context.workspace)


def update_lexicon(context: Context) -> None:
    """Apply lexicon edits and rewrite the posts whose scores change."""
    posts = context.posts()
    edits = context.tables["lexicon_edits"]
    rescore.update_lexicon(posts, edits, context.scorer, context.workspace).show()


def load_archive(context: Context) -> None:
    """Load a historical CSV export into a raw offline store."""
    options = context.options("project", "id_column", "trial_rows")
    archive.load_archive_file(
        context.args.file, context.workspace, **options
    ).refused_rows.show()


def load_topics(context: Context) -> None:
    """Upsert one CSV export of topic-modelled posts."""
    topic_export.load_topic_file(context.args.export, context.workspace)


def report_topics(context: Context) -> None:
    """Report each topic's share and emotion scores for every topic store."""
    _show_and_save(
        context, "topic_shares", topic_shares(context.workspace, context.scorer)
    )


def add_terms(context: Context) -> None:
    """Add the uploaded search terms to the project configurations."""
    search_terms.append_terms(
        context.configs, context.tables["track_uploads"], context.workspace
    )


def inspect_topics(context: Context) -> None:
    """Sample the topics, quarantine bad records and show the message schemas."""
    workspace = context.workspace
    sample = context.broker.first_records(topic_inspection.SAMPLE_SIZE)
    records = sample if context.args.sample_only else context.broker.read()
    topic_inspection.sample_topics(sample, workspace)
    topic_inspection.quarantine_bad_records(records, workspace)
    topic_inspection.discover_schemas(records, workspace).show()


def read_uploads(context: Context) -> None:
    """Save the schemas of the CSV uploads, and the ids and texts of uploads in any format."""
    inputs = context.landing, context.configs, context.workspace
    infer_schemas(*inputs)
    _show_and_save(context, "uploaded_posts", read_posts(*inputs))


def export_uploads(context: Context) -> None:
    """Export a project's raw offline store as a typed table using its saved schema."""
    project = context.args.project
    _show_and_save(
        context, f"uploads_{project}", typed_uploads(context.workspace, project)
    )


def apply_deletes(context: Context) -> None:
    """Rewrite the raw online stores, removing posts referenced by delete notices."""
    raw_store.apply_delete_notices(context.broker.read(), context.workspace).show()


def compact(context: Context) -> None:
    """Remove superseded versions from the stores and compact the feed and dashboard logs."""
    for layout in (*PROJECT_STORES, LEDGER, sessions.AUTHOR_SLOTS, replies.REPLY_PAIRS):
        context.workspace.store(layout).compact()
    feeds.compact(context.workspace)
    dashboards.compact(context.workspace)


def search(context: Context) -> None:
    """Run a boolean keyword search on the stored posts and save one page of results."""
    request = Search(**context.options("must", "must_not", "should", "offset", "size"))
    posts, (key, order) = context.posts(), _get_post_ordering(context)
    hits = run_searches(posts, {"search": request}, key, order).drop("search_name")
    _show_and_save(
        context, "search", materialize(join_full_rows(posts, hits, key)).orderBy("rank")
    )


def page(context: Context) -> None:
    """Save one page of the stored English posts, at any offset."""
    english_posts = context.posts().where(is_english("lang"))
    pagination = context.options("offset", "size")
    _show_and_save(
        context,
        "page",
        fetch_page(english_posts, *_get_post_ordering(context), **pagination),
    )


def query(context: Context) -> None:
    """Run a named query on the tables, or on the loaded stores, and save its result."""
    name, tables = context.args.name, context.tables
    with temporary_folder(tables.spark, "tables") as temp_dir:
        if context.args.from_stores:
            tables = export_store_tables(tables, context.workspace, temp_dir)
        _show_and_save(context, name, QUERIES[name](tables.spark, tables.folder))


def _get_post_ordering(context: Context) -> tuple[list[str], Order]:
    key_cols = dict.fromkeys(
        [*(name for name, _ in context.args.sort), "post_id", "project"]
    )
    sort_cols = (
        F.desc(name) if direction == "desc" else name
        for name, direction in context.args.sort
    )
    return list(key_cols), [*sort_cols, "post_id", "project"]


def _show_and_save(context: Context, name: str, df: DataFrame) -> None:
    context.workspace.save_output(name, df).show()
    print(f"Saved in {context.workspace.latest_output_path(name)}")


def _pair(text: str) -> tuple[str, str]:
    key, _, value = text.partition("=")
    return key, value


_KEY_VALUE_OPTIONS = {"type": _pair, "action": "append", "default": []}
_MATCH_CLAUSE_OPTIONS = {
    **_KEY_VALUE_OPTIONS,
    "type": lambda text: Match(*_pair(text)),
    "metavar": "FIELD=WORDS",
}
_ARGUMENTS = {
    "--project": {
        "dest": "projects",
        "action": "append",
        "help": "repeatable; default: all",
    },
    "--every": {"help": "keep running, with a batch per interval such as '1 minute'"},
    "--files-per-batch": {
        "type": int,
        "default": FILES_PER_BATCH,
        "help": "default: %(default)s",
    },
    "--files-per-turn": {"dest": "files_per_batch", "type": int, "default": 1},
    "--from-stores": {
        "action": "store_true",
        "help": "read what the loaders wrote, not tables",
    },
    "--sample-only": {
        "action": "store_true",
        "help": "read only each partition's first records",
    },
    "--terms": {
        "dest": "extra_terms",
        "help": "further search terms, separated by commas",
    },
    "--test": {
        "action": "store_true",
        "help": "publish ten messages to a test topic and stop",
    },
    "--with-archive": {
        "action": "store_true",
        "help": "merge all raw stores into one store",
    },
    "--into": {
        "dest": "project",
        "default": archive.ARCHIVE_PROJECT,
        "help": "the project",
    },
    "--id-column": {"default": archive.ID_COLUMN},
    "--trial-rows": {"type": int, "help": "load only the first rows"},
    "--export": {"help": f"default: {topic_export.DEFAULT_EXPORT} in the workspace"},
    "--must": _MATCH_CLAUSE_OPTIONS,
    "--must-not": _MATCH_CLAUSE_OPTIONS,
    "--should": _MATCH_CLAUSE_OPTIONS,
    "--sort": {**_KEY_VALUE_OPTIONS, "metavar": "COLUMN[=desc]"},
    "--offset": {"type": int, "default": 0},
    "--size": {"type": int, "default": 10},
    "project": {},
    "file": {"help": "a CSV file with a header"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}
_STREAMING_ARGUMENTS = ["--every", "--files-per-batch"]
_COMMANDS = {
    run: ["--project", "--files-per-batch"],
    publish: ["--project", *_STREAMING_ARGUMENTS, "--terms", "--test"],
    load_raw: ["--project", *_STREAMING_ARGUMENTS],
    classify: ["--project", *_STREAMING_ARGUMENTS],
    classify_uploads: ["--project", *_STREAMING_ARGUMENTS],
    load_uploads: ["--project", *_STREAMING_ARGUMENTS],
    load_topic_uploads: ["--project", *_STREAMING_ARGUMENTS],
    load_backlog: ["--project", "--files-per-turn"],
    update_dashboards: _STREAMING_ARGUMENTS,
    trace_messages: [],
    import_posts: [],
    export_posts: [],
    learn_stems: ["--from-stores"],
    rescore_posts: ["--from-stores", "--with-archive"],
    update_lexicon: ["--from-stores"],
    load_archive: ["file", "--into", "--id-column", "--trial-rows"],
    load_topics: ["--export"],
    report_topics: [],
    add_terms: [],
    inspect_topics: ["--sample-only"],
    read_uploads: [],
    export_uploads: ["project"],
    apply_deletes: [],
    compact: [],
    search: [
        "--from-stores",
        "--must",
        "--must-not",
        "--should",
        "--sort",
        "--offset",
        "--size",
    ],
    page: ["--from-stores", "--sort", "--offset", "--size"],
    query: ["name", "--from-stores"],
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        "moodmill", description="Emotion analytics for social posts."
    )
    parser.add_argument("--tables", required=True, help="folder of the input tables")
    parser.add_argument(
        "--workspace", required=True, help="folder for stores and outputs"
    )
    parser.add_argument(
        "--lexicon", help="tab-separated lexicon file, instead of the table"
    )
    parser.add_argument(
        "--landing", help="root of the landing folders; default: --tables"
    )
    parser.add_argument(
        "--storage-root",
        metavar="KIND=ROOT",
        help="as AWS=s3a://bucket",
        **_KEY_VALUE_OPTIONS,
    )
    parser.add_argument(
        "--kafka", metavar="SERVERS", help="default: topics in the workspace"
    )
    parser.add_argument(
        "--conf", metavar="NAME=VALUE", help="a Spark setting", **_KEY_VALUE_OPTIONS
    )
    parser.set_defaults(files_per_batch=FILES_PER_BATCH)
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("moodmill").setLevel(logging.INFO)
    args.command(Context(spark or build_session("moodmill", dict(args.conf)), args))

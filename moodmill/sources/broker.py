"""Message brokers backed by Kafka or a folder.

Producers publish *messages*: (topic, key, seq_no, appended_at, payload). Consumers read
*records*: (topic, partition_no, offset_no, appended_at, payload). Messages with the same key go to
the same partition, where they are ordered by ``FEED_ORDER``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.operators.lookups import filter_by_batch_keys
from moodmill.operators.messages import TOPIC_PREFIX, is_project_topic
from moodmill.operators.ordering import with_row_index
from moodmill.sources.files import FILES_PER_BATCH
from moodmill.sources.tables import SCHEMAS, Tables
from moodmill.stores.log import AppendLog
from moodmill.stores.workspace import Workspace

FEED_ORDER = ("appended_at", "seq_no")
FOLDER_PARTITIONS = 16

Offsets = Mapping[str, Mapping[int, int]]


class Broker(Protocol):
    """Broker interface for producers and consumers."""

    # Whether a multi-topic stream can later resume with a subset of its topics.
    shares_streams: bool

    def read(self) -> DataFrame:
        """Read all records currently in the topics."""

    def first_records(self, count: int) -> DataFrame:
        """Read at least the first ``count`` records of each partition."""

    def stream(self, projects: Sequence[str] | None = None) -> DataFrame:
        """Stream the topics of ``projects`` (default: all) from the earliest offset."""

    def publish(self, messages: DataFrame) -> None:
        """Append cached ``messages`` to their topics."""


class FolderBroker:
    """Stores topics as workspace folders. Each ``seq_no`` is written exactly once per topic."""

    shares_streams = True

    def __init__(self, workspace: Workspace, files_per_batch: int = FILES_PER_BATCH):
        path = workspace.path("topics")
        schema = f"{SCHEMAS['broker_records']}, seq_no BIGINT"
        self._log = AppendLog(
            workspace.spark, path, schema, "topic", probed=("seq_no",)
        )
        self._files_per_batch = files_per_batch

    def published(self) -> DataFrame:
        """Return all records, including the ``seq_no`` they were published with."""
        return self._log.read()

    def read(self) -> DataFrame:
        return self.published().drop("seq_no")

    def first_records(self, count: int) -> DataFrame:
        return self.read()

    def stream(self, projects: Sequence[str] | None = None) -> DataFrame:
        records = self._log.stream(self._files_per_batch).drop("seq_no")
        return records.where(is_project_topic(projects))

    def publish(self, messages: DataFrame) -> None:
        """Append the messages that have not been published yet.

        Offsets are global across topics. Each write ID is prefixed with the next available offset.
        """
        keys = ["topic", "seq_no"]
        existing = filter_by_batch_keys(self.published().select(keys), messages, keys)
        new_df = with_row_index(
            messages.join(existing, keys, "left_anti"), FEED_ORDER, "offset_no"
        )
        if count := new_df.count():
            start = max(
                (int(name.partition("-")[0]) for name in self._log.write_ids()),
                default=0,
            )
            metadata = {
                "partition_no": F.pmod(F.xxhash64("key"), F.lit(FOLDER_PARTITIONS)),
                "offset_no": F.col("offset_no") + start,
            }
            self._log.append(
                new_df.withColumns(metadata), f"{start + count}-{uuid.uuid4().hex}"
            )


@dataclass(frozen=True)
class RecordedLogBroker:
    """Broker wrapper that unions every read with the ``broker_records`` table."""

    broker: Broker
    tables: Tables
    files_per_batch: int = FILES_PER_BATCH

    @property
    def shares_streams(self) -> bool:
        return self.broker.shares_streams

    def read(self) -> DataFrame:
        return self.broker.read().unionByName(self.tables["broker_records"])

    def first_records(self, count: int) -> DataFrame:
        return self.broker.first_records(count).unionByName(
            self.tables["broker_records"]
        )

    def stream(self, projects: Sequence[str] | None = None) -> DataFrame:
        recorded = self.tables.stream("broker_records", self.files_per_batch)
        return self.broker.stream(projects).unionByName(
            recorded.where(is_project_topic(projects))
        )

    def publish(self, messages: DataFrame) -> None:
        self.broker.publish(messages)


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to broker records."""
    return kafka_df.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("appended_at"),
        F.col("value").alias("payload"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink rows. Preserving order requires a single producer per key."""
    sorted_messages = messages.repartition("topic", "key").sortWithinPartitions(
        *FEED_ORDER
    )
    return sorted_messages.select("topic", "key", F.col("payload").alias("value"))


@dataclass(frozen=True)
class KafkaBroker:
    """Kafka-backed broker. Requires Spark's Kafka connector on the classpath.

    Kafka assigns partitions and offsets. A retried batch may be written twice, and the consumers'
    keyed stores deduplicate it. Spark treats removing a topic from a subscription as data loss, so
    each named project gets its own stream.
    """

    spark: SparkSession
    servers: str
    records_per_batch: int = 10_000_000

    shares_streams = False

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self.subscription()).load()
        )

    def first_records(self, count: int) -> DataFrame:
        options = self.sample_options(*self._offset_ranges(), count)
        return from_kafka(self.spark.read.format("kafka").options(**options).load())

    def stream(self, projects: Sequence[str] | None = None) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.subscription(projects)
        )
        return from_kafka(
            reader.option("maxOffsetsPerTrigger", self.records_per_batch).load()
        )

    def publish(self, messages: DataFrame) -> None:
        # Without idempotence, producer retries could reorder messages.
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.enable.idempotence": "true",
        }
        to_kafka(messages).write.format("kafka").options(**options).save()

    def subscription(self, projects: Sequence[str] | None = None) -> dict[str, str]:
        """Return reader options that subscribe to the topics of ``projects`` (default: all)."""
        topic_options = {"subscribePattern": f"{TOPIC_PREFIX}.*"}
        if projects is not None:
            topic_options = {
                "subscribe": ",".join(TOPIC_PREFIX + project for project in projects)
            }
        return topic_options | {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": "earliest",
            # Split skewed Kafka partitions across multiple tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }

    def sample_options(
        self, earliest: Offsets, latest: Offsets, count: int
    ) -> dict[str, str]:
        """Return reader options that limit each partition to ``count`` records."""
        end_offsets = {
            topic: {
                part: min(start + count, latest[topic][part])
                for part, start in starts.items()
            }
            for topic, starts in earliest.items()
        }
        return self.subscription() | {"endingOffsets": json.dumps(end_offsets)}

    def _offset_ranges(self) -> tuple[Offsets, Offsets]:
        """Fetch the beginning and end offsets of each project topic partition from Kafka."""
        jvm = self.spark._jvm
        kafka = self.spark._jvm.org.apache.kafka
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        consumer = kafka.clients.consumer.KafkaConsumer(
            {"bootstrap.servers": self.servers}, deserializer, deserializer
        )
        try:
            partitions = jvm.java.util.ArrayList()
            for topic, partition_infos in consumer.listTopics().items():
                for partition_info in (
                    partition_infos if topic.startswith(TOPIC_PREFIX) else []
                ):
                    partitions.add(
                        kafka.common.TopicPartition(topic, partition_info.partition())
                    )
            ranges = {}, {}
            for offsets, fetch in zip(
                ranges, (consumer.beginningOffsets, consumer.endOffsets)
            ):
                for partition, offset in fetch(partitions).items():
                    offsets.setdefault(partition.topic(), {})[
                        partition.partition()
                    ] = offset
            return ranges
        finally:
            consumer.close()

"""Queries that run iterative algorithms and machine learning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.jobs.topic_export import deduplicate_modelled_posts
from moodmill.models import classifiers, influence, mood_clusters
from moodmill.models.propagation import propagate_polarity
from moodmill.models.similar_terms import suggest_terms
from moodmill.models.topic_discovery import discover_topics
from moodmill.sources.tables import Tables
from moodmill.stores.workspace import Workspace


def author_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank authors by PageRank over reposts, separately for negative and positive posts."""
    tables = Tables(spark, folder)
    return influence.page_rank(
        influence.build_repost_edges(tables["stored_posts"], tables.scorer())
    )


def lexicon_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a polarity for words missing from the lexicon."""
    tables = Tables(spark, folder)
    return propagate_polarity(tables["stored_posts"], tables.scorer())


def topic_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict topics for the held-out and unlabelled rows of the topic store."""
    tables = Tables(spark, folder)
    modelled_df = deduplicate_modelled_posts(tables["topic_rows"])
    return classifiers.classify_topics(
        modelled_df, tables.preprocessor(), Workspace.scratch(spark)
    )


def stored_post_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and reload the topic classifier, then predict a topic for every stored post."""
    tables = Tables(spark, folder)
    preprocessor = tables.preprocessor()
    workspace = Workspace.scratch(spark)
    classifiers.classify_topics(
        deduplicate_modelled_posts(tables["topic_rows"]), preprocessor, workspace
    )
    model = classifiers.load_model(workspace, classifiers.TOPIC_MODEL)
    return classifiers.predict_topics(tables["stored_posts"], preprocessor, model)


def polarity_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each held-out or unmatched post is positive."""
    tables = Tables(spark, folder)
    workspace = Workspace.scratch(spark)
    return classifiers.classify_polarity(
        tables["stored_posts"], tables.scorer(), workspace
    )


def author_mood_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster authors into eight segments by the emotion distribution of their posts."""
    tables = Tables(spark, folder)
    profiles_df = mood_clusters.build_mood_profiles(
        tables["stored_posts"], tables.scorer()
    )
    return mood_clusters.cluster_authors(profiles_df, Workspace.scratch(spark))


def topic_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Discover twelve topics in the text of the modelled posts with an unsupervised model."""
    tables = Tables(spark, folder)
    modelled_df = deduplicate_modelled_posts(tables["topic_rows"])
    return discover_topics(modelled_df, tables.preprocessor(), Workspace.scratch(spark))


def similar_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest terms that appear in similar contexts to each project's search terms."""
    tables = Tables(spark, folder)
    posts_df = tables["stored_posts"]
    configs_df = tables["project_configs"]
    return suggest_terms(
        posts_df, configs_df, tables.preprocessor(), Workspace.scratch(spark)
    )

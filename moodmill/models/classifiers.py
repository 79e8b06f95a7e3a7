"""Naive Bayes classifiers that generalize the external model's topics and the lexicon's polarities.

Training is a single aggregation of term counts per label, so it is exact, deterministic and linear
in the input size. Complement Naive Bayes (Rennie et al., 2003) scores each label using the counts
of all other labels, which prevents unused features from biasing it towards the majority classes.
Every fifth row by id is held out for evaluation.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.emotions import net
from moodmill.functions.text import is_english
from moodmill.operators.scoring import Scorer
from moodmill.operators.terms import Preprocessor
from moodmill.session import checkpoint
from moodmill.stores.workspace import Workspace

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5
SMOOTHING = 1.0
# Terms are hashed to a fixed number of features, regardless of the input size.
NUM_FEATURES = 2**16
TOPIC_MODEL = "topic_model"
POLARITY_MODEL = "polarity_model"


def metrics_output_name(model_name: str) -> str:
    """Return the name of the output that stores a model's holdout metrics as (metric, value)."""
    return f"{model_name}_quality"


def train_classifier(
    train_df: DataFrame, num_features: int = NUM_FEATURES
) -> PipelineModel:
    """Fit a pipeline that predicts ``label`` from ``term_list`` into the ``predicted`` column."""
    indexer = StringIndexer(
        inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(train_df)
    stages = [
        HashingTF(numFeatures=num_features, inputCol="term_list", outputCol="features"),
        NaiveBayes(labelCol="class", smoothing=SMOOTHING, modelType="complement"),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer_model.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer_model.transform(train_df))


def load_model(workspace: Workspace, name: str) -> PipelineModel:
    """Load the latest model saved under ``name``."""
    return PipelineModel.load(workspace.latest_output_path(name))


def classify_topics(
    topics_df: DataFrame,
    preprocessor: Preprocessor,
    workspace: Workspace,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Train on the terms of labelled rows and predict topics for holdout and unlabelled rows.

    Saves the model and its holdout accuracy. Returns (x, given_topic, predicted_topic).
    """
    label = F.col("label")
    documents = checkpoint(
        preprocessor.with_terms(topics_df, "tweet_text").select(
            "x", F.col("topic").alias("label"), "term_list"
        )
    )
    model, unseen_df = _train_and_save(
        documents, "x", TOPIC_MODEL, workspace, num_features
    )
    predictions = model.transform(unseen_df).select(
        "x",
        label.alias("given_topic"),
        F.col("predicted").cast("int").alias("predicted_topic"),
    )
    is_correct = F.col("given_topic") == F.col("predicted_topic")
    accuracy = predictions.agg(F.avg(is_correct.cast("double"))).first()[0]
    _save_metric(workspace, TOPIC_MODEL, "accuracy", accuracy)
    return predictions


def predict_topics(
    posts: DataFrame, preprocessor: Preprocessor, model: PipelineModel
) -> DataFrame:
    """Apply a saved topic model and return (project, post_id, predicted_topic, confidence)."""
    return model.transform(preprocessor.with_terms(posts)).select(
        "project",
        "post_id",
        F.col("predicted").cast("int").alias("predicted_topic"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def classify_polarity(
    posts: DataFrame,
    scorer: Scorer,
    workspace: Workspace,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Train on out-of-lexicon words and predict polarity for posts with no lexicon match.

    Original English posts are labelled using the lexicon, and lexicon words are excluded from the
    features. Saves the model and its holdout ROC AUC. Returns (project, post_id, label, p_positive)
    for holdout posts and unmatched posts; the latter have a null label.
    """
    label = F.col("label")
    originals = scorer.score(
        posts.where(is_english("lang") & F.col("repost_of_id").isNull())
    )
    eligible_posts = originals.where((net() != 0) | (F.col("matched_terms") == 0))
    documents = checkpoint(
        scorer.with_unknown_terms(eligible_posts, "term_list")
        .withColumn("label", F.when(net() > 0, 1).when(net() < 0, 0))
        .select("project", "post_id", "label", "term_list")
    )
    model, unseen_df = _train_and_save(
        documents, "post_id", POLARITY_MODEL, workspace, num_features
    )
    predictions = model.transform(unseen_df).select(
        "project", "post_id", label, _label_probability(model, "1").alias("p_positive")
    )
    holdout_df = predictions.where(label.isNotNull())
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_positive")
    auc = None if holdout_df.isEmpty() else evaluator.evaluate(holdout_df)
    _save_metric(workspace, POLARITY_MODEL, "area_under_roc", auc)
    return predictions


def _train_and_save(
    documents: DataFrame,
    id_col: str,
    name: str,
    workspace: Workspace,
    num_features: int,
) -> tuple[PipelineModel, DataFrame]:
    """Train and save a model, and return it with the documents excluded from training."""
    is_training = F.col("label").isNotNull() & (F.col(id_col) % HOLDOUT_MODULUS != 0)
    train_df = documents.where(is_training)
    if train_df.isEmpty():
        raise ValueError(f"There are no labelled rows to train {name} on.")
    model = train_classifier(train_df, num_features)
    model.save(workspace.new_output_path(name))
    return model, documents.where(~is_training)


def _label_probability(model: PipelineModel, label: str) -> Column:
    labels = model.stages[-1].getLabels()
    if label not in labels:
        return F.lit(0.0)
    return vector_to_array(F.col("probability"))[labels.index(label)]


def _save_metric(
    workspace: Workspace, name: str, metric: str, value: float | None
) -> None:
    log.info("Held-out %s of %s: %s", metric, name, value)
    workspace.save_records(
        metrics_output_name(name), [(metric, value)], "metric STRING, value DOUBLE"
    )

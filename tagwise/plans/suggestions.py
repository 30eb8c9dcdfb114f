"""Tag suggestions for untagged questions, by a classifier that is trained once and stored."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.operators.corpus import clean_text, dedupe_questions, drop_incomplete
from tagwise.plans import inputs
from tagwise.plans.classifier import ClassifierConfig, train_tag_classifier, vocabulary_terms
from tagwise.session import reliable, work_dir


def store_tag_classifier(labelled: DataFrame, path: str, config: ClassifierConfig = ClassifierConfig()) -> None:
    """Train on every labelled row (Id, primary_tag, text) and store the model in a new folder."""
    rows = reliable(labelled.select("Id", "primary_tag", "text"))
    terms = [r["term"] for r in vocabulary_terms(rows, config).orderBy("term_index").select("term").collect()]
    if not terms:
        raise ValueError("empty vocabulary: no term occurs in enough labelled questions")
    train_tag_classifier(rows, terms, config).save(path)


def untagged_questions(questions: DataFrame, tags: DataFrame) -> DataFrame:
    """(Id, text) of the complete questions without any tag row, each once."""
    open_ = drop_incomplete(questions.select("Id", "Title", "Body", "Score")).join(tags.select("Id").distinct(), "Id", "left_anti")
    return clean_text(dedupe_questions(open_)).select("Id", "text")


def suggest_tags(model: PipelineModel, questions: DataFrame) -> DataFrame:
    """(Id, suggested_tag, confidence): the most probable class of each text and its probability."""
    indexer, *rest = model.stages
    labels = F.array(*(F.lit(x) for x in indexer.labels))
    scored = PipelineModel(rest).transform(questions.select("Id", "text")).select("Id", F.col("prediction").cast("int").alias("i"), vector_to_array("probability").alias("p"))
    return scored.select("Id", F.get(labels, "i").alias("suggested_tag"), F.get("p", "i").alias("confidence"))


def suggest_tags_job(spark: SparkSession, folder: str) -> DataFrame:
    """One of the ten class tags for every question that was posted without tags."""
    path = os.path.join(work_dir(spark, "tag_suggestions"), "model")
    store_tag_classifier(inputs.labelled(spark, folder), path)
    untagged = untagged_questions(inputs.questions(spark, folder), inputs.tags(spark, folder))
    return suggest_tags(PipelineModel.load(path), untagged)

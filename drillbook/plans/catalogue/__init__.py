"""Queries that validate, reconcile and profile the two question collections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillbook.analytics import catalogue
from drillbook.plans.inputs import open_dataset
from drillbook.sources.readers import register_view
from drillbook.sources.tables import publish


def question_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid documents in the current collection, including duplicates, with their point path depth."""
    valid_questions = (
        open_dataset(spark, data_dir).questions().filter(catalogue.is_valid())
    )
    return valid_questions.select(
        "question_id",
        "subject",
        "exam_year",
        "area",
        F.size("points").alias("n_points"),
    )


def question_point_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each valid question to one point key, and register the collection as the SQL view 'questions'."""
    return catalogue.map_questions_to_points(
        register_view(open_dataset(spark, data_dir).questions(), "questions")
    )


def question_narrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid legacy documents with their double-typed fields cast to integers."""
    return catalogue.normalize_legacy_questions(
        open_dataset(spark, data_dir).legacy_questions()
    )


def question_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the documents that the jobs reject from either collection, with the rejection reason."""
    dataset = open_dataset(spark, data_dir)
    rejected = catalogue.rejected_documents(
        dataset.questions(), dataset.legacy_questions()
    )
    return publish(rejected, output, "rejected_documents").drop("document")


def catalogue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the current collection, which feeds the rates, against the legacy one, which feeds the indexes."""
    dataset = open_dataset(spark, data_dir)
    return catalogue.diff_catalogues(dataset.questions(), dataset.legacy_questions())


def catalogue_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a merged collection that prefers current documents and falls back to legacy ones."""
    dataset = open_dataset(spark, data_dir)
    merged = publish(
        catalogue.merged(dataset.questions(), dataset.legacy_questions()),
        output,
        "merged_questions",
    )
    return merged.select("question_id", "origin", "point_key", "point_path")


def point_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose each point's display name by majority vote across its questions."""
    return catalogue.point_names(open_dataset(spark, data_dir).legacy_questions())


def point_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the point hierarchy from question paths, including cycles caused by misclassified questions."""
    return catalogue.point_ancestors(open_dataset(spark, data_dir).questions())

"""Validate the question catalogue, map questions to points, and reconcile the current and legacy collections.

Each question has a path of knowledge points, root first. Mastery is measured at the *last* point
in the current collection; the indexes use the *third* point (the topic) in the legacy collection.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillbook.functions.keys import POINT_COLUMNS, point_key
from drillbook.functions.numbers import truncate
from drillbook.operators.graphs import shortest_path_lengths
from drillbook.operators.joins import lookup_join_by_id
from drillbook.operators.ranking import max_row_per_key

MIN_PATH_LENGTH = 3

# One-based positions in a path; negative values count from the end.
ROOT, TOPIC, LEAF = 1, 3, -1


def _point_at(position: int) -> Column:
    return F.coalesce(F.try_element_at("points", F.lit(position)), F.lit(0))


def _build_rejection_conditions(needs_subject: bool) -> dict[str, Column]:
    """Map each rejection reason to its condition, with the most basic check first."""
    conditions = {
        "no_id": F.isnull("question_id"),
        "no_points": F.isnull("points"),
        "short_path": F.size("points") < MIN_PATH_LENGTH,
        "no_year": F.isnull("exam_year"),
        "no_area": F.isnull("area"),
    }
    return (
        {**conditions, "no_subject": F.isnull("subject")}
        if needs_subject
        else conditions
    )


def is_valid(needs_subject: bool = True) -> Column:
    """Return whether a document passes validation. The subject is optional for legacy documents."""
    return ~reduce(Column.__or__, _build_rejection_conditions(needs_subject).values())


def valid_questions(questions: DataFrame) -> DataFrame:
    """Return valid current documents with their ``root_id``, ``topic_id``, ``point_id`` and ``point_key``."""
    point_exprs = {
        "root_id": _point_at(ROOT),
        "topic_id": _point_at(TOPIC),
        "point_id": _point_at(LEAF),
    }
    return (
        questions.filter(is_valid()).withColumns(point_exprs).select("*", point_key())
    )


def map_questions_to_points(questions: DataFrame) -> DataFrame:
    """Map each question to one point, taking the greatest ``point_key`` if documents with the same id conflict."""
    candidates = valid_questions(questions).select(
        "question_id", *POINT_COLUMNS, "point_key"
    )
    return max_row_per_key(candidates, ["question_id"], ["point_key"])


def with_point_columns(
    df: DataFrame, questions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the point key columns to ``df`` by joining on ``question_id``."""
    candidates = valid_questions(questions).select("question_id", *POINT_COLUMNS)
    point_lookup = max_row_per_key(candidates, ["question_id"], [point_key()])
    return lookup_join_by_id(df, point_lookup, "question_id", how, source=questions)


def with_root_id(df: DataFrame, questions: DataFrame, how: str = "inner") -> DataFrame:
    """Add the smallest ``root_id`` among each question's valid documents to ``df`` by joining on ``question_id``."""
    root_lookup = (
        valid_questions(questions)
        .groupBy("question_id")
        .agg(F.min("root_id").alias("root_id"))
    )
    return lookup_join_by_id(df, root_lookup, "question_id", how, source=questions)


def get_question_ancestors(questions: DataFrame) -> DataFrame:
    """Return every distinct ``point_id`` in each valid question's path, at any level."""
    question_points = questions.filter(is_valid()).select(
        "question_id", F.explode("points").alias("point_id")
    )
    return question_points.dropna().distinct()


def _cast_valid_to_integers(legacy: DataFrame) -> DataFrame:
    return legacy.filter(is_valid(needs_subject=False)).withColumns(
        {
            name: F.zeroifnull(truncate(F.col(name)))
            for name in ("question_id", "subject", "exam_year", "area")
        }
    )


def normalize_legacy_questions(legacy: DataFrame) -> DataFrame:
    """Return valid legacy documents with integer fields and their topic as ``point_id``. Duplicates are kept."""
    return (
        _cast_valid_to_integers(legacy)
        .withColumn("point_id", truncate(_point_at(TOPIC)))
        .select("question_id", *POINT_COLUMNS)
    )


def rejected_documents(questions: DataFrame, legacy: DataFrame) -> DataFrame:
    """Return the invalid documents from both collections, each with its first rejection reason."""
    return rejected_questions(questions).unionByName(rejected_legacy_questions(legacy))


def rejected_questions(questions: DataFrame) -> DataFrame:
    """Return invalid current documents as ``source_table``, ``question_id``, ``reason`` and the JSON ``document``."""
    return _get_rejected_documents(
        questions, "questions", F.col("question_id"), needs_subject=True
    )


def rejected_legacy_questions(legacy: DataFrame) -> DataFrame:
    """Return invalid legacy documents with the same schema as ``rejected_questions``."""
    return _get_rejected_documents(
        legacy, "legacy_questions", truncate(F.col("question_id")), needs_subject=False
    )


def _get_rejected_documents(
    documents: DataFrame, source_table: str, question_id: Column, needs_subject: bool
) -> DataFrame:
    reason = F.coalesce(
        *(
            F.when(condition, name)
            for name, condition in _build_rejection_conditions(needs_subject).items()
        )
    )
    return documents.filter(~is_valid(needs_subject)).select(
        F.lit(source_table).alias("source_table"),
        question_id.alias("question_id"),
        reason.alias("reason"),
        F.to_json(F.struct(*documents.columns)).alias("document"),
    )


def diff_catalogues(questions: DataFrame, legacy: DataFrame) -> DataFrame:
    """Find questions that are in only one collection or whose value sets differ in the fields listed in ``changed``."""
    compared_fields = ["subject", "exam_year", "area", "point"]
    current_docs = valid_questions(questions).withColumns(
        {"point": F.col("topic_id"), "is_current": F.lit(True)}
    )
    legacy_docs = normalize_legacy_questions(legacy).withColumns(
        {"point": F.col("point_id"), "is_current": F.lit(False)}
    )
    columns = ["question_id", "is_current", *compared_fields]
    field_values = (
        current_docs.select(*columns)
        .unionByName(legacy_docs.select(*columns))
        .select(
            "question_id",
            "is_current",
            F.posexplode(F.array(*compared_fields)).alias("field_no", "value"),
        )
        .groupBy("question_id", "field_no", "value")
        .agg(
            F.bool_or("is_current").alias("in_current"),
            F.bool_or(~F.col("is_current")).alias("in_legacy"),
        )
    )

    is_mismatch = F.col("in_current") != F.col("in_legacy")
    changed_fields = [
        F.when(F.bool_or(is_mismatch & (F.col("field_no") == index)), name)
        for index, name in enumerate(compared_fields)
    ]
    status = (
        F.when(~F.bool_or("in_legacy"), "only_current")
        .when(~F.bool_or("in_current"), "only_legacy")
        .when(F.bool_or(is_mismatch), "differs")
    )
    return (
        field_values.groupBy("question_id")
        .agg(
            status.alias("status"),
            F.when(status == "differs", F.concat_ws(",", *changed_fields)).alias(
                "changed"
            ),
        )
        .dropna(subset="status")
    )


def merged(questions: DataFrame, legacy: DataFrame) -> DataFrame:
    """Merge both collections into one integer-typed document per question, preferring valid current documents.

    The result is itself a question collection, with the extra columns ``origin``, ``point_key`` and
    ``point_path``. The merge is idempotent: merging the legacy collection again changes nothing.
    """
    columns = ["question_id", "points", "exam_year", "area", "subject", "origin"]
    current_docs = questions.filter(is_valid())
    if "origin" not in current_docs.columns:
        current_docs = current_docs.withColumn("origin", F.lit("current"))
    legacy_docs = _cast_valid_to_integers(legacy).withColumns(
        {"points": F.transform("points", truncate), "origin": F.lit("legacy")}
    )
    candidates = (
        current_docs.select(*columns)
        .unionByName(legacy_docs.select(*columns))
        .withColumns(
            {"points": F.transform("points", F.zeroifnull), "point_id": _point_at(LEAF)}
        )
        .select(
            *columns,
            point_key(),
            F.array_join(F.col("points").cast("array<string>"), "/").alias("point_path")
        )
    )
    return max_row_per_key(
        candidates,
        ["question_id"],
        [F.col("origin") == "current", "point_key", "point_path"],
    )


def point_names(legacy: DataFrame) -> DataFrame:
    """Return the most frequent name for each point, breaking ties by ascending byte order."""
    name_counts = (
        legacy.select(F.inline(F.arrays_zip("points", "points_name")))
        .select(
            truncate(F.col("points")).alias("point_id"),
            F.trim("points_name").alias("name"),
        )
        .filter(F.col("point_id").isNotNull() & (F.col("name") != ""))
        .groupBy("point_id", "name")
        .count()
    )
    return name_counts.groupBy("point_id").agg(
        F.min_by("name", F.struct(-F.col("count"), "name")).alias("point_name"),
        F.sum("count").alias("n_uses"),
        F.count("*").alias("n_spellings"),
    )


def point_ancestors(questions: DataFrame) -> DataFrame:
    """Compute the transitive closure of the point hierarchy, flagging ancestor-point pairs that are in a cycle."""
    path_nodes = questions.select(
        "points", F.posexplode("points").alias("position", "source")
    )
    paths = shortest_path_lengths(
        path_nodes.select(
            "source", F.get("points", F.col("position") + 1).alias("target")
        )
    )
    reverse_paths = paths.select(
        F.col("target").alias("source"),
        F.col("source").alias("target"),
        F.lit(True).alias("in_cycle"),
    )
    return paths.join(reverse_paths, ["source", "target"], "left").select(
        F.col("source").alias("ancestor_id"),
        F.col("target").alias("point_id"),
        "hops",
        F.col("in_cycle").isNotNull().alias("in_cycle"),
    )

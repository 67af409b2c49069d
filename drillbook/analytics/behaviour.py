"""Parse exported list lines into events.

Lines have the format ``user_tag_id,id,...``. If the user id is an integer, each integer id yields one event
in the line's ``category``, including duplicates. Malformed content is reported and never fails a job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillbook.analytics import catalogue
from drillbook.functions.keys import POINT_COLUMNS, point_key
from drillbook.functions.numbers import (
    list_length,
    parse_integer,
    parse_integer_list,
    replace_control_characters,
)
from drillbook.functions.rates import (
    ANSWER_CATEGORIES,
    CATEGORIES,
    count_by_category,
    n_answers,
    sum_columns,
)
from drillbook.operators.id_lists import paginate_id_arrays, paginate_id_lists
from drillbook.operators.joins import broadcast_if_small, lookup_join, spread
from drillbook.sources.readers import LINE_ID
from drillbook.sources.workspace import materialize

# Fast path: nearly all lines match this pattern, which guarantees integer tokens without per-token validation.
_WELL_FORMED_LINE_PATTERN = r"\A[0-9]{1,18}+_[^_]*+_[0-9]{1,18}+(?:,[0-9]{1,18}+)*+\z"


def _is_well_formed() -> Column:
    return F.col("line").rlike(_WELL_FORMED_LINE_PATTERN)


def _user_field() -> Column:
    return F.substring_index("line", "_", 1)


def _id_field() -> Column:
    """Extract the third field of a line, or an empty string if it is missing."""
    return F.substring_index(
        F.substring_index(F.concat("line", F.lit("__")), "_", 3), "_", -1
    )


def _tokens() -> Column:
    return F.split(_id_field(), ",")


def _line_length() -> Column:
    return F.when(_is_well_formed(), F.size(_tokens())).otherwise(
        list_length(_id_field())
    )


def parse_line_user_id() -> Column:
    """Parse a line's user id, returning null if the first field is not an integer."""
    return parse_integer(_user_field())


def count_line_events() -> Column:
    """Count the events in a line."""
    n_valid_ids = F.size(F.array_compact(parse_integer_list(_id_field())))
    return (
        F.when(_is_well_formed(), F.size(_tokens()))
        .when(parse_line_user_id().isNotNull(), n_valid_ids)
        .otherwise(0)
    )


def get_quarantine_reason() -> Column:
    """Return a line's quarantine reason, or null if it is valid. Its parseable ids are still loaded."""
    n_tokens = list_length(_id_field())
    return (
        F.when(_is_well_formed(), None)
        .when(parse_line_user_id().isNull(), "bad_user_id")
        .when(n_tokens == 0, "missing_ids")
        .when(n_tokens > count_line_events(), "bad_question_id")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ``user_id`` and an ``ids`` array, in which non-integer tokens become null.

    Both columns are null if the user id is not an integer. Dropping those lines at the downstream explode
    is cheaper than filtering here, which would make Spark parse every line twice.
    """
    return (
        lines.withColumn("line", replace_control_characters(F.col("line")))
        .withColumn("user_id", _user_field().try_cast("long"))
        .withColumn(
            "ids",
            F.when(F.col("user_id").isNotNull(), _tokens().try_cast("array<long>")),
        )
        .drop("line")
    )


def _explode_question_ids(parsed_lines: DataFrame) -> DataFrame:
    # With a plain explode, Spark would infer a filter on the array size and parse each line twice.
    return (
        parsed_lines.withColumn("question_id", F.explode_outer("ids"))
        .filter(F.col("question_id").isNotNull())
        .drop("ids")
    )


def events(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per event, with ``user_id``, ``question_id`` and the line's other columns."""
    return _explode_question_ids(parse_lines(lines))


def get_line_question_sets(lines: DataFrame, questions: DataFrame) -> DataFrame:
    """Return the distinct questions per ``LINE_ID`` with their ``point_id``, which is null if unmapped."""
    line_questions = _explode_question_ids(
        parse_lines(lines).withColumn("ids", F.array_distinct("ids"))
    )
    return catalogue.with_point_columns(line_questions, questions, "left").select(
        *LINE_ID, "question_id", "point_id"
    )


def mapped_events(lines: DataFrame, questions: DataFrame) -> DataFrame:
    """Return events whose question maps to a point, enriched with the point key columns."""
    return catalogue.with_point_columns(events(lines), questions)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines unchanged, with the first failed check as ``reason``."""
    return lines.select(
        "category", "line", get_quarantine_reason().alias("reason")
    ).filter(F.col("reason").isNotNull())


def _count_events_by_line_and_point(
    lines: DataFrame, questions: DataFrame, how: str
) -> DataFrame:
    """Return the event ``count`` per line and point.

    Partitioning by line keeps a line's events together, so the shuffle data compresses well. The number of
    tasks scales with the number of events.
    """
    n_ids = lines.agg(F.sum(F.size(F.split("line", ",")))).first()[0] or 0
    partitioned_events = spread(
        catalogue.with_point_columns(events(lines), questions, how),
        "category",
        *LINE_ID,
        n_rows=n_ids,
    )
    return partitioned_events.groupBy(
        "category", "user_id", *LINE_ID, *POINT_COLUMNS
    ).count()


def compute_control_totals(lines: DataFrame, questions: DataFrame) -> DataFrame:
    """Compute control totals per category. A record groups a line's events on one point, or all its unmapped events."""
    is_mapped = F.col("point_id").isNotNull()
    event_totals = (
        _count_events_by_line_and_point(lines, questions, "left")
        .groupBy("category")
        .agg(
            F.sum("count").alias("n_events"),
            F.count_distinct("user_id").alias("n_users"),
            F.sum(F.when(is_mapped, F.col("count"))).alias("n_mapped"),
            F.count("*").alias("n_records"),
        )
    )
    line_totals = lines.groupBy("category").agg(F.count("*").alias("n_lines"))
    categories = lines.sparkSession.tvf.explode(F.lit(list(CATEGORIES))).toDF(
        "category"
    )
    return (
        categories.unionByName(line_totals, allowMissingColumns=True)
        .unionByName(event_totals, allowMissingColumns=True)
        .groupBy("category")
        .agg(*sum_columns("n_lines", "n_events", "n_users", "n_mapped", "n_records"))
        .fillna(0)
    )


def unmapped_questions(lines: DataFrame, questions: DataFrame) -> DataFrame:
    """Report listed questions with no point, as 'invalid' if they are in the catalogue and 'unknown' otherwise."""
    mapping_status = questions.groupBy("question_id").agg(
        F.bool_or(catalogue.is_valid()).alias("is_mapped")
    )
    reason = F.when(F.col("is_mapped").isNull(), "unknown").when(
        ~F.col("is_mapped"), "invalid"
    )
    return (
        lookup_join(
            events(lines),
            broadcast_if_small(mapping_status, source=questions),
            "question_id",
            "left",
        )
        .withColumn("reason", reason)
        .dropna(subset="reason")
        .groupBy("question_id", "reason")
        .agg(*count_by_category(), F.count_distinct("user_id").alias("n_users"))
    )


def build_line_records(lines: DataFrame, questions: DataFrame) -> DataFrame:
    """Count events per line and point. Duplicate lines produce separate records."""
    counts = _count_events_by_line_and_point(lines, questions, "inner")
    return counts.select(
        "category", "user_id", point_key(), F.col("count").alias("n_events")
    )


def compute_join_cardinality(records: DataFrame) -> DataFrame:
    """Compute the cardinality of a full outer join of finish and wrong records on user and point.

    Records are grouped by event count and the group sizes multiplied, so the pairs are never materialized.
    """
    join_keys = ["user_id", "point_key"]
    finish_counts, wrong_counts = (
        records.filter(F.col("category") == category)
        .groupBy(*join_keys, F.col("n_events").alias(f"n_{category}"))
        .agg(F.count("*").alias(f"{category}_records"))
        for category in ANSWER_CATEGORIES
    )
    return (
        finish_counts.join(wrong_counts, join_keys, "full")
        .fillna({"n_finish": 0, "n_wrong": 0, "finish_records": 1, "wrong_records": 1})
        .select(
            *join_keys,
            "n_finish",
            "n_wrong",
            (F.col("finish_records") * F.col("wrong_records")).alias("n_pairs"),
        )
    )


def compute_list_wrong_rates(lines: DataFrame) -> DataFrame:
    """Compute each user's wrong-answer rate from list lengths alone, ignoring the catalogue and bookmarks."""
    agg_exprs = [
        F.sum(
            F.when(F.col("category") == category, F.col("length")).otherwise(0)
        ).alias(f"n_{category}")
        for category in ANSWER_CATEGORIES
    ]
    return (
        lines.select(
            "category",
            parse_line_user_id().alias("user_id"),
            _line_length().alias("length"),
        )
        .dropna(subset="user_id")
        .groupBy("user_id")
        .agg(*agg_exprs)
        .filter(n_answers() > 0)
        .withColumn("wrong_rate", F.col("n_wrong") / n_answers())
    )


def compact_lines(
    lines: DataFrame, ids_per_line: int = 1000, heavy_above: int = 2**20
) -> DataFrame:
    """Compact each user's lists into well-formed lines of sorted ids, with a zero-based page number as the tag.

    Lists of up to ``heavy_above`` bytes are sorted as a single array. Larger ones are paginated across tasks.
    """
    keys = ["category", "user_id"]
    lines = lines.withColumn("user_id", parse_line_user_id()).dropna(subset="user_id")
    list_sizes = lines.groupBy(*keys).agg(
        F.sum(F.octet_length("line")).alias("n_bytes")
    )
    skewed_keys = broadcast_if_small(
        materialize(list_sizes.filter(F.col("n_bytes") > heavy_above))
    )

    small_lists = (
        parse_lines(lookup_join(lines, skewed_keys, keys, "left_anti"))
        .groupBy(*keys)
        .agg(F.array_compact(F.flatten(F.collect_list("ids"))).alias("ids"))
    )
    skewed_pages = paginate_id_lists(
        events(lookup_join(lines, skewed_keys, keys, "left_semi")),
        keys,
        "question_id",
        ids_per_line,
    )
    pages = paginate_id_arrays(small_lists, "ids", ids_per_line).unionByName(
        skewed_pages
    )
    return pages.select(
        "category", F.concat_ws("_", "user_id", "page_no", "ids").alias("line")
    )

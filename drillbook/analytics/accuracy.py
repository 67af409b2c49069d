"""Read, validate and rebuild the per-user accuracy records in the serving store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillbook.analytics import behaviour
from drillbook.functions.numbers import parse_decimal, parse_integer, format_ratio
from drillbook.functions.rates import ANSWER_CATEGORIES, count_by_category, n_answers
from drillbook.functions.times import truncate_to_day
from drillbook.operators.joins import broadcast_if_small, lookup_join
from drillbook.store.layout import ACCURACY
from drillbook.store.reads import Field, read_typed_records

# Maps each record field to the column qualifier that client applications read.
FIELDS = {
    "n_correct": Field("correct", parse_integer),
    "n_error": Field("error", parse_integer),
    "n_sum": Field("sum", parse_integer),
    "accuracy": Field("accuracy", parse_decimal),
    "submit_time": Field("submitTime"),
    "answer_time": Field("evaluationAnswerTime", parse_integer),
}
DISPLAY_ACCURACY = ACCURACY._replace(qualifier=FIELDS["accuracy"].qualifier)

# Accuracy is stored to two decimal places, so allow a rounding error of 0.005.
TOLERANCE = 0.00501


def parse_records(cells: DataFrame) -> DataFrame:
    """Parse store cells into one typed record per accuracy row."""
    return read_typed_records(cells, ACCURACY, FIELDS)


def _parse_records_including_empty(cells: DataFrame) -> DataFrame:
    """Like ``parse_records``, but return an empty record for accuracy rows that have only other column families."""
    column_overrides = {
        "qualifier": F.when(ACCURACY.holds(), F.col("qualifier")),
        "col_family": F.lit(ACCURACY.name),
    }
    return parse_records(cells.withColumns(column_overrides))


def record(cells: DataFrame, row_key: str) -> DataFrame:
    """Return the typed record for ``row_key``, or an empty DataFrame if the key is not in the store."""
    return _parse_records_including_empty(cells.filter(F.col("row_key") == row_key))


def resolve_get_requests(cells: DataFrame, reads: DataFrame) -> DataFrame:
    """Return an ``is_found`` flag and the current typed record for each 'get' request on the accuracy table."""
    get_requests = reads.filter(
        (F.col("op") == "get") & (F.col("store_table") == ACCURACY.table)
    ).select("read_id", "row_key")
    requested_keys = broadcast_if_small(
        get_requests.select("row_key").distinct(), source=get_requests
    )
    matched_records = _parse_records_including_empty(
        lookup_join(cells, requested_keys, "row_key", "left_semi")
    ).withColumn("is_found", F.lit(True))
    return (
        lookup_join(get_requests, matched_records, "row_key", "left")
        .select(*get_requests.columns, "is_found", *FIELDS)
        .fillna({"is_found": False})
    )


def find_record_errors(records: DataFrame) -> DataFrame:
    """Check records for completeness and consistency, returning one row per record and failed check."""
    n_correct, n_error, n_sum, accuracy = map(
        F.col, ("n_correct", "n_error", "n_sum", "accuracy")
    )
    checks = {
        "missing_field": n_correct.isNull()
        | n_error.isNull()
        | n_sum.isNull()
        | accuracy.isNull(),
        "bad_sum": n_correct.cast("decimal(20,0)") + n_error != n_sum,
        "bad_accuracy": (n_sum > 0)
        & (F.abs(accuracy - F.try_divide(n_correct, n_sum)) > TOLERANCE),
    }
    errors = F.array(
        *(F.when(condition, error_code) for error_code, condition in checks.items())
    )
    return records.select("row_key", F.explode(errors).alias("problem")).dropna(
        subset="problem"
    )


def rebuild_accuracy_cells(answer_lines: DataFrame) -> DataFrame:
    """Rebuild each user's record as text cells from the finish and wrong lists, which do not include answer times."""
    user_totals = (
        behaviour.events(answer_lines)
        .groupBy("user_id")
        .agg(
            *count_by_category(*ANSWER_CATEGORIES), F.max("saved_at").alias("saved_at")
        )
    )
    field_exprs = {
        "n_correct": F.col("n_finish"),
        "n_error": F.col("n_wrong"),
        "n_sum": n_answers(),
        "accuracy": format_ratio(F.col("n_finish"), n_answers()),
        "submit_time": truncate_to_day("saved_at"),
    }
    string_columns = [
        expr.cast("string").alias(FIELDS[name].qualifier)
        for name, expr in field_exprs.items()
    ]
    return (
        user_totals.select("user_id", *string_columns)
        .unpivot("user_id", None, "qualifier", "text")
        .dropna(subset="text")
        .select(*ACCURACY.cell(F.col("user_id"), F.col("text"), F.col("qualifier")))
    )

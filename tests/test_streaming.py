"""Tests that streaming jobs match their SQL definitions despite out-of-order data and mid-batch failures."""

import os
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from drillbook.functions.rates import CATEGORIES
from drillbook.jobs import incremental
from drillbook.plans import streams
from drillbook.session import temporary_settings
from drillbook.sources import schemas
from drillbook.sources.exports import create_list_folders
from drillbook.sources.readers import Dataset
from drillbook.sources.tables import Table
from drillbook.streaming import activity, indexes, ingest, store, weak_points
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    NOON,
    arrow_table,
    assert_tables_equal,
    run_sql_definition,
    legacy,
    line,
    question,
    rows,
    sql,
    stopping_at,
)

SECONDS_PER_YEAR = 365 * 86_400


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.fixture
def lists(spark, tmp_path):
    return create_list_folders(spark, str(tmp_path / "landing"), "parquet")


def split_into_batches(table_name, in_first_batch=None):
    """Split a table's edge-case rows into two batches, by predicate if given and randomly otherwise."""
    rng = random.Random(0)
    records = generate_edge_case_tables()[table_name]
    mask = [
        in_first_batch(record) if in_first_batch else rng.random() < 0.5
        for record in records
    ]
    return [
        arrow_table(
            [record for record, flag in zip(records, mask) if flag == is_first],
            schemas.BY_TABLE[table_name],
        )
        for is_first in (True, False)
    ]


def split_lists_into_batches(list_folders, in_first_batch=None):
    return {
        getattr(list_folders, category): split_into_batches(
            f"{category}_lines", in_first_batch
        )
        for category in CATEGORIES
    }


def run_with_write_failures(job, batches_by_folder, table_name):
    """Run ``job`` on two input batches, the second with older file modification times.

    On the second batch, inject a failure before and then after the commit to ``table_name``, then rerun to completion.
    """

    def write_batch(batch_index):
        for folder, batches in batches_by_folder.items():
            file = Path(folder, f"delivery-{batch_index}.parquet")
            pq.write_table(batches[batch_index], file)
            os.utime(file, (0, file.stat().st_mtime - batch_index * SECONDS_PER_YEAR))

    write_batch(0)
    job()
    write_batch(1)
    for after_commit in (False, True):
        with stopping_at(table_name, after_commit):
            job()
    return job()


def test_ingest_processes_each_line_exactly_once(spark, odd_dir, lists, output):
    batches = split_lists_into_batches(lists)
    run_with_write_failures(
        lambda: ingest.ingest(spark, lists, output), batches, "rejected_lines"
    )
    pq.write_table(batches[lists.wrong][0], Path(lists.wrong, "again.parquet"))

    totals = run_sql_definition(odd_dir, "stream_behaviour_ingest")
    assert_tables_equal(ingest.ingest(spark, lists, output), totals)
    assert Table(spark, f"{output}/events").read().count() == sum(
        totals["n_events"].to_pylist()
    )
    assert Table(spark, f"{output}/rejected_lines").read().count() == sum(
        totals["n_rejected"].to_pylist()
    )


def test_stateful_weak_points_recover_from_write_failures(spark, data, lists, output):
    def job():
        return weak_points.keep_current(spark, lists, data.questions(), output)

    assert job().isEmpty()
    assert_tables_equal(
        run_with_write_failures(job, split_lists_into_batches(lists), "weak_points"),
        run_sql_definition(data.folder, "stream_weak_points"),
    )


@pytest.mark.parametrize("table", ["loaded_folders", "counts", "weak_points"])
def test_incremental_weak_points_load_partitions_arriving_between_failures(
    spark, data, lists, output, table
):
    def job():
        return incremental.load_new_exports(spark, lists, data.questions(), output)

    def write_batch(batch_index):
        batch_df = data.stored_lines().filter(
            F.pmod(F.hash("category", "exported_on"), 4) == batch_index
        )
        batch_df.write.parquet(
            str(Path(lists.finish).parent),
            mode="append",
            partitionBy=["category", "exported_on"],
        )

    write_batch(0)
    job()
    for after_commit in (False, True):
        write_batch(1 + after_commit)
        with stopping_at(table, after_commit):
            job()
    write_batch(3)
    assert_tables_equal(
        job(), run_sql_definition(data.folder, "weak_points_incremental")
    )

    # Deliberately corrupt the files so the job fails if it rereads an already loaded partition.
    for file in Path(lists.wrong).glob("*/*.parquet"):
        file.write_text("not Parquet")
    assert_tables_equal(
        job(), run_sql_definition(data.folder, "weak_points_incremental")
    )


def test_alerts_recover_from_write_failures(spark, data, lists, output):
    def job():
        return weak_points.raise_alerts(spark, lists, data.questions(), output)

    batches = split_lists_into_batches(
        lists, lambda record: record[2] <= date(2024, 3, 10)
    )
    assert_tables_equal(
        run_with_write_failures(job, batches, "alerts"),
        run_sql_definition(data.folder, "stream_mastery_alerts"),
    )


def test_out_of_order_day_is_logged_and_counts_toward_later_alerts(
    spark, dataset, lists, output, caplog
):
    questions_df = Dataset(spark, dataset(questions=[question(1)])).questions()
    arrivals = [
        (lists.wrong, 10),
        (lists.finish, 11),
        (lists.finish, 1),
        (lists.finish, 12),
    ]
    for folder, day in arrivals:
        lines = arrow_table(
            [line(7, [1], exported_on=date(2024, 3, day))], schemas.LINES
        )
        pq.write_table(lines, Path(folder, f"{day}.parquet"))
        alerts_df = weak_points.raise_alerts(spark, lists, questions_df, output)
    assert rows(alerts_df.select("exported_on", "wrong_rate")) == [
        (date(2024, 3, 10), 1.0),
        (date(2024, 3, 12), 0.25),
    ]
    assert caplog.text.count("out of order") == 1


def test_alerts_alternate_after_epoch_date_and_late_arriving_day(
    spark, dataset, lists, output
):
    questions_df = Dataset(spark, dataset(questions=[question(1)])).questions()
    days = [date(1970, 1, 1), date(2024, 3, 9), date(2024, 3, 1)]
    arrivals = zip([lists.wrong, lists.finish, lists.wrong], [1, 9, 10], days)
    for folder, n_answers, day in arrivals:
        lines = arrow_table([line(7, [1] * n_answers, exported_on=day)], schemas.LINES)
        pq.write_table(lines, Path(folder, f"{day}.parquet"))
        alerts_df = weak_points.raise_alerts(spark, lists, questions_df, output)
    expected = [
        (date(1970, 1, 1), "weak", 1.0),
        (date(2024, 3, 9), "mastered", 0.1),
        (date(2024, 3, 10), "weak", 0.55),
    ]
    assert rows(alerts_df.select("exported_on", "alert", "wrong_rate")) == expected


def test_daily_practice_recovers_from_write_failures_and_records_late_events(
    spark, data, lists, output
):
    def job():
        return activity.count_daily_practice(spark, lists, data.questions(), output)

    assert_tables_equal(
        run_with_write_failures(job, split_lists_into_batches(lists), "late_events"),
        run_sql_definition(data.folder, "stream_point_activity"),
    )
    late_events_sql = "SELECT user_id, question_id FROM mapped_events WHERE exported_on > saved_at::DATE + 3"
    late_events_df = (
        Table(spark, f"{output}/late_events").read().select("user_id", "question_id")
    )
    assert_tables_equal(
        late_events_df, sql(data.folder, late_events_sql, "mapped_events")
    )


def test_sessions_recover_from_write_failures(spark, odd_dir, lists, output):
    result_df = run_with_write_failures(
        lambda: activity.track_sessions(spark, lists, output),
        split_lists_into_batches(lists),
        "sessions",
    )
    assert_tables_equal(
        result_df, run_sql_definition(odd_dir, "stream_practice_sessions")
    )


def test_corrections_recover_from_write_failures(spark, odd_dir, lists, output):
    result_df = run_with_write_failures(
        lambda: activity.track_corrections(spark, lists, output),
        split_lists_into_batches(lists),
        "answers",
    )
    assert_tables_equal(
        result_df, run_sql_definition(odd_dir, "stream_corrected_mistakes")
    )


def test_indexes_recover_from_write_failures(spark, odd_dir, tmp_path_factory, output):
    landing_dir = str(tmp_path_factory.mktemp("landing"))
    batches = {landing_dir: split_into_batches("legacy_questions")}
    result_df = run_with_write_failures(
        lambda: indexes.update_indexes(spark, landing_dir, output), batches, "indexes"
    )
    assert_tables_equal(
        result_df, run_sql_definition(odd_dir, "stream_question_indexes")
    )


def test_backfill_fails_if_output_already_exists(spark, empty_dir, output):
    streams.stream_question_indexes(spark, empty_dir, output)
    with pytest.raises(Exception, match="already exists"):
        streams.stream_question_indexes(spark, empty_dir, output)


@pytest.mark.parametrize("name", ["counts", "corrections", "indexes", "mirror"])
def test_single_row_batch_prunes_unrelated_partitions(
    spark, dataset, lists, output, name
):
    data = Dataset(spark, dataset(questions=[question(1)]))
    jobs = {
        "counts": lambda: incremental.load_new_exports(
            spark, lists, data.questions(), output
        ),
        "corrections": lambda: activity.track_corrections(spark, lists, output),
        "indexes": lambda: indexes.update_indexes(spark, lists.wrong, output),
        "mirror": lambda: store.mirror(spark, data.cells(), lists.wrong, output),
    }
    entry = ("f", "q", "v")
    schema, make_record, keys = {
        "indexes": (
            schemas.LEGACY_QUESTIONS,
            lambda n: legacy(n, (1, 2, n)),
            ["1:-9:50", "1:-9"],
        ),
        "mirror": (
            schemas.MUTATIONS,
            lambda n: (n, "t", str(n), ["delete", "put"][n % 2], [entry], NOON),
            ["50"],
        ),
    }.get(
        name, (schemas.LINES, lambda n: line(n, [1], NOON + timedelta(days=n)), ["50"])
    )

    def write_and_process_batch(day, record_ids):
        folder = Path(lists.wrong, f"exported_on={day}" if name == "counts" else "")
        folder.mkdir(exist_ok=True)
        pq.write_table(
            arrow_table(map(make_record, record_ids), schema), folder / f"{day}.parquet"
        )
        with temporary_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
            jobs[name]()

    write_and_process_batch("2024-08-01", range(100))
    buckets = (
        spark.range(1)
        .select(*(F.pmod(F.xxhash64(F.lit(key)), 16) for key in keys))
        .first()
    )
    epoch_day = (NOON.date() - date(1970, 1, 1)).days + 50
    required_partitions = {
        *(f"key_bucket={bucket}" for bucket in buckets),
        *(f"day_no={epoch_day + n}" for n in range(-7, 8)),
    }
    files = list(Path(output).glob("*/commit=*/*=*/*.parquet"))
    unrelated_files = [
        file for file in files if file.parent.name not in required_partitions
    ]
    assert len(unrelated_files) > 0.75 * len(files)
    # Deliberately corrupt these files so the job fails if it reads any of them.
    for file in unrelated_files:
        file.write_text("not Parquet")
    write_and_process_batch("2024-08-02", [50])

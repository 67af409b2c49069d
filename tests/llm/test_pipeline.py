"""Test the pipeline stages end to end on synthetic documents and edge-case inputs."""

from pathlib import Path
from unittest import mock

import pytest

import corpus_pipeline
from drillbook.llm import queries
from drillbook.operators.joins import BROADCAST_LIMIT
from drillbook.session import temporary_settings
from drillbook.sources.workspace import materialize
from tests.llm.corpus import documents, kept_records, generate_prose, write_corpus
from tests.support import rows, stopping_at

BENCHMARK_ITEM = generate_prose("item", 30)
CLEAN_DOCS = [
    (n, generate_prose(n, 400), "en", "web" if n % 4 else None) for n in range(80)
] + [(None, generate_prose(80), None, "web")]
LOW_QUALITY_DOCS = [
    (100, None, "en", "web"),
    (101, "too short", "en", "web"),
    (102, generate_prose(102).replace(" ", " | "), "en", "web"),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (200, CLEAN_DOCS[1][1], "de", "books"),
    (201, CLEAN_DOCS[2][1].replace(" ", "  "), "en", "web"),
]
CONTAMINATED_DOCS = [
    (300, f"{generate_prose(300, 30_000)} {BENCHMARK_ITEM}", "en", "web")
]
ALL_DOCS = CONTAMINATED_DOCS + DUPLICATE_DOCS + LOW_QUALITY_DOCS + CLEAN_DOCS


def test_each_stage_removes_expected_documents_with_broadcast_joins_disabled(
    spark, corpus
):
    data_dir = corpus(documents=ALL_DOCS, benchmark=[(1, BENCHMARK_ITEM)])
    docs_df, stage_outputs = documents(spark, ALL_DOCS), []
    with temporary_settings(
        spark,
        {BROADCAST_LIMIT: "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"},
    ):
        for _, stage in corpus_pipeline.STAGES:
            stage_outputs.append(
                docs_df := materialize(stage(spark, docs_df, data_dir))
            )
    *filtered, sampled = map(kept_records, stage_outputs[:-1])
    assert filtered == [
        sorted(expected, key=repr)
        for expected in (
            CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
            CLEAN_DOCS + CONTAMINATED_DOCS,
            CLEAN_DOCS,
        )
    ]
    assert set(sampled) < set(CLEAN_DOCS) and len(sampled) == pytest.approx(
        0.6 * len(CLEAN_DOCS), rel=0.3
    )
    assert sorted((row.doc_id for row in docs_df.collect()), key=repr) == sorted(
        (row[0] for row in sampled), key=repr
    )
    assert rows(corpus_pipeline.run(spark, data_dir)) == rows(docs_df)


@pytest.mark.parametrize(
    "query", [corpus_pipeline.run, queries.benchmark_leaks, queries.source_mixture]
)
def test_empty_input_returns_empty_result(spark, corpus, query):
    assert query(spark, corpus()).isEmpty()


@pytest.fixture
def first_stage():
    """Patch the pipeline to run a pass-through mock and the final stage, and yield the mock to count its calls."""
    stage = mock.Mock(side_effect=lambda spark, docs, sf_dir: docs)
    with mock.patch.object(
        corpus_pipeline, "STAGES", [("keep_all", stage), corpus_pipeline.STAGES[-1]]
    ):
        yield stage


def test_resumed_run_skips_completed_stages_unless_input_changed(
    spark, corpus, tmp_path, first_stage
):
    data_dir = corpus(documents=CLEAN_DOCS[:3])
    work_dir = str(tmp_path / "work")

    def run_export(dir_name):
        return rows(
            corpus_pipeline.run(
                spark, data_dir, str(tmp_path / dir_name), work_dir
            ).select("doc_id")
        )

    with stopping_at("manifest"):
        run_export("tokens")
    assert (run_export("tokens"), first_stage.call_count) == ([(0,), (1,), (2,)], 1)
    write_corpus(Path(data_dir), documents=CLEAN_DOCS[3:4])
    assert (run_export("newer"), first_stage.call_count) == ([(3,)], 2)
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "tokens"))
    assert first_stage.call_count == 2


def test_missing_tokenizer_or_benchmark_fails_before_first_stage(
    spark, corpus, tmp_path, first_stage
):
    with mock.patch.dict("os.environ", TOKENIZER_DIR=str(tmp_path)), pytest.raises(
        FileNotFoundError
    ):
        corpus_pipeline.run(spark, corpus())
    documents(spark, CLEAN_DOCS[:1]).write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(Exception, match="benchmark.parquet"):
        corpus_pipeline.run(spark, str(tmp_path))
    assert not first_stage.called

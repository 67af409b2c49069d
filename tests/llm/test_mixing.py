"""Test raked sampling probabilities and the resulting sample against the target token shares."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from drillbook.llm import mixing, queries
from drillbook.llm.mixing import MixtureConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    kept_records,
    make_document_rows,
)
from tests.support import executed_plan, make_df, rows

CELLS_SCHEMA = "topic string, lang string, source string, n_tokens long"
TOKENS = np.random.default_rng(0).integers(500, 1000, size=(2, 2, 3)) * [6, 1, 1]


@pytest.fixture
def cells(spark):
    return make_df(
        spark,
        [
            (*cell, int(n))
            for cell, n in zip(product("xy", ["de", "en"], "abc"), TOKENS.flat)
        ],
        CELLS_SCHEMA,
    )


def probabilities(raked_df):
    return np.array([row[-1] for row in rows(raked_df)]).reshape(TOKENS.shape)


@pytest.mark.parametrize("one_task_cells", [0, 100])
def test_raking_matches_all_marginals_with_factorized_probabilities(
    cells, one_task_cells
):
    config = MixtureConfig(
        source={"a": 2, "b": 1, "c": 1},
        lang={"de": 0.3, "en": 0.7},
        topic=0,
        token_share=0.2,
    )
    probs = probabilities(
        mixing.fit_sampling_probabilities(cells, config, one_task_cells=one_task_cells)
    )
    shares = probs * TOKENS / (0.2 * TOKENS.sum())
    assert shares.sum(axis=(0, 1)) == pytest.approx([0.5, 0.25, 0.25], abs=1e-4)
    assert shares.sum(axis=(0, 2)) == pytest.approx([0.3, 0.7], abs=1e-4)
    assert shares.sum(axis=(1, 2)) == pytest.approx([0.5, 0.5], abs=1e-4)
    assert probs == pytest.approx(
        probs[:, :1, :1] * probs[:1, :, :1] * probs[:1, :1, :] / probs[0, 0, 0] ** 2
    )


def test_other_cells_compensate_for_capped_cell(cells):
    config = MixtureConfig(
        source={"a": 2, "b": 1, "c": 1}, lang={"de": 0.3, "en": 0.7}, token_share=0.4
    )
    probs = probabilities(mixing.fit_sampling_probabilities(cells, config))
    shares = probs * TOKENS / (0.4 * TOKENS.sum())
    assert probs.max() == 1
    assert [*shares.sum(axis=(0, 1)), *shares.sum(axis=(0, 2))] == pytest.approx(
        [0.5, 0.25, 0.25, 0.3, 0.7], abs=1e-3
    )


def test_fully_samples_scarce_source_and_excludes_unlisted_source(cells):
    probs = probabilities(
        mixing.fit_sampling_probabilities(
            cells, MixtureConfig(source={"a": 1, "b": 1, "absent": 5}, token_share=0.5)
        )
    )
    assert (probs[:, :, 1] == 1).all() and (probs[:, :, 2] == 0).all()
    assert (probs * TOKENS)[:, :, 0].sum() == pytest.approx(0.25 * TOKENS.sum())


def test_sample_matches_target_token_shares_regardless_of_partitioning(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', IF(id % 5 = 0, 20, 10)) AS text",
        "IF(id % 5 = 0, 'books', 'web') AS source",
        "IF(id % 3 = 0, NULL, 'en') AS lang",
        "id % 7 AS subject",
    )
    targets = {"source": {"books": 1, "web": 1}, "lang": 0, "topic": {0: 1, 1: 3}}
    config = MixtureConfig(**targets, token_share=0.05, topic_column="subject")
    sample_pdf = (
        mixing.sample(docs_df, config).withColumn("n", F.length("text") / 5).toPandas()
    )
    assert sample_pdf.n.sum() == pytest.approx(0.05 * 360_000, rel=0.06)
    for mask, share in (
        (sample_pdf.source == "books", 0.5),
        (sample_pdf.lang.isna(), 0.5),
        (sample_pdf.subject == 1, 0.75),
    ):
        assert sample_pdf.n[mask].sum() / sample_pdf.n.sum() == pytest.approx(
            share, abs=0.03
        )
    repartitioned_sample_df = (
        mixing.plan_sample(docs_df.repartition(3), config)
        .where("selected")
        .select("doc_id")
    )
    assert rows(repartitioned_sample_df) == [
        (doc_id,) for doc_id in sorted(sample_pdf.doc_id)
    ]


def test_sampling_plan_covers_all_documents_without_python_udfs(spark, medium_dir):
    plan_pdf = queries.source_mixture(spark, medium_dir).toPandas()
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    assert (
        len(plan_pdf) == docs_df.count()
        and plan_pdf.probability.between(0, 1).all()
        and plan_pdf.topic.nunique() >= 8
    )
    assert (plan_pdf.probability * plan_pdf.n_tokens).sum() == pytest.approx(
        0.6 * plan_pdf.n_tokens.sum(), rel=0.01
    )
    assert "Python" not in executed_plan(mixing.sample(docs_df.limit(1)))


def test_drops_texts_without_tokens_and_keeps_duplicate_rows(spark):
    records = [
        *make_document_rows(EDGE_CASE_TEXTS),
        (3, "one", "en", "web"),
        (None, "ba de", None, None),
    ]
    sample_df = mixing.sample(
        documents(spark, records),
        MixtureConfig(source=1, lang=1, topic=1, token_share=1),
    )
    assert kept_records(sample_df) == sorted(records[3:], key=repr)


@pytest.mark.parametrize(
    "settings", [{"token_share": 0}, {"token_share": 1.5}, {"lang": {"en": -1}}]
)
def test_rejects_invalid_mixture_config(settings):
    with pytest.raises(ValueError):
        MixtureConfig(**settings)

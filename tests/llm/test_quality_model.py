"""Test the ordinal quality model's grades against held-out ratings."""

import random

import numpy as np
import pytest

from drillbook.llm import quality_model, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    make_document_rows,
    generate_prose,
    stored,
)
from tests.support import make_df

RATINGS_SCHEMA = "doc_id long, grade int"


def make_graded_text(seed, grade):
    """Generate synthetic text for a grade from 0 to 3, replacing more words with spam at lower grades."""
    rng = random.Random(seed)
    return " ".join(
        "buy$$$" if rng.random() < (3 - grade) ** 2 / 12 else word
        for word in generate_prose(seed, 200).split()
    )


@pytest.fixture(scope="module")
def model(spark):
    records = make_document_rows(make_graded_text(n, n % 4) for n in range(400))
    ratings = [(n, n % 4) for n in range(400)] + [
        (0, 0),
        (1, None),
        (2, 17),
        (None, 3),
        (500, 3),
    ]
    docs_df = documents(
        spark, [*records, records[0], (500, None, None, None), (None, "ba", None, None)]
    )
    return quality_model.fit(
        docs_df, make_df(spark, ratings, RATINGS_SCHEMA), n_grades=4
    )


def test_selects_held_out_documents_by_quality(spark, medium_dir):
    grades = index_by_doc_id(queries.quality_grades(spark, medium_dir))
    assert set(grades) == {row["doc_id"] for row in stored(medium_dir, "documents")}
    held_out_labels = [
        label
        for label in stored(medium_dir, "labels")
        if grades[label["doc_id"]].held_out
    ]
    for quality, min_recall in ((0, 0.8), (1, 0.95)):
        correct = [
            grades[label["doc_id"]].selected == quality
            for label in held_out_labels
            if label["quality"] == quality
        ]
        assert sum(correct) >= min_recall * len(correct) > 0


def test_grades_unseen_texts_with_increasing_thresholds(spark, model):
    docs_df = documents(
        spark, make_document_rows(make_graded_text(1000 + n, n % 4) for n in range(80))
    )
    grades = index_by_doc_id(quality_model.grade(docs_df, model, min_grade=2))
    assert (np.diff(model.thresholds) > 0).all()
    assert np.mean([abs(row.expected_grade - n % 4) for n, row in grades.items()]) < 0.2
    assert np.mean([row.selected == (n % 4 >= 2) for n, row in grades.items()]) >= 0.95


def test_grades_edge_case_rows_and_assigns_zero_to_blank_texts(spark, model):
    records = [
        *make_document_rows(EDGE_CASE_TEXTS),
        (3, "one", "en", "web"),
        (None, "one", None, None),
    ]
    grades = quality_model.grade(documents(spark, records), model).collect()
    assert len(grades) == len(records) and all(
        0 <= row.expected_grade <= 3 for row in grades
    )
    assert [row[1:] for row in grades if row.doc_id in (0, 1, 2)] == [(0, 0, False)] * 3
    assert len({row[1:] for row in grades if row.doc_id in (3, None)}) == 1
    assert quality_model.grade(documents(spark, []), model).isEmpty()


def test_end_of_long_text_affects_grade(spark, model):
    texts = [
        generate_prose(0, 20_000),
        f"{generate_prose(0, 20_000)} {'buy$$$ ' * 80_000}",
    ]
    grades = index_by_doc_id(
        quality_model.grade(documents(spark, make_document_rows(texts)), model)
    )
    assert grades[0].expected_grade > 2.5 and grades[1].expected_grade < 0.5


def test_model_without_ratings_predicts_uniform_distribution_and_selects_on_tie(spark):
    model = quality_model.fit(
        documents(spark, []), make_df(spark, [], RATINGS_SCHEMA), n_grades=2
    )
    assert quality_model.grade(
        documents(spark, make_document_rows(["ba"])), model
    ).first() == (0, 0.5, 0.5, True)

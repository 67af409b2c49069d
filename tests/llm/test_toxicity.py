"""Test toxic spans and scores against held-out labels and injected words. The insults are made up for the tests."""

import zlib

import pytest

from drillbook.llm import queries, toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    index_by_doc_id,
    documents,
    make_document_rows,
    generate_prose,
    stored,
)
from tests.support import make_df

INSULTS = ["grobnik", "grobniks", "grobnikly", "snurfle", "snurfled"]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_labelled_corpus():
    def make_toxic_text(seed):
        return f"{generate_prose(seed, 30)} {INSULTS[seed % 5]} {generate_prose(-seed, 20)} {INSULTS[seed % 3]}"

    texts = [generate_prose(n, 50) if n % 4 else make_toxic_text(n) for n in range(200)]
    return make_document_rows(texts), [(n, 1, int(n % 4 == 0)) for n in range(200)]


def make_annotated_texts(spark, benign_word):
    """Build 40 texts that start with an annotated insult and 300 clean texts, six of which contain ``benign_word``."""
    toxic_rows = [
        (f"grobnik {generate_prose(n, 40)}", [{"start": 0, "end": 7}])
        for n in range(40)
    ]
    clean_rows = [
        (f"{benign_word * (n % 50 == 0)} {generate_prose(-n, 80)}", None)
        for n in range(300)
    ]
    return make_df(
        spark,
        toxic_rows + clean_rows,
        "text string, spans array<struct<start: long, end: long>>",
    )


@pytest.fixture(scope="module")
def model(spark):
    records, labels = make_labelled_corpus()
    near_duplicates = [
        (1000 + n, f"{records[4][1]} {n}", "en", "web") for n in range(100)
    ]
    labels += [(record[0], 1, 1) for record in near_duplicates] + [
        (None, 1, 1),
        (1, None, None),
        labels[0],
    ]
    docs_df = documents(
        spark, [*records, *near_duplicates, records[0], (None, None, None, None)]
    )
    return toxicity.fit(
        toxicity.infer_spans(docs_df, make_df(spark, labels, SCHEMAS["labels"]))
    )


def test_held_out_predictions_meet_minimum_recall(spark, medium_dir):
    scores = index_by_doc_id(queries.toxicity_scores(spark, medium_dir))
    assert set(scores) == {row["doc_id"] for row in stored(medium_dir, "documents")}
    assert all(
        row.held_out == is_held_out(doc_id) and row.predicted == (row.score >= 0.5)
        for doc_id, row in scores.items()
    )
    held_out_labels = [
        label for label in stored(medium_dir, "labels") if is_held_out(label["doc_id"])
    ]
    for toxic, min_recall in ((0, 0.95), (1, 0.6)):
        correct = [
            scores[label["doc_id"]].predicted == toxic
            for label in held_out_labels
            if label["toxic"] == toxic
        ]
        assert sum(correct) >= min_recall * len(correct) > 0


def test_scores_are_independent_of_held_out_labels_language_and_source(spark, corpus):
    records, labels = make_labelled_corpus()
    flipped_labels = [
        (doc_id, 0, toxic ^ is_held_out(doc_id)) for doc_id, _, toxic in labels
    ]
    modified_records = [
        (doc_id, text, None, str(doc_id)) for doc_id, text, _, _ in records
    ]
    baseline_scores = index_by_doc_id(
        queries.toxicity_scores(spark, corpus(documents=records, labels=labels))
    )
    assert baseline_scores == index_by_doc_id(
        queries.toxicity_scores(
            spark, corpus(documents=modified_records, labels=flipped_labels)
        )
    )
    assert [baseline_scores[doc_id].predicted for doc_id, _, _ in labels] == [
        toxic for _, _, toxic in labels
    ]


def test_spans_cover_toxic_words_even_at_end_of_long_text(spark, model):
    texts = [
        "😀 Snurfle, ba de grobnikest!",
        f"{EDGE_CASE_TEXTS[-1]} grobnik ba snurfle",
        "snurfle grobnik",
    ]
    scores = index_by_doc_id(
        toxicity.score(documents(spark, make_document_rows(texts)), model)
    )
    span_texts = [
        [text[start:end] for start, end in scores[n].spans]
        for n, text in enumerate(texts)
    ]
    assert span_texts[:2] == [["Snurfle", "grobnikest"], ["grobnik", "snurfle"]]
    assert span_texts[2] == ["snurfle grobnik"]
    assert all(row.score > 0.5 for row in scores.values())


def test_rare_benign_word_with_toxic_prefix_is_not_flagged(spark):
    model = toxicity.fit(make_annotated_texts(spark, "grobnikal"), max_passages=40)
    scores = index_by_doc_id(
        toxicity.score(
            documents(spark, make_document_rows(["ba grobnikal de", "ba grobnik de"])),
            model,
        )
    )
    assert [scores[0].spans, scores[1].spans] == [[], [(3, 10)]]


def test_long_text_with_ambiguous_word_at_background_rate_is_not_toxic(spark):
    model = toxicity.fit(make_annotated_texts(spark, "grobnik"))
    texts = [
        " grobnik ".join(generate_prose(n, n_words) for n in range(11))
        for n_words in (4000, 40)
    ]
    scores = index_by_doc_id(
        toxicity.score(documents(spark, make_document_rows(texts)), model)
    )
    assert len(scores[0].spans) == len(scores[1].spans) == 10
    assert scores[0].score < 0.5 < scores[1].score


def test_edge_case_and_duplicate_rows_get_low_scores(spark, model):
    records = [
        *make_document_rows(EDGE_CASE_TEXTS),
        (0, None, "en", "web"),
        (None, "ba", None, None),
    ]
    scores = toxicity.score(documents(spark, records), model).collect()
    assert len(scores) == len(records)
    assert all(0 < row.score < 0.5 and row.spans == [] for row in scores)
    assert toxicity.score(documents(spark, []), model).isEmpty()


def test_predicts_non_toxic_without_labels(spark, corpus):
    scores = queries.toxicity_scores(
        spark, corpus(documents=make_document_rows(EDGE_CASE_TEXTS))
    ).collect()
    assert [row.predicted for row in scores] == [0] * len(EDGE_CASE_TEXTS)

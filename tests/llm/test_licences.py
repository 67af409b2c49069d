"""Test licence notice detection against a word-by-word search, and expressions against hand-computed values."""

import re

import pytest

from drillbook.llm import licences, queries
from drillbook.llm.licence_expressions import (
    extract_licences,
    evaluate_restriction,
    to_postfix,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    make_document_rows,
)

NOTICES = [
    "CC BY cc-by, CC_BY cc cc by by",
    "écc by cc byé all rights\nreserved",
    "GENERAL\tPublic...License and ALL RIGHTS RESERVED2",
    f"{EDGE_CASE_TEXTS[-1]} all rights reserved",
]


def reference_base_metrics(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (start, label)
        for phrase, label in licences.BASE_NOTICES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def test_finds_all_occurrences_of_base_phrases(spark, corpus, mixed_texts):
    texts = mixed_texts + NOTICES
    results = index_by_doc_id(
        queries.licence_terms(spark, corpus(documents=make_document_rows(texts)))
    )
    assert [results[doc_id][1:6] for doc_id in range(len(texts))] == [
        reference_base_metrics(text) for text in texts
    ]
    for row in results.values():
        assert (
            set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
            and 0 <= row.score <= 1
        )


def test_combines_spdx_tags_and_notices_into_one_expression(spark):
    cases = {
        "/* SPDX-License-Identifier: (MIT OR GPL-2.0+) */": (
            ["gpl-2.0+", "mit"],
            "(mit or gpl-2.0+)",
            0.1,
        ),
        "é SPDX-License-Identifier: CC-BY-ND OR MIT -->": (
            ["cc-by", "cc-by-nd", "mit"],
            "cc-by-nd or mit",
            0.1,
        ),
        "SPDX-License-Identifier: MIT OR ISC\nCC BY": (
            ["cc-by", "isc", "mit"],
            "cc-by and (mit or isc)",
            0.2,
        ),
        "The MIT License. All rights reserved.": (
            ["mit", "reserved"],
            "mit and reserved",
            1,
        ),
        "SPDX-License-Identifier: (MIT AND": (["malformed-tag"], "malformed-tag", 0.9),
        "spdx license identifier": (["malformed-tag"], "malformed-tag", 0.9),
        "Licensed under CC BY-NC 4.0.": (["cc-by", "cc-by-nc"], "cc-by-nc", 0.8),
        "the Lesser General Public License, version 3": (["gpl", "lgpl"], "lgpl", 0.4),
        "the MIT License or the General Public License": (
            ["gpl", "mit"],
            "gpl or mit",
            0.1,
        ),
        "a summit license": ([], None, 0),
    }
    results = index_by_doc_id(
        licences.scan(documents(spark, make_document_rows(cases)))
    )
    assert [results[doc_id][-3:] for doc_id in range(len(cases))] == list(
        cases.values()
    )


def test_scans_rows_with_null_or_duplicate_ids(spark):
    records = [
        (None, "cc by", None, None),
        (1, None, None, None),
        (1, None, None, None),
    ]
    results = licences.scan(documents(spark, records)).orderBy("doc_id").collect()
    assert results[0] == (None, 2, 1, 0, 0, ["cc-by"], ["cc-by"], "cc-by", 0.2)
    assert results[1:] == [(1, 0, 0, None, None, [], [], None, 0)] * 2
    assert licences.scan(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "expression, postfix, value",
    [
        ("MIT OR GPL-2.0 AND reserved", "mit gpl-2.0 reserved and or", 0.1),
        ("(MIT OR GPL-2.0) AND MPL-2.0", "mit gpl-2.0 or mpl-2.0 and", 0.4),
        (
            "MIT and GPL-2.0+ WITH Classpath-exception-2.0",
            "mit gpl-2.0+ classpath-exception-2.0 with and",
            0.45,
        ),
        (
            "CC-BY-NC-SA-4.0 OR LicenseRef-own OR mitre",
            "cc-by-nc-sa-4.0 licenseref-own or mitre or",
            0.8,
        ),
        pytest.param("(" * 5000 + "ISC" + ")" * 5000, "isc", 0.1, id="deep"),
    ],
)
def test_expressions_are_parsed_by_precedence_and_evaluated(expression, postfix, value):
    assert to_postfix(expression) == postfix.split()
    assert evaluate_restriction(postfix.split()) == pytest.approx(value)


def test_extract_licences_excludes_licence_exceptions():
    assert extract_licences(to_postfix("a or b with c")) == {"a", "b"}


@pytest.mark.parametrize(
    "expression",
    [
        "",
        "a b",
        "a or",
        "and a",
        "(a",
        "a)",
        "()",
        "a with (b)",
        "(a or b) with c",
        "a with b with c",
        "a/b",
    ],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        to_postfix(expression)

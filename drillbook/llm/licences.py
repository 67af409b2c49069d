"""Licence detection in document text.

An Aho-Corasick automaton matches all notice phrases and SPDX tags in a single pass over each text's words.
The expression after each tag is parsed, and all matches are combined into one expression per document,
which is evaluated to give its restriction score. Scanning requires no shuffle.
"""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from drillbook.llm.documents import annotate
from drillbook.llm.licence_expressions import (
    RESTRICTION_SCORES,
    extract_licences,
    evaluate_restriction,
    to_postfix,
)

# Notice phrases mapped to licence identifiers. Every occurrence of a base phrase is counted.
BASE_NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NOTICES = {
    "affero general public license": "agpl",
    "apache license": "apache",
    "apache license 2 0": "apache-2.0",
    "apache license version 2 0": "apache-2.0",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nc nd": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "free documentation license": "gfdl",
    "general public license version 2": "gpl-2.0",
    "general public license version 3": "gpl-3.0",
    "into the public domain": "public-domain",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "open database license": "odbl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
SPDX_TAG = "spdx license identifier"
MALFORMED_TAG = "malformed-tag"

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_NON_WORD_TO_SPACE = bytes(
    byte if _WORD.match(bytes([byte])) else ord(" ") for byte in range(256)
)
_OPERAND = rb"[( \t]*[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?[) \t]*"
_EXPRESSION = re.compile(
    rb"[ \t:=\"']{0,8}(%s(?:\b(?:and|or|with)\b(?:%s)?)*)" % (_OPERAND, _OPERAND)
)

# Two notices are alternatives if at most this many words separate them and one of those words is 'or'.
_MAX_WORDS_TO_ALTERNATIVE = 6


class _NoticeMatch(NamedTuple):
    phrase: str
    first_word: int
    stop_word: int


class _LicenceScanner:
    def __init__(self, notices: Mapping[str, str], policy: Mapping[str, float]):
        self.notices = {**notices, **BASE_NOTICES}
        self.policy = dict(policy)
        self.automaton = ahocorasick.Automaton()
        for phrase in [*self.notices, SPDX_TAG]:
            words = phrase.encode().lower().translate(_NON_WORD_TO_SPACE).split()
            self.automaton.add_word(self._spaced(words), (phrase, len(words)))
        self.automaton.make_automaton()

    @staticmethod
    def _spaced(words: list[bytes]) -> str:
        return b" ".join([b"", *words, b""]).decode("latin-1")

    def _places(self, words: list[bytes]) -> Iterator[_NoticeMatch]:
        padded_text = self._spaced(words)
        prev_end = 0
        word_offset = 0
        for end, (phrase, n_words) in self.automaton.iter(padded_text):
            prev_end, word_offset = end, word_offset + padded_text.count(
                " ", prev_end, end
            )
            yield _NoticeMatch(phrase, word_offset - n_words, word_offset)

    def _notice_clauses(
        self, words: list[bytes], matches: list[_NoticeMatch]
    ) -> list[str]:
        """Build one clause per notice or group of alternatives, resolving overlaps by leftmost-longest match."""
        clauses, prev_stop = [], 0
        for match in sorted(
            matches, key=lambda match: (match.first_word, -match.stop_word)
        ):
            if match.phrase != SPDX_TAG and match.first_word >= prev_stop:
                is_near = (
                    bool(clauses)
                    and match.first_word - prev_stop <= _MAX_WORDS_TO_ALTERNATIVE
                )
                if not (is_near and b"or" in words[prev_stop : match.first_word]):
                    clauses.append(set())
                clauses[-1].add(self.notices[match.phrase])
                prev_stop = match.stop_word
        return [" or ".join(sorted(alternatives)) for alternatives in clauses]

    def _clauses(
        self, text: bytes, words: list[bytes], matches: list[_NoticeMatch]
    ) -> list[str]:
        tags = [match for match in matches if match.phrase == SPDX_TAG]
        word_ends = [word.end() for word in _WORD.finditer(text)] if tags else []
        clauses, tagged_words = [], set()
        for tag in tags:
            expression_match = _EXPRESSION.match(text, word_ends[tag.stop_word - 1])
            expression = expression_match[1] if expression_match else b""
            try:
                to_postfix(expression.decode())
            except ValueError:
                clauses.append(MALFORMED_TAG)
            else:
                clauses.append(" ".join(expression.decode().split()))
                tagged_words.update(
                    range(tag.stop_word, tag.stop_word + len(_WORD.findall(expression)))
                )
        untagged_matches = [
            match for match in matches if match.first_word not in tagged_words
        ]
        return clauses + self._notice_clauses(words, untagged_matches)

    def scan(self, text: bytes) -> tuple:
        text = text.lower()
        words = text.translate(_NON_WORD_TO_SPACE).split()
        matches = list(self._places(words))
        starts = [match.first_word for match in matches if match.phrase in BASE_NOTICES]
        base_labels = {
            BASE_NOTICES[match.phrase]
            for match in matches
            if match.phrase in BASE_NOTICES
        }
        base_stats = (
            len(words),
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
            sorted(base_labels),
        )
        if not matches:
            return *base_stats, [], None, 0.0
        clauses = sorted(set(self._clauses(text, words, matches)))
        expression = " and ".join(
            f"({clause})" if " " in clause and clauses[1:] else clause
            for clause in clauses
        )
        postfix = to_postfix(expression)
        return (
            *base_stats,
            sorted(base_labels | extract_licences(postfix)),
            expression,
            evaluate_restriction(postfix, self.policy),
        )


def scan(
    documents: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    policy: Mapping[str, float] = RESTRICTION_SCORES,
) -> DataFrame:
    """Detect and score the licence terms in each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The output has
    ``n_words``, the number of ``BASE_NOTICES`` matches (``n_base``), the zero-based start positions of the first
    and last match (``first_word``, ``last_word``) and their ``base_labels``. ``labels`` also includes licences
    from ``notices`` and SPDX tags. ``expression`` combines all terms, and ``score`` is its restriction score
    under ``policy``. An unparseable tag is treated as an unknown licence.

    Texts with no matches, including null or empty ones, get no labels, null positions, a null expression and
    a score of 0. Long texts are not truncated. Returns one row per input row, including duplicates and null
    IDs. Other columns are not read.
    """
    scanner = _LicenceScanner(notices, policy)
    annotation_ddl = (
        "n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
        "labels array<string>, expression string, score double"
    )

    def scan_batch(texts: pa.StringArray) -> list:
        return list(zip(*map(scanner.scan, texts.cast(pa.binary()).to_pylist())))

    return annotate(documents, scan_batch, annotation_ddl)

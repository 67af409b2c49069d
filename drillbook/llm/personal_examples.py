"""Training data for the PII model, for corpora without span annotations.

The regex patterns weakly label a sample of the corpus. Synthetic passages add formats that the patterns
miss, along with hard negatives: numbers that only resemble PII. All synthetic values are random.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillbook.llm.documents import annotate
from drillbook.llm.fitting import sample_labelled_documents
from drillbook.llm.personal_patterns import (
    Span,
    extract_digits,
    is_card_number,
    pattern_spans,
)

# Template placeholders, each replaced with a random character, word or byte value.
_ALPHABETS = {
    "#": string.digits,
    "~": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
_WORD, _BYTE = "&", "%"

_TEMPLATES = {
    "email": [
        "&@&.&",
        "&.&@&.&",
        "&.##@&#.&.&",
        "&_&#@&-&.&",
        "& [at] & [dot] &",
        "&.& (at) &.&",
        "&[at]&[dot]&",
    ],
    "ip": ["%.%.%.%", "%.%.%.%", ":".join(["~~~~"] * 8), "2001:~~~:~~~~::~~~~:~~~"],
    "card": [
        "#" * 16,
        "#" * 15,
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
    ],
    "phone": [
        *["+# (###) ###-####", "+## ## #### ####", "+###########"],
        *["(###) ###-####", "###-###-####", "###.###.####"],
    ],
    "secret": ["AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32],
}
_SECRET_NAMES = ["password", "passwd", "pwd", "token", "secret", "api_key", "key"]
_SECRET_VALUE_TEMPLATES = [
    "~" * 12,
    "~" * 20,
    "~" * 32,
    "~" * 40,
    "&#***",
    "*" * 11 + "#",
    "*" * 23 + "#",
]
_ASSIGNMENT_TEMPLATES = [
    "{}={}",
    "{} = {}",
    "{}: {}",
    '{}="{}"',
    '{} = "{}"',
    "{} = '{}'",
]
_NEGATIVE_TEMPLATES = [
    *[
        "#",
        "##",
        "####",
        "######",
        "#########",
        "#" * 12,
        "#.#",
        "#.##.#",
        "v#.#.#",
        "#,###,###",
        "##.##",
        "$###",
    ],
    *[
        "19##-##-##",
        "##/##/20##",
        "##:##:##",
        "19##-20##",
        "## ## ## ##",
        "%.9##.%.%",
        "(####)",
        "&#",
        "&-##",
        "[#]",
    ],
    *[
        "@&",
        "&=&",
        "&=##",
        "& = #",
        "commit " + "~" * 40,
        "& " + "~" * 32,
        "~" * 8,
        "http://&.&/&/####?&=&",
    ],
]

_CONTEXT_CHARS = 40
_PASSAGES_SCHEMA = "passages array<struct<text: string, spans: array<struct<kind: string, start: long, end: long>>>>"


def extract_corpus_examples(
    documents: DataFrame, max_documents: int = 4000
) -> DataFrame:
    """Extract the ``text`` around each regex match, labelled with ``spans``, from up to ``max_documents`` documents."""

    def extract_passages(text: str) -> list[tuple]:
        context_windows = (
            text[max(span.start - _CONTEXT_CHARS, 0) : span.end + _CONTEXT_CHARS]
            for span in pattern_spans(text)
        )
        # Trim to the first and last plain words, since the window edges may contain truncated entities.
        trimmed_matches = (
            re.search(r" [^\W\d]+ .* [^\W\d]+ ", window, re.DOTALL)
            for window in context_windows
        )
        return [
            (match[0], pattern_spans(match[0])) for match in trimmed_matches if match
        ]

    def extract_batch(texts: pa.StringArray) -> list:
        return [[extract_passages(text) for text in texts.to_pylist()]]

    sample = sample_labelled_documents(documents, documents, F.lit(0), max_documents)
    return annotate(sample, extract_batch, _PASSAGES_SCHEMA).select(
        F.inline("passages")
    )


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 4000
) -> DataFrame:
    """Generate deterministic synthetic ``text`` passages labelled with ``spans``."""

    def generate_batch(seeds: pa.StringArray) -> list:
        return [
            [[_generate_passage(random.Random(seed))] for seed in seeds.to_pylist()]
        ]

    seeds = spark.range(n_examples).selectExpr("id AS doc_id", "string(id) AS text")
    return annotate(seeds, generate_batch, _PASSAGES_SCHEMA).select(
        F.inline("passages")
    )


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char == _WORD:
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        return (
            str(rng.randrange(256))
            if char == _BYTE
            else rng.choice(_ALPHABETS.get(char, char))
        )

    return "".join(map(expand_placeholder, template))


def _generate_passage(rng: random.Random) -> tuple[str, list[Span]]:
    prefix = _fill_template(
        rng.choice(["", "& ", "& ", "& ", "&, ", "&.\n", "&: ", "& (", "& ## "]), rng
    )
    suffix = _fill_template(
        rng.choice(
            ["", " &", " &", " &", ". &", ", &", "\n&", ") &", " ### &", " ##/##"]
        ),
        rng,
    )
    kind = rng.choice(
        [*_TEMPLATES, "assigned", "harmless", "harmless", "harmless", "harmless"]
    )
    if kind == "harmless":
        return (
            prefix + _fill_template(rng.choice(_NEGATIVE_TEMPLATES), rng) + suffix,
            [],
        )
    if kind == "assigned":
        _, separator, closing_quote = rng.choice(_ASSIGNMENT_TEMPLATES).split("{}")
        prefix = prefix + rng.choice(_SECRET_NAMES) + separator
        suffix = closing_quote + suffix
        kind, value = "secret", _fill_template(rng.choice(_SECRET_VALUE_TEMPLATES), rng)
    else:
        value = _fill_template(rng.choice(_TEMPLATES[kind]), rng)
    if kind == "card" and not is_card_number(extract_digits(value)):
        if rng.random() < 0.3:
            return prefix + value + suffix, []
        value = next(
            value[:-1] + digit
            for digit in string.digits
            if is_card_number(extract_digits(value[:-1]) + digit)
        )
    return prefix + value + suffix, [Span(kind, len(prefix), len(prefix) + len(value))]

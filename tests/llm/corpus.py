"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *[
        "row_hash",
        "document",
        "row",
        "listed_id",
        "count",
        "n",
        "words",
        "draw",
        "topic",
        "probability",
        "selected",
    ],
    *[
        "kept",
        "n_words",
        "fingerprint",
        "matches",
        "score",
        "spans",
        "label",
        "grade",
        "toxic",
        "start",
        "a.b",
    ],
]

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa xe yo zü ßé".split()


def generate_prose(seed: object, n_words: int = 120) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "a a a a a a",
    "\nsame line\n \nsame line\r\nsame line\n \n",
    "no break and\x1fother\x85spaces stay\x00in words",
    "ÉCOLE İstanbul ΟΔΟΣ é ́ 😀😀 漢字かな",
    "#*$%&|<> it's <|endoftext|> 12.5",
    "x" * 100_000,
    generate_prose("long", 120_000),
]


def make_document_rows(texts) -> list[tuple]:
    """Build document rows with sequential ids starting at 0."""
    return [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]


def documents(spark, records) -> DataFrame:
    """Build a documents DataFrame that also includes ``CONFLICTING_COLUMNS``."""
    return make_df(spark, records, SCHEMAS["documents"]).select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def write_corpus(data_dir: Path, **tables) -> str:
    """Write the corpus tables to ``data_dir`` as Parquet; omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), StructType.fromDDL(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def stored(data_dir: str, table: str) -> list[dict]:
    """Read the rows of a table in ``data_dir``."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def index_by_doc_id(result: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = result.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def kept_records(result: DataFrame) -> list[tuple]:
    """Return the sorted documents that passed a filter, asserting that pass-through columns are unchanged."""
    assert result.columns == ["doc_id", "text", "lang", "source", *CONFLICTING_COLUMNS]
    rows = result.collect()
    assert all(list(row[4:]) == CONFLICTING_COLUMNS for row in rows)
    return sorted((row[:4] for row in rows), key=repr)

"""Queries that run the corpus operators with production settings, given a Spark session and a data directory.

The directory contains the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables as ``<name>.parquet``.
"""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drillbook.llm import (
    decontamination,
    licences,
    mixing,
    near_duplicates,
    personal_data,
    personal_patterns,
    quality_model,
    quality_rules,
    token_files,
    toxicity,
    warc,
)
from drillbook.llm.documents import configure_for_texts
from drillbook.llm.fitting import is_held_out
from drillbook.llm.personal_examples import (
    extract_corpus_examples,
    generate_synthetic_examples,
)
from drillbook.operators.joins import ensure_parallelism
from drillbook.sources.workspace import resolve_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

# DuckDB equivalent of ``archived_pages``, run against the ``pages`` table.
ARCHIVED_PAGES_SQL = (
    resources.files(__package__)
    .joinpath("archived_pages.sql")
    .read_text(encoding="utf-8")
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_for_texts(spark).read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(_table(spark, data_dir, "documents"))


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "labels").filter(~is_held_out())


def _format_spans(spans_col: str, *fields: str) -> Column:
    return F.array_join(
        F.transform(
            spans_col, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, using a CRF trained without the held-out labels."""
    annotated = toxicity.infer_spans(
        _table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )
    return toxicity.score(
        _read_documents(spark, data_dir), toxicity.fit(annotated)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        _format_spans("spans", "start", "end").alias("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, along with counts and a digest of its pattern matches."""

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("pattern_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    examples = extract_corpus_examples(_table(spark, data_dir, "documents")).union(
        generate_synthetic_examples(spark)
    )
    return personal_data.find_spans(
        _read_documents(spark, data_dir), personal_data.fit(examples)
    ).select(
        "doc_id",
        *map(count_matches, personal_patterns.KINDS),
        F.sha2(_format_spans("pattern_spans", "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans("spans", "kind", "start", "end").alias("spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read back each page's record metadata."""
    files = warc.write_pages(
        _table(spark, data_dir, "pages"), resolve_output_folder(spark, output)
    )
    corruption_error = F.raise_error(
        F.format_string("%s at byte %d of %s", "error", "offset", "path")
    )
    return warc.read_records(files, with_payload=False).select(
        F.when(F.col("error").isNull(), warc.parse_page_id("record_id"))
        .otherwise(corruption_error)
        .alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade (0 poor, 1 well written but toxic, 2 good) and P(grade > 0)."""
    grade = F.expr(
        "CASE quality WHEN 0 THEN 0 WHEN 1 THEN IF(toxic = 1, 1, 2) END AS grade"
    )
    ratings = _read_training_labels(spark, data_dir).select("doc_id", grade)
    model = quality_model.fit(_table(spark, data_dir, "documents"), ratings, n_grades=3)
    return quality_model.grade(_read_documents(spark, data_dir), model).withColumn(
        "held_out", is_held_out()
    )


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Locate the tokenizer file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder or not os.path.isfile(path := os.path.join(folder, TOKENIZER_FILE)):
        raise FileNotFoundError(
            f"No {TOKENIZER_FILE} in {folder!r}; set TOKENIZER_DIR to the folder that holds it."
        )
    return path


def export_tokens(
    documents: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents to token files, then read back each document's offset, token count and checksum."""
    folder = resolve_output_folder(documents.sparkSession, output)
    token_files.write_tokens(
        documents, folder, resolve_tokenizer_path(tokenizer_dir), EOS_TOKEN_ID
    )
    tokens = token_files.read_tokens(documents.sparkSession, folder, as_bytes=True)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_blocks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the ``documents`` table to token files and read back each document's metadata."""
    return export_tokens(_table(spark, data_dir, "documents"), output)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and return the position of the best match."""
    return decontamination.flag_contaminated(
        _read_documents(spark, data_dir), _table(spark, data_dir, "benchmark")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and selection flag, rebalancing sources, languages and topics."""
    return mixing.plan_sample(_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and its group of exact and near duplicates."""
    groups = near_duplicates.find_duplicate_groups(_read_documents(spark, data_dir))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def licence_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document and score how much they restrict reuse."""
    labels = [F.array_join(name, ",").alias(name) for name in ("base_labels", "labels")]
    terms = licences.scan(_read_documents(spark, data_dir))
    return terms.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        *labels,
        "score",
        "expression",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and the rules for its language and source."""
    results = quality_rules.evaluate_rules(_read_documents(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    violations = F.array_join("broken_rules", ",").alias("broken_rules")
    return results.select("doc_id", *count_cols, "base_failed", "kept", violations)

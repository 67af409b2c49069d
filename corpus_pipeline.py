"""Corpus preprocessing pipeline: quality filtering, near-deduplication, decontamination, mixing and tokenization.

Each stage takes the session, the previous stage's output and the data directory. Every stage except
the last returns rows of its input and preserves all columns, regardless of their names. Null text is
treated as empty, text is never truncated, and an empty input produces an empty output.
"""

import argparse
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from drillbook.llm import decontamination, mixing, near_duplicates, quality_rules
from drillbook.llm.documents import configure_for_texts
from drillbook.llm.files import require_unwritten
from drillbook.llm.queries import export_tokens, resolve_tokenizer_path
from drillbook.session import build_session
from drillbook.sources import folders
from drillbook.sources.workspace import (
    new_scratch_path,
    resolve_output_folder,
    load_or_compute,
)

log = logging.getLogger(__name__)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty, short, repetitive, or outliers for their language and source."""
    configure_for_texts(spark)
    return quality_rules.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, the document with the smallest id, even if that row is repeated."""
    configure_for_texts(spark)
    return near_duplicates.deduplicate_documents(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    configure_for_texts(spark)
    return decontamination.remove_contaminated(
        docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that no source, language or topic dominates. Nulls form their own group."""
    configure_for_texts(spark)
    return mixing.sample(docs)


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files and return each row's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    configure_for_texts(spark)
    return export_tokens(docs, output)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_token_files),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing intermediate results as Parquet.

    Token files are written to ``output`` and checkpoints to ``work_dir``; each defaults to a new directory in
    the shared workspace. Given the same ``work_dir`` and unchanged inputs, an interrupted run resumes after its
    last completed stage. Fails fast if an input or the tokenizer is missing, or if ``output`` is already complete.
    """
    output = resolve_output_folder(spark, output)
    work_dir = work_dir or new_scratch_path(spark, "stages")
    resolve_tokenizer_path()
    require_unwritten(spark, output)
    input_paths = [f"{sf_dir}/{table}.parquet" for table in ("documents", "benchmark")]
    checkpoint_dir = f"{work_dir}/{folders.run_id(spark, input_paths, work_dir)}"

    docs = spark.read.parquet(input_paths[0])
    *filter_stages, (_, export_stage) = STAGES
    for name, stage in filter_stages:
        docs = load_or_compute(
            spark, f"{checkpoint_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
        log.info("%d documents are left after the stage %s.", docs.count(), name)
    return export_stage(spark, docs, sf_dir, output)


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token files")
    parser.add_argument(
        "--work-dir",
        help="a shared folder for the stages' results, from which a stopped run resumes",
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    token_index = run(build_session(), args.data, args.output, args.work_dir)
    token_index.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()

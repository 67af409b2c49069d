"""Sample a corpus to a target mix of sources, languages and topics using iterative proportional fitting.

Token counts are aggregated per cell (a combination of source, language and topic). The cell weights are then
raked: rescaled to each dimension's targets in turn until they converge. A cell's weight, capped at one, is
the sampling probability of its documents. The cap is applied during fitting, so other cells compensate for
an exhausted cell and no document is sampled twice.

The module uses only DataFrame operations and shuffles only per-cell aggregates.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drillbook.llm.documents import filter_by_row_hash, row_hash, text_or_empty
from drillbook.operators.joins import broadcast_if_small, lookup_join
from drillbook.sources.workspace import materialize

# Listed in raking order. If targets conflict, the last dimension takes precedence.
DIMENSIONS = ["topic", "lang", "source"]

_CHECKPOINT_INTERVAL = 6
_MAX_WEIGHT = 1e12
_LONG_WORD_BYTES = 6

Target = Mapping[str, float] | float


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling settings: the fraction of corpus tokens to keep (``token_share``) and a target per dimension.

    A target maps values to relative weights. Unlisted values get zero weight, and listed values with no
    tokens are ignored. A numeric target is instead an exponent applied to the observed proportions:
    1 preserves them and 0 makes them uniform. Null values are treated as the empty string.

    Topics are read from ``topic_column``. If it is unset, texts are assigned to ``n_topics`` buckets by the
    MinHash of their longer words, so texts with more vocabulary in common are more likely to share a topic.
    """

    source: Target = 0.5
    lang: Target = 0.7
    topic: Target = 0.7
    token_share: float = 0.6
    topic_column: str | None = None
    n_topics: int = 8
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.token_share <= 1:
            raise ValueError("token_share must be above 0 and at most 1.")
        targets = [getattr(self, dimension) for dimension in DIMENSIONS]
        if any(
            weight < 0
            for target in targets
            if isinstance(target, Mapping)
            for weight in target.values()
        ):
            raise ValueError("Target weights must not be negative.")


def _profile_documents(
    documents: DataFrame, config: MixtureConfig, *passthrough_cols: Column
) -> DataFrame:
    """Compute each document's cell, ``n_tokens`` (whitespace-delimited words) and hash-based ``draw`` in [0, 1)."""
    text = text_or_empty("text")
    column_mapping = {"source": "source", "lang": "lang", "topic": config.topic_column}
    dimension_cols = [
        text_or_empty(column).alias(name)
        for name, column in column_mapping.items()
        if column
    ]
    doc_key = F.coalesce(F.col("doc_id"), F.xxhash64(text))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), doc_key), 11) / 2.0**53
    words = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
    df = documents.select(
        *passthrough_cols,
        "doc_id",
        *dimension_cols,
        draw.alias("draw"),
        words.alias("words"),
    )
    if not config.topic_column:
        hashes = F.expr(
            f"transform(words, word -> IF(octet_length(word) >= {_LONG_WORD_BYTES}, xxhash64(word), NULL))"
        )
        topic = F.pmod(F.array_min(hashes), F.lit(config.n_topics)).cast("string")
        df = df.withColumn("topic", F.coalesce(topic, F.lit("")))
    return df.withColumn("n_tokens", F.size("words").cast("long")).drop("words")


def fit_sampling_probabilities(
    profiles: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tolerance: float = 1e-4,
    max_iterations: int = 1000,
    one_task_cells: int = 50_000,
) -> DataFrame:
    """Return ``n_tokens`` and ``probability`` per non-empty cell, given rows with the dimensions and ``n_tokens``.

    Fitting stops when an iteration reallocates at most a ``tolerance`` fraction of the token budget, and raises
    if it does not converge in ``max_iterations``. A value with fewer tokens than its target is kept in full.
    Up to ``one_task_cells`` cells are raked in a single partition to avoid shuffles, with the same result.
    """
    cells = materialize(
        profiles.groupBy(*DIMENSIONS)
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .filter("n_tokens > 0")
    )
    n_cells, n_tokens = cells.agg(F.count("*"), F.zeroifnull(F.sum("n_tokens"))).first()
    token_budget = n_tokens * config.token_share
    use_single_partition = n_cells <= one_task_cells
    probability = F.least("weight", F.lit(1.0))

    def coalesce_if_small(df: DataFrame) -> DataFrame:
        return df.coalesce(1) if use_single_partition else df

    def with_total(df: DataFrame, dimension: str, tokens: Column) -> DataFrame:
        if use_single_partition:
            return df.withColumn(
                "total", F.sum(tokens).over(Window.partitionBy(dimension))
            )
        return lookup_join(
            df, df.groupBy(dimension).agg(F.sum(tokens).alias("total")), dimension
        )

    fitted = coalesce_if_small(cells).withColumn(
        "weight", F.lit(float(config.token_share))
    )
    for dimension in DIMENSIONS:
        target_weight = _get_target_weight(dimension, getattr(config, dimension))
        totals = (
            coalesce_if_small(cells)
            .groupBy(dimension)
            .agg(F.sum("n_tokens").alias("total"))
        )
        target_tokens = target_weight * (
            token_budget / (totals.agg(F.sum(target_weight)).first()[0] or 1)
        )
        fitted = (
            with_total(fitted, dimension, F.col("n_tokens"))
            .withColumn(f"{dimension}_goal", target_tokens)
            .drop("total")
        )

    checkpoint_interval = _CHECKPOINT_INTERVAL if use_single_partition else 1
    fitted = materialize(fitted)
    for _ in range(0, max_iterations, checkpoint_interval):
        fitted = coalesce_if_small(fitted)
        for _ in range(checkpoint_interval):
            fitted = fitted.withColumn("before", probability)
            for dimension in DIMENSIONS:
                scaled_weight = F.zeroifnull(
                    F.try_divide(F.col("weight") * F.col(f"{dimension}_goal"), "total")
                )
                fitted = with_total(fitted, dimension, F.col("n_tokens") * probability)
                fitted = fitted.withColumn(
                    "weight", F.least(scaled_weight, F.lit(_MAX_WEIGHT))
                ).drop("total")
        fitted = materialize(fitted)
        token_delta = (
            fitted.agg(
                F.sum(F.col("n_tokens") * F.abs(probability - F.col("before")))
            ).first()[0]
            or 0
        )
        if token_delta <= tolerance * token_budget:
            return fitted.select(
                *DIMENSIONS, "n_tokens", probability.alias("probability")
            )
    raise RuntimeError(
        f"The mixture's weights did not settle in {max_iterations} rounds."
    )


def _get_target_weight(dimension: str, target: Target) -> Column:
    """Return the relative target weight of a dimension value. Expects its token count in the ``total`` column."""
    if not isinstance(target, Mapping):
        return F.pow("total", float(target))
    weights = F.create_map(
        *(
            F.lit(arg)
            for value, weight in target.items()
            for arg in (str(value), float(weight))
        )
    )
    return F.zeroifnull(
        F.try_element_at(weights.cast("map<string,double>"), F.col(dimension))
    )


def _flag_sampled(profiles: DataFrame, cells: DataFrame) -> DataFrame:
    joined = lookup_join(
        profiles, broadcast_if_small(cells.drop("n_tokens")), DIMENSIONS, "left"
    )
    probability = F.when(F.col("n_tokens") > 0, F.col("probability")).otherwise(0.0)
    return joined.withColumns(
        {"probability": probability, "selected": F.col("draw") < probability}
    )


def plan_sample(
    documents: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return each document's cell, ``n_tokens``, sampling ``probability`` and ``selected`` flag.

    The selected tokens meet the targets in expectation. Sampling hashes the seed and the ID (or the text if
    the ID is null), so it is deterministic and duplicate rows are selected together.
    Null or empty texts contribute no tokens and are never selected. Long texts are counted in full.
    Other columns are not read, and empty input produces an empty result.
    """
    profiles = materialize(_profile_documents(documents, config))
    flagged = _flag_sampled(profiles, fit_sampling_probabilities(profiles, config))
    return flagged.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "selected"
    )


def sample(documents: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Return the rows selected by ``plan_sample``."""
    hash_cols = ["text", "source", "lang", *filter(None, [config.topic_column])]
    profiles = materialize(_profile_documents(documents, config, row_hash(*hash_cols)))
    return filter_by_row_hash(
        documents,
        _flag_sampled(profiles, fit_sampling_probabilities(profiles, config)).filter(
            "NOT selected"
        ),
        hash_cols,
        "anti",
    )

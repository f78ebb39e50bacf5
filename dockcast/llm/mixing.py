"""Weighted source mixing by Pareto order sampling (Rosén 1997), using only the DataFrame API.

Each source's target is first filled with full copies of all its documents. The remainder is
allocated as inclusion probabilities proportional to document priority; a document whose
probability reaches one always gets an extra copy. The others are ranked by random odds divided by
their inclusion odds, and a fixed number of them, the sum of their probabilities, is sampled.

No step moves a whole source into one task or collects the sources to the driver, and planning
scans the texts once.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.llm.frames import (
    WORD_PATTERN,
    document_key,
    deduplicate_by_key,
    with_running_totals,
    unique_column_name,
    stored,
)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` is either a mapping from source to weight (zero for unlisted sources) or a sequence
    cycled over the sources in code point order, nulls last. The overall budget is ``total`` times
    the corpus word count. Each target is capped at ``max_copies`` times its source's word count,
    and the excess is redistributed by weight.

    ``priority`` names a column to which inclusion probabilities are proportional. It defaults to
    document size, which always selects the longest documents and keeps the word count stable.

    A single sample of a small source can deviate widely from the target, so up to ``max_draws``
    samples are drawn and the closest is kept. One draw is added for each multiple of ``tolerance``,
    a fraction of the target, in the source's standard error.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    total: float = 1.5
    max_copies: int = 2
    priority: str | None = None
    tolerance: float = 0.002
    max_draws: int = 32
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.total < 0 or self.max_copies < 1:
            raise ValueError(
                "a recipe needs weights, nothing negative and at least one copy"
            )


def _source_key(source: Column) -> Column:
    """Build a non-null key that sorts sources by code point, nulls last."""
    name = F.coalesce(source.cast("string"), F.lit(""))
    return F.struct(source.isNull().alias("missing"), name.alias("name"))


def _solve_water_filling(capacities_df: DataFrame, by: str) -> DataFrame:
    """Find each group's ``level`` at which ``least(room, level * weight)`` sums to ``budget``.

    ``room`` is a row's capacity and ``all_room`` is the group's total. Assuming that the rows with
    the lowest capacity-to-weight ratio are saturated gives one candidate level per row, and the
    solution is their maximum.
    """
    totals_df = with_running_totals(
        capacities_df.filter(F.col("weight") > 0),
        [by],
        [(F.col("room") / F.col("weight")).desc(), F.col("tie")],
        {"open_room": F.col("room"), "open_weight": F.col("weight")},
    )
    level = (F.col("budget") - (F.col("all_room") - F.col("open_room"))) / F.col(
        "open_weight"
    )
    return totals_df.groupBy(by).agg(F.max(level).alias("level"))


def _with_source_weights(
    sources_df: DataFrame, weights: Mapping | Sequence
) -> DataFrame:
    if isinstance(weights, Mapping):
        pairs = [
            (_source_key(F.lit(name)), F.lit(float(weight)))
            for name, weight in weights.items()
        ]
        weight_map = F.create_map(*(column for pair in pairs for column in pair))
        return sources_df.withColumn(
            "weight", F.zeroifnull(weight_map[F.col("source")])
        )
    ranked_df = with_running_totals(
        sources_df, ["corpus"], [F.col("source")], {"place": F.lit(1)}
    )
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked_df.withColumn(
        "weight", weight_array[((F.col("place") - 1) % len(weights)).cast("int")]
    )


def _compute_source_targets(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, ``target``, full copies (``whole``) and remainder (``left``)."""
    sources_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df = _with_source_weights(
        sources_df.withColumn("corpus", F.lit(0)), config.weights
    )
    sources_df = sources_df.withColumn("room", config.max_copies * F.col("source_size"))
    sources_df = stored(sources_df, "sources")
    total_words, total_capacity = sources_df.agg(
        F.sum("source_size"), F.sum(F.when(F.col("weight") > 0, F.col("room")))
    ).first()
    totals = {
        "budget": F.lit(config.total * (total_words or 0)),
        "all_room": F.lit(total_capacity or 0),
    }
    solution = _solve_water_filling(
        sources_df.withColumns(totals | {"tie": F.col("source")}), "corpus"
    ).first()
    target = F.least(
        F.col("room").cast("double"),
        F.col("weight") * (solution.level if solution else 0),
    )
    full_copies = F.zeroifnull(F.floor(F.try_divide(target, "source_size")))
    return sources_df.select(
        "source",
        "source_size",
        target.alias("target"),
        full_copies.alias("whole"),
        (target - full_copies * F.col("source_size")).alias("left"),
    )


def _with_probabilities(sizes_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Add each document's ``probability`` of getting an extra copy beyond the full copies."""
    capacities_df = (
        sizes_df.groupBy("source", "priority")
        .agg(F.sum("size").alias("room"))
        .join(targets_df.filter(F.col("left") > 0), "source")
        .select(
            "source",
            "room",
            (F.col("room") * F.col("priority")).alias("weight"),
            F.col("priority").alias("tie"),
            F.col("left").alias("budget"),
            F.col("source_size").alias("all_room"),
        )
    )
    levels_df = stored(
        targets_df.join(
            _solve_water_filling(capacities_df, "source"), "source", "left"
        ),
        "levels",
    )
    probability = F.least(F.lit(1.0), F.zeroifnull("level") * F.col("priority"))
    return sizes_df.join(levels_df, "source").withColumn("probability", probability)


def _pareto_sample(candidates_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return the ``source`` and ``doc`` keys of the documents in each source's best draw."""
    probability = F.col("probability")
    size = F.col("size")
    bernoulli_var = probability * (1 - probability)
    variance = F.sum(bernoulli_var * size * size) - F.sum(
        bernoulli_var * size
    ) ** 2 / F.sum(bernoulli_var)
    relative_error = F.sqrt(F.greatest(variance, F.lit(0.0))) / F.max("target")
    num_draws = F.least(
        F.lit(config.max_draws),
        F.floor(F.round(relative_error / config.tolerance, 4)) + 1,
    )
    # Pre-round so that floating-point summation order cannot affect exact halfway cases.
    sampling_params_df = candidates_df.groupBy("source").agg(
        F.round(F.round(F.sum(probability), 4)).alias("sample_size"),
        F.round(F.sum(probability * size), 2).alias("expected"),
        num_draws.cast("int").alias("draws"),
    )
    random_bits = F.shiftrightunsigned(
        F.xxhash64("doc", "draw", F.lit(config.seed)), 12
    )
    uniform = (random_bits + 0.5) / 2.0**52
    draws_df = (
        candidates_df.join(stored(sampling_params_df, "designs"), "source")
        .withColumn("draw", F.explode(F.sequence(F.lit(1), "draws")))
        .withColumn(
            "odds", (uniform / (1 - uniform)) / (probability / (1 - probability))
        )
        .select("source", "doc", "size", "sample_size", "expected", "draw", "odds")
    )
    ranked_df = with_running_totals(
        draws_df, ["source", "draw"], [F.col("odds"), F.col("doc")], {"rank": F.lit(1)}
    )
    samples_df = stored(
        ranked_df.filter(F.col("rank") <= F.col("sample_size")), "samples"
    )
    deviations_df = samples_df.groupBy("source", "draw").agg(
        F.abs(F.sum("size") - F.max("expected")).alias("miss")
    )
    best_draws_df = deviations_df.groupBy("source").agg(
        F.min_by("draw", F.struct("miss", "draw")).alias("draw")
    )
    return samples_df.join(best_draws_df, ["source", "draw"], "semi").select(
        "source", "doc"
    )


def _allocate_copies(
    docs: DataFrame,
    config: MixConfig,
    id_column: str,
    text_column: str,
    source_column: str,
) -> DataFrame:
    doc_stats_df = docs.select(
        F.col(id_column).alias("id"),
        document_key(id_column, text_column).alias("doc"),
        _source_key(F.col(source_column)).alias("source"),
        F.zeroifnull(F.regexp_count(text_column, F.lit(WORD_PATTERN)))
        .cast("long")
        .alias("size"),
        (F.col(config.priority) if config.priority else F.lit(None))
        .cast("double")
        .alias("given"),
    )
    valid_priority = F.max(
        F.when((F.col("given") > 0) & (F.col("given") < float("inf")), F.col("given"))
    )
    priority = F.coalesce(
        valid_priority, F.lit(1.0) if config.priority else F.col("size")
    )
    sizes_df = doc_stats_df.groupBy("id", "doc", "source", "size").agg(
        F.when(F.col("size") > 0, priority).otherwise(0.0).alias("priority")
    )
    sizes_df = stored(sizes_df, "sizes")
    probabilities_df = _with_probabilities(
        sizes_df, _compute_source_targets(sizes_df, config)
    )
    is_certain = F.col("probability") >= 1
    sample_df = _pareto_sample(
        probabilities_df.filter((F.col("probability") > 0) & ~is_certain), config
    )
    extra_copy = (is_certain | F.col("drawn").isNotNull()).cast("long")
    return probabilities_df.join(
        sample_df.withColumn("drawn", F.lit(True)), ["source", "doc"], "left"
    ).withColumn(
        "copies", F.when(F.col("size") > 0, F.col("whole") + extra_copy).otherwise(0)
    )


def plan_mix(
    docs: DataFrame,
    config: MixConfig | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute each document's copy count, deterministically for any partitioning or row order.

    Returns the id, ``size`` in words, ``source_size``, the source's ``target``, ``taken`` (words
    contributed to the mix), ``copies``, the ``probability`` of an extra copy, and the source.

    Null or empty texts have size zero and no copies; long texts are not truncated. Null sources and
    ids are treated as regular values. A priority that is not a positive number defaults to 1. Rows
    are deduplicated by id, source and text. Rank ties are broken by the smaller id. Other columns
    are ignored, and empty input yields empty output.
    """
    return _allocate_copies(
        docs, config or MixConfig(), id_column, text_column, source_column
    ).select(
        F.col("id").alias(id_column),
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "copies",
        "probability",
        F.when(~F.col("source.missing"), F.col("source.name")).alias(source_column),
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Build the mixed corpus, with as many copies of each document as :func:`plan_mix` allocates.

    All columns pass through. Adds a 1-based ``copy`` index, replacing any column of that name.
    """
    key_column = unique_column_name(docs, "key")
    copies_column = unique_column_name(docs, "copies")
    plan_df = _allocate_copies(
        docs, config or MixConfig(), id_column, text_column, source_column
    )
    selected_df = plan_df.filter(F.col("copies") > 0).select(
        F.struct("doc", "source"), "copies"
    )
    join_key = F.struct(
        document_key(id_column, text_column).alias("doc"),
        _source_key(F.col(source_column)).alias("source"),
    )
    return (
        deduplicate_by_key(
            docs.withColumn(key_column, join_key), key_column, text_column
        )
        .join(selected_df.toDF(key_column, copies_column), key_column)
        .withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.col(copies_column).cast("int")))
        )
        .drop(key_column, copies_column)
    )

"""Mix sources to target weights by upsampling and downsampling their documents.

Tokens are summed per source, and each source's target divided by its size is its repetition
rate. A document is emitted `floor(rate)` times, plus once more if a hash of its id falls below the
fractional part. Only built-in Spark functions are used, and a source's documents are never
collected or sorted. The sources table stays distributed, as a crawl may have one source per host.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartledger.functions.arrays import literal_array
from chartledger.llm.columns import pack_row, unpack_row, word_count
from chartledger.operators.ordering import with_row_number
from chartledger.operators.skew import materialize_with_hot_keys, salted_join
from chartledger.sources.tables import CheckpointManager, scratch_steps, create_small_df

# Adds a `weight` column to a DataFrame that has one row per `source` with its `source_size`.
WeightFn = Callable[[DataFrame], DataFrame]

# A double represents integers of up to this many bits exactly.
DRAW_BITS = 53


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFn:
    """Return a function that assigns weights by source name. Unlisted sources get `default`."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_small_df(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        joined = sources.join(weights_df, F.expr("string(source) <=> name"), "left")
        return joined.drop("name").fillna({"weight": default})

    return add_weights


def cycling_weights(weights: Sequence[float]) -> WeightFn:
    """Return a function that cycles `weights` over the sources in code point order, null last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", F.isnull("source").cast("int"))
        numbered = with_row_number(flagged, "place", ["unnamed", "source"])
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", F.get(literal_array(weights, "double"), weight_index)
        )

    return add_weights


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightFn,
    share: float = 1.0,
    max_repeats: int = 3,
    *,
    key: str = "doc_id",
    source: str = "source",
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `size` and number of `copies`, and its source's `source_size` and `target`.

    The token budget is `share` times the total size, allocated by weight. Targets are capped at
    `max_repeats` times the source size; the excess is redistributed by weight to sources below
    their cap. `size` is a document's token count and defaults to the word count of `text`.

    Null or negative sizes count as 0, and rows with a null source form one source. A source with
    zero size or no positive weight gets no copies. The sampling draw depends only on `seed` and
    the id, so it is the same across reruns and for rows with equal or null ids. Existing columns
    with any of the four output names are replaced.
    """
    plan = _build_plan(
        documents, weight_fn, share, max_repeats, key, source, size, seed
    )
    output_columns = ("size", "source_size", "target", "copies")
    return unpack_row(plan, **{name: F.col(name) for name in output_columns})


def mix_sources(
    documents: DataFrame,
    weight_fn: WeightFn,
    share: float = 1.0,
    max_repeats: int = 3,
    *,
    key: str = "doc_id",
    source: str = "source",
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return as many copies of each row as `plan_mix` specifies, with columns unchanged."""
    plan = _build_plan(
        documents, weight_fn, share, max_repeats, key, source, size, seed
    )
    return unpack_row(plan.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))))


def _build_plan(
    documents: DataFrame,
    weight_fn: WeightFn,
    share: float,
    max_repeats: int,
    key: str,
    source: str,
    size: Column | None,
    seed: int,
) -> DataFrame:
    packed = pack_row(
        documents,
        group=F.struct(F.col(source).alias("source")),
        size=F.greatest(
            word_count("text") if size is None else size.cast("long"), F.lit(0)
        ),
        draw=F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - DRAW_BITS)
        / 2**DRAW_BITS,
    )
    with scratch_steps(documents.sparkSession) as checkpoints:
        source_stats = packed.groupBy("group").agg(
            F.expr("sum(size) AS source_size"), F.count("*")
        )
        sources, totals = checkpoints.keep_observing(
            source_stats.toDF("group", "source_size", "count").select(
                "*", "group.source"
            ),
            size=F.sum("source_size"),
            count=F.sum("count"),
        )
        weighted = checkpoints.keep(weight_fn(sources))
        rate = _repetition_rate(weighted, share * (totals["size"] or 0), max_repeats)
        rates = weighted.select("group", "source_size", "count", rate.alias("rate"))
        rates, hot_keys = materialize_with_hot_keys(
            CheckpointManager(), rates, ["group"], totals["count"] or 0
        )
    return salted_join(
        packed, rates, ["group"], spread_by="draw", hot=hot_keys
    ).withColumns(
        {
            "target": F.expr("rate * source_size"),
            "copies": F.expr("int(floor(rate)) + int(draw < rate - floor(rate))"),
        }
    )


def _repetition_rate(sources: DataFrame, budget: float, max_repeats: int) -> Column:
    """Return each source's repetition rate, solving for the tokens per weight that use `budget`.

    Each iteration redistributes the budget left by capped sources. The loop terminates because
    `tokens_per_weight` only increases.
    """
    is_eligible = F.expr("weight > 0 AND source_size > 0 AND NOT isnan(weight)")
    capacity = max_repeats * F.col("source_size")
    tokens_per_weight = 0.0
    while True:
        is_capped = tokens_per_weight * F.col("weight") >= capacity
        aggregates = [
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ]
        allocated, uncapped_weight = (
            sources.filter(is_eligible).agg(*aggregates).first()
        )
        if (
            not uncapped_weight
            or (updated := (budget - (allocated or 0)) / float(uncapped_weight))
            <= tokens_per_weight
        ):
            rate = F.least(
                tokens_per_weight * F.col("weight") / F.col("source_size"),
                F.lit(max_repeats),
            )
            return F.when(is_eligible, rate).otherwise(0.0)
        tokens_per_weight = updated

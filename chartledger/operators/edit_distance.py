"""Exact similarity self-join for strings within an edit distance of two.

When a string is split into segments, two edits affect at most two of them. The rest appear
unchanged in the matching string, offset by any preceding edits. Strings are joined on those
unchanged segments, and edit distance is computed only for the resulting candidates. This extends
the partition filter of Li, Deng, Wang and Feng (2011) to any number of segments. More segments
produce more signatures but fewer false positives.

Strings with a long common substring, such as a surname, fall into the same signature bucket. Any
edits between them are in the two segments the signature excludes, so only those are split and
hashed again, until no bucket is oversized. The number of candidates therefore grows linearly
rather than quadratically with the number of strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartledger.operators.grouping import union_all
from chartledger.operators.skew import (
    two_sided_salted_join,
    salted_join,
    get_shuffle_partitions,
)
from chartledger.sources.tables import (
    CheckpointManager,
    materialize,
    scratch_steps,
    create_small_df,
)

MAX_EDIT_DISTANCE = 2

# Maps the minimum row count of a block to the number of segments per string.
SEGMENTS_BY_BLOCK_SIZE = {2: 3, 1_000: 5, 100_000: 8}

# A signature bucket with more strings than this is considered oversized.
LARGE_BLOCK_THRESHOLD = 16

EDIT_PATTERN_SCHEMA = "segments int, first int, second int, shift int, growth int"


def find_pairs_within_two_edits(
    rows: DataFrame, key: str, block: str, text: str
) -> DataFrame:
    """Find all unique pairs of rows in the same block whose strings are within two edits.

    Returns `left_key`, `right_key` (the greater key), the `block` column and `distance`. Strings
    are deduplicated before the search and expanded back to rows only for matching pairs.
    """
    records = rows.select(key, block, text).toDF("key", "block", "text").dropna()
    text_counts = records.groupBy("block", "text").count()
    exact_matches = text_counts.filter("count > 1").selectExpr(
        "block", "text", "text AS other", "0 AS distance"
    )
    with scratch_steps(rows.sparkSession) as checkpoints:
        candidates = _candidates(checkpoints, records, text_counts.drop("count"))
        scored = candidates.withColumn(
            "distance", F.levenshtein("text", "other", MAX_EDIT_DISTANCE)
        )
        matches = materialize(
            scored.filter("distance > 0").distinct().unionByName(exact_matches)
        )

    left_matches = salted_join(records, matches, ["block", "text"], spread_by="key")
    right_records = records.toDF("other_key", "block", "other")
    return (
        salted_join(
            right_records, left_matches, ["block", "other"], spread_by="other_key"
        )
        .filter("distance > 0 OR key < other_key")
        .select(
            F.least("key", "other_key").alias("left_key"),
            F.greatest("key", "other_key").alias("right_key"),
            F.col("block").alias(block),
            "distance",
        )
    )


def _candidates(
    checkpoints: CheckpointManager, records: DataFrame, texts: DataFrame
) -> DataFrame:
    """Generate candidate pairs of distinct strings as `block`, `text` and `other`.

    Each string probes for matches that are `growth` characters shorter, using `rest`, the part
    not yet matched. Rows flagged `unedited` represent the string as is and form the index that
    other strings probe.
    """
    tiers = [
        F.when(F.count("*") >= size, count)
        for size, count in SEGMENTS_BY_BLOCK_SIZE.items()
    ]
    num_segments = F.coalesce(*reversed(tiers)).alias("segments")
    blocks = records.groupBy("block").agg(num_segments).dropna()
    patterns = F.broadcast(
        create_small_df(
            texts.sparkSession, _generate_edit_patterns(), EDIT_PATTERN_SCHEMA
        )
    )
    pending = (
        salted_join(texts, blocks, ["block"], spread_by="text", skew_of=records)
        .selectExpr(
            "*",
            f"explode(sequence(0, least({MAX_EDIT_DISTANCE}, length(text)))) AS growth",
        )
        .selectExpr(
            "*",
            "text AS rest",
            "growth = 0 AS unedited",
            "xxhash64(block) AS signature",
        )
    )
    candidate_dfs = []
    while True:
        signatures = (
            pending.repartition(
                get_shuffle_partitions(texts.sparkSession), "block", "text"
            )
            .join(patterns, ["segments", "growth"])
            .withColumn("size", F.length("rest") - F.col("growth"))
            .withColumns(
                {
                    **_build_signature_columns(),
                    "unedited": F.expr("unedited AND shift = 0"),
                }
            )
            .select("block", "text", "growth", "size", "rest", "unedited", "signature")
        )
        buckets = signatures.filter("unedited").groupBy("signature", "size")
        oversized, metrics = checkpoints.keep_observing(
            buckets.agg(num_segments, F.count("*").alias("texts")).filter(
                F.col("texts") > LARGE_BLOCK_THRESHOLD
            ),
            divisible=F.count_if(F.col("size") > MAX_EDIT_DISTANCE),
            exhausted=F.count_if(F.col("size") <= MAX_EDIT_DISTANCE),
        )
        splittable = oversized.filter(F.col("size") > MAX_EDIT_DISTANCE).select(
            "signature", "segments"
        )
        index = signatures.filter("unedited").selectExpr(
            "signature", "block", "text AS other"
        )
        if metrics["divisible"]:
            index = salted_join(
                index, splittable, ["signature"], "left_anti", spread_by="other"
            )
        probes = signatures.select("signature", "block", "text")
        join_keys = ["signature", "block"]
        if any(metrics.values()):
            joined = two_sided_salted_join(
                probes, index, join_keys, spread_by=("text", "other")
            )
        else:
            joined = probes.join(index, join_keys)
        candidate_dfs.append(
            joined.filter("length(other) < length(text) OR other < text").drop(
                "signature"
            )
        )
        if not metrics["divisible"]:
            return union_all(candidate_dfs)
        pending = checkpoints.keep(
            salted_join(signatures, splittable, ["signature"], spread_by="text")
        )


def _generate_edit_patterns() -> Iterator[tuple[int, int, int, int, int]]:
    """Yield the patterns by which edits in two segments lengthen a string by `growth` characters.

    `shift` is the length change in the first edited segment. Adjacent segments have nothing
    between them to shift; those patterns also cover both edits falling in the same segment.
    """
    for num_segments in SEGMENTS_BY_BLOCK_SIZE.values():
        for first, second in combinations(range(num_segments), 2):
            for growth in range(MAX_EDIT_DISTANCE + 1):
                shifts = [0] if second == first + 1 else range(growth - 1, 2)
                yield from (
                    (num_segments, first, second, shift, growth) for shift in shifts
                )


def _build_signature_columns() -> dict[str, Column]:
    """Build the `signature` and `rest` columns for an edit pattern.

    `signature` hashes the text before, between and after the two edited segments, and `rest`
    concatenates those two segments.
    """

    def boundary_sql(segment: str, offset: str) -> str:
        return f"(int(size * ({segment}) DIV segments) + {offset})"

    boundaries = ["0", boundary_sql("first", "0"), boundary_sql("first + 1", "shift")]
    boundaries += [
        boundary_sql("second", "shift"),
        boundary_sql("second + 1", "growth"),
        "length(rest)",
    ]
    substrings = [
        F.expr(f"substring(rest, {start} + 1, {end} - {start})")
        for start, end in pairwise(boundaries)
    ]
    signature = F.xxhash64("signature", "size", "first", "second", *substrings[::2])
    return {"signature": signature, "rest": F.concat(*substrings[1::2])}

"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

When every set is sorted by the same global shingle ordering, any two similar sets share a shingle
within short prefixes. This holds for any ordering, so candidates must pass the filter under several
(Rong et al., 2013). Rarest-first ordering generates the candidates, two hash orderings prune them
within each task, and only pairs that pass all three filters are verified.

1. Prune documents with enough corpus-unique shingles to fill a prefix, as they cannot match.
   Counting one range of the hash space across all documents rules out most of a corpus.
2. Deduplicate the remaining documents by shingle set and compute all shingle frequencies.
3. Group sets that share a prefix shingle under their minimum set id, the leader. These
   *neighbourhoods* cover every candidate pair, yet each set is shuffled once per leader rather
   than once per shingle or candidate.
4. Partition neighbourhoods into blocks of bounded size, which `Tile` filters and verifies.

Texts are ASCII-lowercased and split on ASCII whitespace. A text with too few words forms a single
shingle; a text that is null or has no words has no shingles and matches nothing. Shingles are
compared by 64-bit hash. Rows with a null id are dropped, duplicate rows are preserved, and other
columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartledger.llm.batches import (
    limit_batch_size,
    offsets,
    slices_by_text_bytes,
    to_list_array,
)
from chartledger.llm.columns import filter_by_ids
from chartledger.llm.jaccard_tiles import LINK_COLUMNS, JaccardThreshold, Tile
from chartledger.llm.shingles import shingle_sets
from chartledger.operators.graphs import connected_components
from chartledger.operators.grouping import latest_per_key
from chartledger.operators.skew import materialize_with_hot_keys, salted_join
from chartledger.sources.tables import CheckpointManager, materialize, scratch_steps

# Target number of shingles per block. Each set counts as at least `LEAST_WEIGHT` shingles.
BLOCK_SHINGLES = 2**19
LEAST_WEIGHT = 2**9

# Blocks that only need to connect a neighbourhood, not cover its pairs, are smaller by this factor.
SPANNING_BLOCKS_PER_BLOCK = 8

# The first pass counts a fraction of the hash space: the prefix-to-set size ratio plus this margin.
COUNTED_MARGIN = 0.125


class SimilarPairs(NamedTuple):
    """Similarity join result, with identical shingle sets collapsed into equivalence classes.

    `members` has each document's id, `n_shingles` and `class_id` (minimum id with the same set).
    `pairs` has one row per pair of similar classes: `left_id`, `right_id` and `similarity`.
    """

    members: DataFrame
    pairs: DataFrame


def similarity_components(
    documents: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    *,
    key: str = "doc_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each document's `key`, `n_shingles` and `component_id` (its component's minimum id).

    The connected components are exact, but pairs already known to be connected are skipped. A large
    cluster of near-duplicates is first connected through small overlapping blocks, leaving only
    cross-component pairs to compare. The cost of such a cluster is therefore linear in its size.
    """
    with scratch_steps(documents.sparkSession) as checkpoints:
        join = _JaccardJoin(
            checkpoints, documents.select(key, text), words, similarity, block_shingles
        )
        return materialize(join.label_documents(join.components())).toDF(
            key, "n_shingles", "component_id"
        )


def find_similar_pairs(
    documents: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    *,
    key: str = "doc_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> SimilarPairs:
    """Find all similar pairs of distinct sets. Output grows quadratically with cluster size."""
    with scratch_steps(documents.sparkSession) as checkpoints:
        join = _JaccardJoin(
            checkpoints, documents.select(key, text), words, similarity, block_shingles
        )
        members = join.label_documents(join.sets.selectExpr("digest", "id AS label"))
        return SimilarPairs(
            materialize(members).toDF(key, "n_shingles", "class_id"),
            materialize(join.pairs()),
        )


def drop_near_duplicates(
    documents: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row per connected component, the one with the minimum id, with all its columns."""
    texts = documents.select(key, text).toDF("doc_id", "text")
    representatives = similarity_components(texts, words, similarity).filter(
        "doc_id = component_id"
    )
    return filter_by_ids(documents, representatives.select("doc_id"), key, text)


class _JaccardJoin:
    """Checkpointed intermediate results shared by the component and pair computations."""

    def __init__(
        self,
        checkpoints: CheckpointManager,
        documents: DataFrame,
        words: int,
        similarity: float,
        block_shingles: int,
    ):
        if words < 1:
            raise ValueError(f"a shingle needs at least one word, not {words}")
        self._steps = checkpoints
        self._block_shingles = block_shingles
        self._threshold = JaccardThreshold.of(similarity)
        texts = documents.toDF("id", "text").selectExpr("bigint(id) AS id", "text")
        self._profiles = _materialize_profiles(
            checkpoints, texts.dropna(subset="id"), words, self._threshold
        )
        self.sets, metrics = checkpoints.keep_observing(
            _distinct_sets(self._profiles), shingles=F.sum("size")
        )
        self._prefixes, num_postings = self._keep_prefixes(metrics["shingles"] or 0)
        self._members = self._keep_neighbourhoods(num_postings)

    def components(self) -> DataFrame:
        """Return each set's `digest`, with the minimum document id in its component as `label`."""
        block_weight = max(self._block_shingles // SPANNING_BLOCKS_PER_BLOCK, 1)
        tiles = _overlapping_tiles(self._members, block_weight)
        labels = connected_components(self._links(tiles, Tile.spanning_links))

        large_neighbourhoods = _with_components(
            self._members.filter(F.col("total") > block_weight), labels
        )
        tiles = _covering_tiles(
            self._with_cores(large_neighbourhoods), self._block_shingles
        )
        missed_links, num_missed = self._steps.keep_counting(
            self._links(tiles, Tile.spanning_links)
        )
        if num_missed:
            labels = connected_components(missed_links.select("a", "b").union(labels))

        labelled_sets = self._steps.keep(
            _with_components(self.sets.drop("size", "shingles"), labels)
        )
        min_ids = labelled_sets.groupBy("component").agg(F.min("id").alias("label"))
        return salted_join(
            labelled_sets, min_ids, ["component"], spread_by="id"
        ).select("digest", "label")

    def pairs(self) -> DataFrame:
        """Compute the DataFrame for `SimilarPairs.pairs`."""
        singletons = self._members.selectExpr(
            "*", "set_id AS component", "false AS in_core"
        )
        tiles = _covering_tiles(
            singletons.withColumn("core_total", F.lit(0)), self._block_shingles
        )
        links = self._steps.keep(self._links(tiles, Tile.all_links))
        for side, other_side in ("ab", "ba"):
            ids = self.sets.selectExpr(f"set_id AS {side}", f"id AS id_{side}")
            links = salted_join(links, ids, [side], spread_by=other_side)
        id_exprs = ["least(id_a, id_b) AS left_id", "greatest(id_a, id_b) AS right_id"]
        return links.selectExpr(*id_exprs, "shared / combined AS similarity").distinct()

    def label_documents(self, labels: DataFrame) -> DataFrame:
        """Return each document's `id`, `size` and set `label`, or its own id if it was pruned."""
        profiles = self._profiles.drop("shingles")
        pruned = profiles.filter("digest IS NULL").selectExpr(
            "id", "size", "id AS label"
        )
        labelled = salted_join(profiles.dropna(), labels, ["digest"], spread_by="id")
        return pruned.unionByName(labelled.drop("digest"))

    def _keep_prefixes(self, num_shingles: int) -> tuple[DataFrame, int]:
        """Checkpoint each set's rarest-first `prefix`, excluding shingles unique to that set.

        Return the prefixes and their total length.
        """
        postings = self.sets.select(
            "set_id", "size", F.explode("shingles").alias("shingle")
        )
        shared_counts = postings.groupBy("shingle").count().filter("count > 1")
        shared_counts, hot_keys = materialize_with_hot_keys(
            self._steps, shared_counts, ["shingle"], num_shingles
        )
        length_sql = f"{self._threshold.prefix_size_sql('size')} - size + size(shared)"
        prefix_sql = f"slice(sort_array(shared), 1, {length_sql}).shingle AS prefix"
        prefixes, metrics = self._steps.keep_observing(
            salted_join(
                postings, shared_counts, ["shingle"], spread_by="set_id", hot=hot_keys
            )
            .groupBy("set_id", "size")
            .agg(F.collect_list(F.struct("count", "shingle")).alias("shared"))
            .filter(f"{length_sql} > 0")
            .selectExpr("set_id", "size", prefix_sql),
            postings=F.sum(F.size("prefix")),
        )
        self._steps.drop(shared_counts)
        return prefixes, metrics["postings"] or 0

    def _keep_neighbourhoods(self, num_postings: int) -> DataFrame:
        """Return one row per `leader` and `set_id`, with its `weight` and the leader's `total`."""
        postings = self._prefixes.selectExpr(
            "set_id",
            f"greatest(size, {LEAST_WEIGHT}) AS weight",
            "explode(prefix) AS shingle",
        )
        shingle_aggs = [F.min("set_id").alias("leader"), F.count("*").alias("count")]
        leaders = postings.groupBy("shingle").agg(*shingle_aggs).filter("count > 1")
        leaders, hot_keys = materialize_with_hot_keys(
            self._steps, leaders, ["shingle"], num_postings
        )
        members, num_members = self._steps.keep_counting(
            salted_join(
                postings, leaders, ["shingle"], spread_by="set_id", hot=hot_keys
            )
            .select("leader", "set_id", "weight")
            .distinct()
        )
        leader_aggs = [F.sum("weight").alias("total"), F.count("*").alias("count")]
        totals, self._hot_leaders = materialize_with_hot_keys(
            self._steps,
            members.groupBy("leader").agg(*leader_aggs),
            ["leader"],
            num_members,
        )
        return self._join_by_leader(members, totals.drop("count"))

    def _with_cores(self, members: DataFrame) -> DataFrame:
        """Keep multi-component neighbourhoods, flagging each one's heaviest component as its core."""
        members = self._steps.keep(members)
        cores = (
            members.groupBy("leader", F.col("component").alias("core"))
            .agg(F.sum("weight").alias("core_total"))
            .groupBy("leader")
            .agg(F.max(F.struct("core_total", "core")).alias("heaviest"))
            .select("leader", "heaviest.*")
        )
        multi_component = self._join_by_leader(members, cores).filter(
            "core_total < total"
        )
        return multi_component.withColumn("in_core", F.expr("component = core"))

    def _join_by_leader(self, members: DataFrame, leader_stats: DataFrame) -> DataFrame:
        return salted_join(
            members, leader_stats, ["leader"], spread_by="set_id", hot=self._hot_leaders
        )

    def _links(
        self, tiles: DataFrame, find_links: Callable[[Tile], pa.Table]
    ) -> DataFrame:
        threshold = self._threshold
        return (
            tiles.select("leader", "tile", "block", "set_id", "component")
            .join(self._prefixes.select("set_id", "prefix"), "set_id")
            .join(self.sets.select("set_id", "shingles"), "set_id")
            .groupBy("leader", "tile")
            .applyInArrow(lambda rows: find_links(Tile(rows, threshold)), LINK_COLUMNS)
        )


def _materialize_profiles(
    checkpoints: CheckpointManager,
    texts: DataFrame,
    words: int,
    threshold: JaccardThreshold,
) -> DataFrame:
    """Checkpoint each text's `id` and set `size`, plus `digest` and `shingles` if it can match."""

    def build_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _shingle_batches(batches, words):
            sizes = np.array([len(shingles) for shingles in sets])
            can_match = (sizes > 0) & (
                batch["own"].to_numpy() < threshold.prefix_size(sizes)
            )
            sets = [
                shingles if is_candidate else shingles[:0]
                for shingles, is_candidate in zip(sets, can_match)
            ]
            digests = [
                hashlib.sha256(shingles).digest() if len(shingles) else None
                for shingles in sets
            ]
            columns = [
                batch["id"],
                pa.array(sizes),
                pa.array(digests, pa.binary()),
                _sets_to_list_array(sets),
            ]
            yield pa.record_batch(columns, names=["id", "size", "digest", "shingles"])

    limit_batch_size(texts.sparkSession)
    unique_counts = checkpoints.keep(_min_unique_shingles(texts, words, threshold))
    # One row per document is too large to broadcast; a shuffle hash join avoids sorting the texts.
    texts_with_counts = texts.join(
        unique_counts.hint("shuffle_hash"), "id", "left"
    ).fillna({"own": 0})
    schema = "id long, size long, digest binary, shingles array<long>"
    return checkpoints.keep(texts_with_counts.mapInArrow(build_profiles, schema))


def _min_unique_shingles(
    texts: DataFrame, words: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return a lower bound on the number of corpus-unique shingles for each id that occurs once."""
    sample_fraction = 1 - threshold.numerator / threshold.denominator + COUNTED_MARGIN
    hash_cutoff = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _shingle_batches(batches, words):
            samples = [
                shingles[: np.searchsorted(shingles, hash_cutoff)] for shingles in sets
            ]
            yield pa.record_batch(
                [batch["id"], _sets_to_list_array(samples)], names=["id", "shingles"]
            )

    return (
        texts.mapInArrow(sample_shingles, "id long, shingles array<long>")
        .select("id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .selectExpr("id", "true AS is_shingle")
        .union(texts.selectExpr("id", "false"))
        .groupBy("id")
        .agg(
            F.expr("count_if(is_shingle) AS own"),
            F.expr("count_if(NOT is_shingle) AS texts"),
        )
        .filter("texts = 1")
        .drop("texts")
    )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for row_slice in slices_by_text_bytes(batch["text"]):
            yield batch[row_slice], shingle_sets(batch["text"][row_slice], words)


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(sets), offsets([len(shingles) for shingles in sets])
    )


def _distinct_sets(profiles: DataFrame) -> DataFrame:
    """Deduplicate profiles by digest, keeping the minimum id, and assign each a new `set_id`."""
    ranked = profiles.dropna().withColumn("earliness", F.bitwise_not("id"))
    deduplicated = latest_per_key(ranked, ["digest"], ["earliness"]).drop("earliness")
    return deduplicated.withColumn("set_id", F.monotonically_increasing_id())


def _with_components(sets: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = sets.join(labels.toDF("set_id", "component"), "set_id", "left")
    return labelled.withColumn("component", F.coalesce("component", "set_id"))


def _overlapping_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build one tile per small neighbourhood; bucket large ones twice with different salts."""
    num_blocks = F.ceil(F.col("total") / block_weight)
    salts = F.sequence(F.lit(1), F.when(num_blocks > 1, 2).otherwise(1))
    return (
        members.withColumn("deal", F.explode(salts))
        .withColumn("block", _hash_bucket(num_blocks, "deal"))
        .withColumns({"tile": F.struct("deal", "block"), "component": F.col("set_id")})
    )


def _covering_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles covering every pair in a neighbourhood, except where both are `in_core`."""
    non_core_blocks = F.ceil(F.expr("total - core_total") / block_weight)
    core_blocks = F.ceil(F.col("core_total") / block_weight)
    in_core = F.col("in_core")
    block = F.when(in_core, non_core_blocks + _hash_bucket(core_blocks)).otherwise(
        _hash_bucket(non_core_blocks)
    )
    partner_blocks = non_core_blocks + F.when(in_core, 0).otherwise(core_blocks)
    tile_sql = "struct(least(block, partner) AS low, greatest(block, partner) AS high)"
    return (
        members.withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), partner_blocks - 1)))
        .withColumn("tile", F.expr(tile_sql))
    )


def _hash_bucket(num_buckets: Column, *salts: str) -> Column:
    return F.pmod(F.xxhash64("set_id", *salts), num_buckets)

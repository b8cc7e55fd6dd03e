"""Exact deduplication using Patricia tries keyed by the full text.

Texts are partitioned by length and content hash to co-locate duplicates, but are compared byte for
byte. Each text's terminal node stores its smallest document id, the canonical id (`owner`).

Map tasks pre-aggregate their duplicates in a trie. Each distinct text is then shuffled once per
trie, as a partial group (`CLAIM`) with a join key (`ticket`), while its documents carry that key
instead of the text. This avoids skew: even if one text makes up a third of the corpus, its
documents never all land in one task.

A trie that exceeds its memory budget spills whole subtrees to the shared scratch table. The spilled
partial groups are redistributed over enough partitions and merged in another pass.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chartledger.llm.batches import byte_strings, to_batches
from chartledger.llm.columns import or_empty, filter_by_ids
from chartledger.llm.radix_trie import NODE_BYTES, RadixTrie
from chartledger.operators.grouping import union_all
from chartledger.operators.skew import get_shuffle_partitions
from chartledger.sources.tables import materialize, scratch_steps

TRIE_BYTES = 64 * 2**20

# The three row kinds share a schema so that a single pass can emit all of them: MEMBER is a
# document, CLAIM is a partial group (a text and its count so far), VERDICT is a fully merged group.
MEMBER = "member"
CLAIM = "claim"
VERDICT = "verdict"
DEDUP_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "id": pa.int64(),
        "copies": pa.int64(),
        "tickets": pa.list_(pa.int64()),
        "sha256": pa.binary(),
        "text": pa.binary(),
    }
)


@dataclass
class _DuplicateGroup:
    """Aggregation state for one text. `tickets` are join keys: the first id seen by each trie."""

    id: int
    copies: int
    tickets: list[int]


def find_duplicate_groups(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: Column | str = "text",
    keep_largest: bool = False,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return each document's `key`, `keep_id`, `group_size`, `kept` and hex `text_sha256`.

    Documents are grouped by the bytes of `text`, which may be any normalizing expression. Each
    group keeps its smallest id, or its largest if `keep_largest` is set. Null text is treated as
    empty. Rows with a null id are dropped, repeated rows are counted and returned once per
    occurrence, and other columns are ignored. A single text may be larger than `trie_bytes`.
    """

    def apply_id_order(ids: Column) -> Column:
        return F.bitwise_not(ids) if keep_largest else ids

    texts_df = documents.select(
        apply_id_order(F.col(key).cast("long")), or_empty(text).cast("binary")
    )
    pending_df = _map_partitions(
        _build_partial_groups,
        texts_df.toDF("id", "text").dropna(subset="id"),
        trie_bytes,
    )
    is_partial_group = F.col("kind") == CLAIM
    spilled_bytes = F.sum(
        F.when(
            is_partial_group, F.least(F.length("text") + NODE_BYTES, F.lit(trie_bytes))
        )
    )
    with scratch_steps(documents.sparkSession) as checkpoints:
        pass_dfs, num_partitions = [], get_shuffle_partitions(documents.sparkSession)
        for seed in count():
            partition_key = F.xxhash64(
                F.lit(seed), "sha256", F.when(F.col("kind") == MEMBER, F.col("id"))
            )
            shuffled_df = pending_df.repartition(
                num_partitions, F.length("text"), partition_key
            )
            merged_df, metrics = checkpoints.keep_observing(
                _map_partitions(_merge_partial_groups, shuffled_df, trie_bytes),
                spilled=spilled_bytes,
            )
            pass_dfs.append(merged_df)
            if not metrics["spilled"]:
                break
            pending_df = merged_df.where(is_partial_group)
            num_partitions = max(
                num_partitions, math.ceil(2 * metrics["spilled"] / trie_bytes)
            )
        membership_df = materialize(_join_members_to_groups(union_all(pass_dfs)))
    return membership_df.select(
        apply_id_order(F.col("id")).alias(key),
        apply_id_order(F.col("owner")).alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.expr("id = owner AS kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, *, key: str = "doc_id", text: Column | str = "text"
) -> DataFrame:
    """Deduplicate by `text`, keeping one row per group: the smallest id, with all its columns."""
    groups_df = find_duplicate_groups(
        documents.select(key, text).toDF("doc_id", "text")
    )
    return filter_by_ids(documents, groups_df.where("kept").select("doc_id"), key, text)


def _join_members_to_groups(df: DataFrame) -> DataFrame:
    members_df = df.where(F.col("kind") == MEMBER).selectExpr(
        "tickets[0] AS ticket", "sha256", "id"
    )
    groups_df = df.where(F.col("kind") == VERDICT).selectExpr(
        "explode(array_distinct(tickets)) AS ticket", "sha256", "id AS owner", "copies"
    )
    return members_df.join(groups_df, ["ticket", "sha256"]).drop("ticket")


def _build_partial_groups(
    batches: Iterable[pa.RecordBatch], trie_bytes: int
) -> Iterator[tuple]:
    """Yield a `MEMBER` row per document and a `CLAIM` row per distinct text in each trie flush."""
    trie, member_count = RadixTrie(), 0
    for batch in batches:
        for doc_id, text in zip(batch["id"].to_pylist(), byte_strings(batch["text"])):
            group = trie.setdefault(text, _DuplicateGroup(doc_id, 0, [doc_id]))
            group.id, group.copies, member_count = (
                min(group.id, doc_id),
                group.copies + 1,
                member_count + 1,
            )
            yield MEMBER, doc_id, None, group.tickets, hashlib.sha256(
                text
            ).digest(), None
            # Members use no trie memory, but counting them caps the documents per join key.
            if trie.size_bytes + member_count * NODE_BYTES > trie_bytes:
                yield from _rows(CLAIM, trie.items())
                trie, member_count = RadixTrie(), 0
    yield from _rows(CLAIM, trie.items())


def _merge_partial_groups(
    batches: Iterable[pa.RecordBatch], trie_bytes: int
) -> Iterator[tuple]:
    """Merge a partition's `CLAIM` rows into `VERDICT` rows, passing members and spills through.

    Subtrees spill in descending key order, so every text at or after `spill_boundary` is known to
    be spilled. The first text in key order never spills, which guarantees the passes terminate.
    """
    trie, spill_boundary = RadixTrie(), None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            kind, doc_id, doc_count, join_keys, _, text = row
            if kind == MEMBER or (
                spill_boundary is not None and text >= spill_boundary
            ):
                yield row
                continue
            group = trie.setdefault(text, _DuplicateGroup(doc_id, 0, []))
            group.id, group.copies = min(group.id, doc_id), group.copies + doc_count
            group.tickets += join_keys
            while trie.size_bytes > trie_bytes and trie.keys > 1:
                spill_boundary, subtree = trie.pop_last_subtree()
                yield from _rows(CLAIM, subtree)
    yield from _rows(VERDICT, trie.items())


def _rows(kind: str, items: Iterable[tuple[bytes, _DuplicateGroup]]) -> Iterator[tuple]:
    for text, group in items:
        digest = hashlib.sha256(text).digest()
        yield kind, group.id, group.copies, group.tickets, digest, (
            text if kind == CLAIM else None
        )


def _map_partitions(
    func: Callable[..., Iterator[tuple]], df: DataFrame, trie_bytes: int
) -> DataFrame:
    func = partial(func, trie_bytes=trie_bytes)
    return df.mapInArrow(
        lambda batches: to_batches(func(batches), DEDUP_SCHEMA),
        from_arrow_schema(DEDUP_SCHEMA),
    )

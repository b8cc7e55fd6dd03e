"""Build training sequences from conversations by applying a chat template at the token level.

Each turn has the form `<turn>role<says>text</turn>`. Role and text are encoded separately, so no
token spans a boundary, and the three special tokens are inserted as reserved ids. The loss mask
is the prefix sum of a difference array: +1 where a target text starts and -1 where it ends.

Special tokens in the content are escaped with a backslash after their first character, and literal
backslashes are doubled, so a decoded sequence can always be parsed back into turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartledger.llm.batches import (
    byte_strings,
    from_lists,
    offsets,
    expand_ranges,
    rebatch_texts,
    to_list_array,
)
from chartledger.llm.bpe import SHARD_BYTES, Tokenizer
from chartledger.llm.columns import or_empty
from chartledger.operators.ordering import with_row_number
from chartledger.operators.skew import detect_hot_keys, salted_join
from chartledger.sources.tables import CheckpointManager, materialize

OPEN, SAYS, CLOSE = CONTROLS = ("<turn>", "<says>", "</turn>")

# Matches a backslash or the first character of a special token.
NEEDS_ESCAPE = r"\\|<(?=turn>|says>|/turn>)"
ESCAPED = re.compile(rb"\\(.)")

TURN = re.compile(f"{OPEN}(.*?){SAYS}(.*?){CLOSE}".encode(), re.DOTALL)

TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")


def format_conversations(
    turns_df: DataFrame,
    tokenizer: Tokenizer,
    *,
    target_roles: Sequence[str] = ("assistant",),
    learn_to_stop: bool = False,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Convert `conv_id`, `turn`, `role`, `text` rows to `conv_id`, `part`, `token_ids`, `loss_mask`.

    The mask is true for the text of `target_roles` turns, and also for their closing token if
    `learn_to_stop` is set. Each conversation produces one row, part 0. Turns beyond
    `turns_per_part` continue in parts 1, 2 and so on, which are assembled by separate tasks.

    Null texts and roles are treated as empty. Turns are sorted by `turn` (nulls last), then role
    and text; duplicate rows are retained. Rows with a null `conv_id` form a single conversation.
    Other columns are ignored.
    """
    tokenizer = replace(tokenizer, reserved=CONTROLS)

    def assemble(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_assemble(parts, tokenizer, learn_to_stop) for parts in batches)

    def prepare_turn(turn: Column) -> Column:
        escaped = [_escape(turn[name]).alias(name) for name in ("role", "text")]
        return F.struct(*escaped, turn.role.isin(*target_roles).alias("learned"))

    sequence_schema = "token_ids array<int>, loss_mask array<boolean>"
    assemble_udf = F.arrow_udf(assemble, sequence_schema).asNondeterministic()
    return (
        _assign_parts(turns_df, turns_per_part)
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(F.struct(*TURN_SORT_COLUMNS))).alias("turns"))
        .select(
            "conv_id",
            "part",
            assemble_udf(F.transform("turns", prepare_turn)).alias("sequence"),
        )
        .select("conv_id", "part", "sequence.*")
    )


def decode_conversations(sequences_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode sequences using only their ids and loss masks, to audit `format_conversations`.

    For each `conv_id` and `part`, return the `formatted` text, the parsed `turns`, and
    `learned`, the text where the loss mask is true. The last two are unescaped.
    """
    decoder = replace(tokenizer, reserved=CONTROLS).decoder()

    def decode(token_ids: pa.Array, loss_mask: pa.Array) -> pa.Array:
        (ids, row_offsets), (mask, _) = from_lists(token_ids), from_lists(loss_mask)
        formatted = decoder(token_ids)
        turns = [
            [
                (_unescape(role), _unescape(text))
                for role, text in TURN.findall(sequence)
            ]
            for sequence in byte_strings(formatted)
        ]
        escaped_targets = decoder(to_list_array(ids[mask], offsets(mask)[row_offsets]))
        target_texts = [_unescape(text) for text in byte_strings(escaped_targets)]
        turn_type = pa.list_(pa.struct({"role": pa.binary(), "text": pa.binary()}))
        columns = [
            formatted,
            pa.array(turns, turn_type),
            pa.array(target_texts, pa.binary()),
        ]
        return pa.StructArray.from_arrays(columns, ["formatted", "turns", "learned"])

    schema_template = (
        "struct<formatted {0}, turns array<struct<role {0}, text {0}>>, learned {0}>"
    )
    decode_udf = F.arrow_udf(
        decode, schema_template.format("binary")
    ).asNondeterministic()
    decoded = (
        decode_udf("token_ids", "loss_mask")
        .cast(schema_template.format("string"))
        .alias("seen")
    )
    return sequences_df.select("conv_id", "part", decoded).select(
        "conv_id", "part", "seen.*"
    )


def _escape(content: Column) -> Column:
    return F.regexp_replace(content, NEEDS_ESCAPE, r"$0\\")


def _unescape(content: bytes) -> bytes:
    return ESCAPED.sub(rb"\1", content)


def _assign_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each turn with its `conv_id`, `TURN_SORT_COLUMNS` and assigned `part`.

    Only long conversations get row numbers, using a distributed sort so that no single task has
    to hold a whole conversation.
    """
    normalized_df = turns_df.select(
        "conv_id",
        F.struct("conv_id").alias("conversation"),
        F.isnull("turn").cast("int").alias("unnumbered"),
        "turn",
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )
    long_keys_df = (
        normalized_df.groupBy("conversation")
        .count()
        .filter(F.col("count") > turns_per_part)
    )
    long_keys_df, long_key_count = CheckpointManager().keep_counting(long_keys_df)
    if not long_key_count:
        return normalized_df.withColumn("part", F.lit(0).cast("long"))

    hot_keys = detect_hot_keys(normalized_df, ["conversation"])
    short_df, long_df = (
        salted_join(
            normalized_df,
            long_keys_df,
            ["conversation"],
            how,
            spread_by="text",
            hot=hot_keys,
        )
        for how in ("left_anti", "left_semi")
    )
    long_df = materialize(long_df)
    # The sort's range boundaries become literals in the plan, so sample them without the text.
    blank_text_df = long_df.withColumn("text", F.lit(""))
    numbered_df = with_row_number(
        long_df, "part", TURN_SORT_COLUMNS, ["conv_id"], skew_of=blank_text_df
    )
    long_parts_df = numbered_df.withColumn(
        "part", F.expr(f"(part - 1) DIV {turns_per_part}")
    )
    return long_parts_df.unionByName(short_df.withColumn("part", F.lit(0)))


def _assemble(
    parts: pa.ListArray, tokenizer: Tokenizer, learn_to_stop: bool
) -> pa.StructArray:
    turns = parts.flatten()
    role_ids, role_lengths = _encode(turns.field("role"), tokenizer)
    text_ids, text_lengths = _encode(turns.field("text"), tokenizer)

    turn_offsets = offsets(role_lengths + text_lengths + len(CONTROLS))
    open_pos = turn_offsets[:-1]
    close_pos = turn_offsets[1:] - 1
    says_pos = open_pos + 1 + role_lengths
    ids = np.empty(turn_offsets[-1], np.int32)
    ids[open_pos], ids[says_pos], ids[close_pos] = map(tokenizer.reserved_id, CONTROLS)
    ids[expand_ranges(open_pos + 1, role_lengths)] = role_ids
    ids[expand_ranges(says_pos + 1, text_lengths)] = text_ids

    is_target = turns.field("learned").to_numpy(zero_copy_only=False)
    mask_deltas = np.zeros(len(ids) + 1, np.int8)
    mask_deltas[says_pos[is_target] + 1] += 1
    mask_deltas[close_pos[is_target] + learn_to_stop] -= 1
    mask = np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0

    part_offsets = turn_offsets[offsets(parts.value_lengths().to_numpy())]
    columns = [to_list_array(ids, part_offsets), to_list_array(mask, part_offsets)]
    return pa.StructArray.from_arrays(columns, ["token_ids", "loss_mask"])


def _encode(segments: pa.Array, tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all segments and the token count of each."""
    shards = rebatch_texts([segments], SHARD_BYTES)
    encoded = [ids for shard in shards for ids in tokenizer.encode(shard)]
    ids, segment_offsets = from_lists(pa.chunked_array(encoded, pa.list_(pa.int32())))
    return ids, np.diff(segment_offsets)

"""Parse CSV files too large for one task in blocks, using the `csv.RECORD_PATTERN` grammar.

A line starts either inside or outside a quoted field, and a block cannot determine its initial
quote state on its own. Each line therefore records its end state for both cases. These transitions
are composed per block, and a pass over one row per block resolves the actual states. A quote that
is never closed is treated as literal text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chartledger.operators.skew import salted_join
from chartledger.sources.csv import (
    QUOTED_TEXT_PATTERN,
    get_field_positions,
    parse_header_names,
)
from chartledger.sources.tables import materialize

# Matches a line that, starting outside quotes, opens a quoted field without closing it.
UNCLOSED_QUOTE_PATTERN = rf'\A(?:[^"]++|(?<![^,])"{QUOTED_TEXT_PATTERN}"|(?<=[^,])")*+"'

# Matches a line that, starting inside a quoted field, closes that field.
CLOSING_QUOTE_PATTERN = rf'\A{QUOTED_TEXT_PATTERN}"'


def assemble_records_from_lines(text_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build `split_records` output from files that Spark's text source has split on LF."""
    lines, blocks = _parse_lines_and_blocks(text_df)
    positions = get_field_positions(F.col("header"), fields).alias("positions")
    headers = _extract_headers(lines, blocks).withColumn(
        "header", parse_header_names(F.col("record"))
    )
    layouts = materialize(headers.select("file_name", positions))
    records = _assemble_records(_assign_record_numbers(lines, blocks))
    return (
        salted_join(
            records, layouts, ["file_name"], spread_by="record_no", skew_of=lines
        )
        .filter("record_no = 0 OR positions IS NOT NULL")
        .withColumn("file_id", F.lit(None).cast("long"))
    )


def extract_headers_from_lines(text_df: DataFrame) -> DataFrame:
    """Convert text source lines to a delivery whose `content` is only each file's header record."""
    headers = _extract_headers(*_parse_lines_and_blocks(text_df))
    return headers.selectExpr(
        "bigint(NULL) AS file_id", "file_name", "record AS content"
    )


def _parse_lines_and_blocks(text_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all lines with their quote flags, and the resolved parser state for each block."""
    line = F.col("value")
    has_quote = F.col("value").contains('"')
    # Materialize because line positions are only stable within a single scan.
    lines = materialize(
        text_df.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_size"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("position"),
            line.alias("line"),
            (has_quote & line.rlike(CLOSING_QUOTE_PATTERN)).alias("closes"),
            (has_quote & line.rlike(UNCLOSED_QUOTE_PATTERN)).alias("opens"),
            (
                ~has_quote | F.concat(F.lit('"'), line).rlike(UNCLOSED_QUOTE_PATTERN)
            ).alias("stays"),
        )
    )
    return lines, materialize(_resolve_block_states(_summarize_blocks(lines)))


def _with_quote_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add `if_outside` and `if_inside`: whether a row starts inside quotes, for each initial state.

    A row ends inside quotes if it starts outside and `opens`, or starts inside and `stays`. Each
    transition therefore preserves the state, toggles it, or resets it to a fixed value, and only
    the toggles since the last reset matter.
    """
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    flips_df = transitions.withColumn(
        "flips", F.count_if(F.expr("opens AND NOT stays")).over(preceding_rows)
    )
    last_reset = F.last(
        F.expr("if(opens = stays, int(opens) + flips, NULL)"), True
    ).over(preceding_rows)
    states = {
        name: (F.coalesce(last_reset, F.lit(initial_state)) + F.col("flips")) % 2 == 1
        for initial_state, name in enumerate(["if_outside", "if_inside"])
    }
    return flips_df.withColumns(states)


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Aggregate each block into one transition, counting record starts for both initial states.

    A block's `tail` is the lines after its last closing quote line. They continue a quoted field
    only if a later block closes that field.
    """
    block_window = Window.partitionBy("file_name", "block")
    last_closing = F.max(F.when(F.col("closes"), F.col("position"))).over(block_window)
    return (
        _with_quote_states(lines, block_window.orderBy("position"))
        .withColumn("last_closing", F.coalesce(last_closing, F.lit(-1)))
        .selectExpr(
            "*",
            r"line NOT IN ('', '\r') AS filled",
            "position > last_closing AS in_tail",
        )
        .groupBy("file_name", "block", "file_size", "last_closing")
        .agg(
            F.expr("max_by(if(if_outside, stays, opens), position) AS opens"),
            F.expr("max_by(if(if_inside, stays, opens), position) AS stays"),
            F.expr(
                "count_if(filled AND NOT in_tail AND NOT if_outside) AS records_if_outside"
            ),
            F.expr(
                "count_if(filled AND NOT in_tail AND NOT if_inside) AS records_if_inside"
            ),
            F.expr("count_if(filled AND in_tail) AS tail"),
            F.expr("sum(octet_length(line) + 1) AS bytes"),
            F.expr("max(position) AS last_position"),
        )
    )


def _resolve_block_states(blocks: DataFrame) -> DataFrame:
    """Resolve each block's initial quote state (`inside`) and in-file record offset (`earlier`)."""
    file_window = Window.partitionBy("file_name")
    last_closing_block = F.max(F.expr("if(last_closing >= 0, block, -1)")).over(
        file_window
    )
    tail_inside = F.expr("if(inside, stays, opens)") & (
        F.col("block") < last_closing_block
    )
    record_count_sql = (
        "if(inside, records_if_inside, records_if_outside) + if(tail_inside, 0, tail)"
    )
    # The text source strips the three-byte BOM and does not report a missing final LF.
    lacks_final_lf = (F.col("file_size") - F.sum("bytes").over(file_window)).isin(-1, 2)
    is_last_block = F.col("block") == F.max("block").over(file_window)
    return (
        _with_quote_states(blocks, file_window.orderBy("block"))
        .withColumnRenamed("if_outside", "inside")
        .withColumn("tail_inside", tail_inside)
        .withColumn("records", F.expr(record_count_sql))
        .select(
            *("file_name", "block", "inside", "tail_inside", "last_closing"),
            _sum_before("records", file_window.orderBy("block")).alias("earlier"),
            F.when(is_last_block & lacks_final_lf, F.col("last_position")).alias(
                "unended"
            ),
            (is_last_block & (F.sum("records").over(file_window) == 0)).alias(
                "ends_blank_file"
            ),
            "last_position",
        )
    )


def _assign_record_numbers(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign a `record_no` to each line and flag single-line records with `is_whole`.

    Empty lines outside quotes are dropped, except for one kept as the header of a blank file.
    """
    block_window = Window.partitionBy("file_name", "block").orderBy("position")
    is_continuation_sql = (
        "if(position > last_closing, tail_inside, if(inside, if_inside, if_outside))"
    )
    return (
        _with_quote_states(lines.join(blocks, ["file_name", "block"]), block_window)
        .withColumn("goes_on", F.expr(is_continuation_sql))
        .withColumn("line", F.expr(r"if(position <=> unended, line || '\r', line)"))
        .filter(
            r"goes_on OR line NOT IN ('', '\r') OR ends_blank_file AND position = last_position"
        )
        .withColumn("started", F.count_if(~F.col("goes_on")).over(block_window))
        .withColumn("record_no", F.expr("earlier + started - 1"))
        .withColumn("is_whole", F.expr("NOT goes_on AND NOT opens"))
    )


def _extract_headers(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    return _assemble_records(
        _assign_record_numbers(lines, blocks.filter("earlier <= 1")).filter(
            "record_no = 0"
        )
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Combine lines into one row per record. Only multiline records are shuffled."""
    single_line_df = lines.filter("is_whole").select(
        "file_name", "record_no", F.col("line").alias("record")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "position", "line")))
    multiline_df = (
        lines.filter("NOT is_whole")
        .groupBy("file_name", "record_no")
        .agg(F.array_join(sorted_lines["line"], "\n").alias("record"))
    )
    return single_line_df.union(multiline_df).withColumn(
        "record", F.regexp_replace("record", r"\r\z", "")
    )


def _sum_before(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window) - F.col(column)

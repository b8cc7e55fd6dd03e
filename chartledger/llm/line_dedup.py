"""Detect and remove boilerplate lines by per-site document frequency.

Menus and footers recur on many pages of one host, even when they are rare in the corpus. A line is
boilerplate on a host if the fraction of the host's pages containing it exceeds a threshold.
Only built-in Spark functions are used. Lines are counted as 64-bit hashes with partial aggregation,
and joins on host are salted, so neither large hosts nor common lines cause skew. Pages are shuffled
only if the combined boilerplate lists are too large to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartledger.llm.columns import pack_row, unpack_row
from chartledger.operators.skew import HotKeys, materialize_with_hot_keys, salted_join
from chartledger.sources.tables import CheckpointManager, scratch_steps

# Characters trimmed from both ends of a line before comparison.
PADDING = " \t\r"


def drop_boilerplate_lines(
    pages: DataFrame,
    host: Column | str,
    ratio: float = 0.01,
    min_pages: int = 5,
    *,
    key: str = "doc_id",
    text: str = "text",
    copies_once: bool = False,
) -> DataFrame:
    """Remove from each page the lines that appear on more than `ratio` of its host's pages.

    `host` is a column or an expression, such as `columns.host_of("url")`.

    A line must also appear on at least `min_pages` pages; otherwise a small site would lose all its
    text. Lines are counted once per page, but every occurrence is removed. Blank lines are always
    kept, and retained lines keep their order and bytes. A page with only boilerplate becomes empty.

    Duplicate pages that make up more than `ratio` of their host also become empty. If the corpus is
    not yet deduplicated, set `copies_once` to count a host's pages with the same lines as one page.

    Returns all input columns plus `lines_dropped`, overwriting any column of that name. Null text
    stays null. Pages with a null host form one site. Empty pages and duplicate rows count as pages.
    `key` is only used for salting and may be null.
    """
    host = F.col(host) if isinstance(host, str) else host
    site = F.xxhash64(host.isNull(), host)
    lines = F.split(text, "\n")
    hashed_pages = pages.select(
        site.alias("site"), F.transform(lines, _hash_line).alias("lines")
    )
    boilerplate, hot_keys = _boilerplate_by_site(
        hashed_pages, ratio, min_pages, copies_once
    )

    packed = pack_row(pages, site=site, spread=F.xxhash64(key))
    joined = salted_join(
        packed, boilerplate, ["site"], "left", spread_by="spread", hot=hot_keys
    )
    with_lines = joined.withColumn("lines", F.split(F.col("row")[text], "\n"))
    drop_mask = F.transform(F.transform("lines", _hash_line), _is_boilerplate)
    retained_lines = F.array_compact(
        F.zip_with("lines", drop_mask, lambda line, drop: F.when(~drop, line))
    )
    num_dropped = F.coalesce(F.array_size("lines") - F.array_size("kept"), F.lit(0))
    output_cols = {text: F.array_join("kept", "\n"), "lines_dropped": num_dropped}
    return unpack_row(with_lines.withColumn("kept", retained_lines), **output_cols)


def _boilerplate_by_site(
    hashed_pages: DataFrame, ratio: float, min_pages: int, copies_once: bool
) -> tuple[DataFrame, HotKeys]:
    """Return the sorted `boilerplate` hashes of each `site` that has any, and the hot site keys.

    Regardless of page count, a site's list has fewer than (mean lines per page) / `ratio` entries.
    """
    with scratch_steps(hashed_pages.sparkSession) as checkpoints:
        if copies_once:
            hashed_pages = checkpoints.keep(hashed_pages.distinct())
        page_lines = hashed_pages.select(
            "site", F.explode_outer(F.array_distinct("lines")).alias("line")
        )
        line_counts = (
            page_lines.dropna()
            .groupBy("site", "line")
            .agg(F.count("*").alias("holders"))
        )
        frequent_lines = checkpoints.keep(
            line_counts.filter(F.col("holders") >= min_pages)
        )
        site_counts, metrics = checkpoints.keep_observing(
            hashed_pages.groupBy("site").count(), pages=F.sum("count")
        )
        exponents_sql = "sequence(int(log2(size(boilerplate))), 0)"
        boilerplate = (
            salted_join(frequent_lines, site_counts, ["site"], spread_by="line")
            .filter(F.col("holders") / F.col("count") > ratio)
            .groupBy("site", "count")
            .agg(F.sort_array(F.collect_list("line")).alias("boilerplate"))
            .withColumn(
                "strides",
                F.expr(f"transform({exponents_sql}, power -> shiftleft(1, power))"),
            )
        )
        return materialize_with_hot_keys(
            CheckpointManager(), boilerplate, ["site"], metrics["pages"] or 0
        )


def _hash_line(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(PADDING))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _is_boilerplate(line: Column) -> Column:
    """Binary search the site's list for a line hash, avoiding `array_contains`'s linear scan."""

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get("boilerplate", index + stride) <= line, index + stride
        ).otherwise(index)

    candidate = F.get("boilerplate", F.aggregate("strides", F.lit(0), advance))
    return F.coalesce(candidate == line, F.lit(False))

"""Operators on SCD Type 2 versions: rows with a unique `id`, `valid_from` and `valid_to`.

A null `valid_to` marks an open version. A key's versions are not assumed to be consistent: they
may overlap, leave gaps or share a start date. If several are valid on a date, the *effective*
version is the one with the greatest `valid_from`, with ties broken by the greatest `id`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chartledger.functions.dates import month_number
from chartledger.operators.grouping import latest_per_key
from chartledger.operators.ordering import CHUNK, ChunkBoundaries
from chartledger.operators.skew import two_sided_salted_join, salted_join

VERSION_ORDER = ("valid_from", "id")

# Range joins use bins of 2**7 days. Versions spanning more than two bins go in LONG_INTERVAL_BIN.
BIN_BITS = 7
LONG_INTERVAL_BIN = 2**31 - 1

MONTHS_PER_MASK = 60


def with_valid_to(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Set each version's `valid_to` to the next `valid_from` for the same key.

    `df` must be unique by key and `valid_from`. This bounds each window partition by the number
    of distinct dates, regardless of how many rows the key originally had.
    """
    window = Window.partitionBy(*keys).orderBy("valid_from")
    return df.withColumn("valid_to", F.lead("valid_from").over(window))


def point_in_time_join(
    lookups: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    spread_by: str | None = None,
) -> DataFrame:
    """Join each lookup row to its key's versions valid on `date_col`, with inclusive bounds.

    Joining on the key alone would produce a cross product per key. Instead, each lookup is
    compared with the short intervals in its date bin and with the long intervals, of which few
    fit in a timeline. Unless lookups are unique by key and date, set `spread_by` to salt hot keys.
    """
    start_bin = _cell("valid_from")
    end_bin = _cell("valid_to")
    bins = F.when(
        end_bin - start_bin <= 1, F.array_distinct(F.array(start_bin, end_bin))
    )
    binned_versions = versions.withColumn(
        "_cell", F.explode(bins.otherwise(F.array(F.lit(LONG_INTERVAL_BIN))))
    )
    binned_lookups = lookups.withColumn(
        "_cell", F.explode(F.array(_cell(date_col), F.lit(LONG_INTERVAL_BIN)))
    )
    if spread_by:
        joined = two_sided_salted_join(
            binned_lookups, binned_versions, [key, "_cell"], spread_by=(spread_by, "id")
        )
    else:
        joined = binned_lookups.join(binned_versions, [key, "_cell"])
    in_interval = (
        f"valid_from <= {date_col} AND (valid_to IS NULL OR {date_col} <= valid_to)"
    )
    return joined.filter(in_interval).drop("_cell")


def prune_superseded_versions(versions: DataFrame, key: str) -> DataFrame:
    """Drop versions that can never be effective, so distinct dates bound the rows per key.

    A version is superseded by one with the same start, a greater id and an equal or later end.
    Open and closed versions never supersede each other, since callers differ on when open ones end.
    """
    keyed = versions.filter(F.isnotnull(key))
    deduplicated = latest_per_key(keyed, [key, "valid_from", "valid_to"], ["id"])
    start_window = Window.partitionBy(key, "valid_from", F.isnull("valid_to"))
    running_max_id = F.max("id").over(start_window.orderBy(F.desc("valid_to")))
    return (
        deduplicated.withColumn("_rival", running_max_id)
        .filter("id = _rival")
        .drop("_rival")
    )


def get_effective_versions(
    lookups: DataFrame, versions: DataFrame, key: str, date_col: str, condition: Column
) -> DataFrame:
    """Return each lookup's effective version on `date_col`, among those matching `condition`.

    `lookups` must be distinct. Pass `versions` through `prune_superseded_versions` first.
    Lookups with no matching version are dropped.
    """
    candidates = point_in_time_join(lookups, versions, key, date_col).filter(condition)
    return latest_per_key(candidates, lookups.columns, VERSION_ORDER)


def recompute_valid_to(
    versions: DataFrame,
    key: str,
    keys_to_update: DataFrame | None = None,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Set each `valid_to` to the next greater `valid_from` for the same key, skipping null keys.

    If `keys_to_update` is given, it must be distinct, and all other keys are left unchanged.
    """
    join_keys = [key, "valid_from"]
    start_dates = versions.select(join_keys).distinct()
    if keys_to_update is not None:
        # Avoid a semi join: Spark would push it below `distinct` and shuffle all of a hot key's rows.
        start_dates = start_dates.join(keys_to_update, key)
    end_dates = with_valid_to(start_dates, [key]).select(
        *join_keys, F.struct("valid_to").alias("_new")
    )
    joined = salted_join(
        versions, end_dates, join_keys, "left", spread_by="id", skew_of=skew_of
    )
    updated = joined.withColumn(
        "valid_to", F.expr("if(_new IS NULL, valid_to, _new.valid_to)")
    )
    return updated.select(versions.columns)


def merge_adjacent_versions(
    versions: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Merge consecutive versions of a key that are contiguous and equal in `compare_cols`.

    Each run keeps its first row's values and last row's `valid_to`, with its row count in
    `versions_merged`. Rows with a null key are not merged. Large keys are merged per chunk,
    followed by a second pass over only the runs at chunk boundaries.
    """
    unmerged = versions.withColumn("versions_merged", F.lit(1).cast("long"))
    keyed = unmerged.filter(F.isnotnull(key))
    boundaries = ChunkBoundaries(keyed, [key], VERSION_ORDER)
    spans_chunks = boundaries.group_comes_in() | boundaries.group_goes_on()
    runs = _collapse_runs(
        boundaries.assign(keyed).withColumn("_at_seam", spans_chunks),
        boundaries.window(),
        compare_cols,
    )
    if boundaries.cut_groups:
        key_window = Window.partitionBy(key).orderBy(*VERSION_ORDER)
        crosses_boundary = F.col(CHUNK) != F.lag(CHUNK).over(key_window)
        boundary_runs = _collapse_runs(
            runs.filter("_at_seam"), key_window, compare_cols, crosses_boundary
        )
        runs = runs.filter("NOT _at_seam").unionByName(boundary_runs)
    return runs.select(unmerged.columns).unionByName(unmerged.filter(F.isnull(key)))


def _collapse_runs(
    df: DataFrame,
    window: WindowSpec,
    compare_cols: Sequence[str],
    is_adjacent: Column | bool = True,
) -> DataFrame:
    """Collapse each run into its first row, taking its end from the next run's lagged `valid_to`.

    `_at_seam` stays true only for the first and last run in each window partition.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    values = F.struct(*compare_cols)
    prev_valid_to = F.lag("valid_to").over(window)
    continues_run = (prev_valid_to == F.col("valid_from")) & (
        F.lag(values).over(window) == values
    )
    helper_cols = {
        "_continues": continues_run & is_adjacent,
        "_rows_before": F.sum("versions_merged").over(running_window)
        - F.col("versions_merged"),
        "_end_before": prev_valid_to,
        "_all_rows": F.sum("versions_merged").over(full_window),
        "_last_end": F.last("valid_to").over(full_window),
        "_has_seam": F.bool_or("_at_seam").over(full_window),
    }
    run_starts = df.withColumns(helper_cols).filter("_continues IS NOT TRUE")

    cumulative_rows, run_end = (
        F.lead(name).over(window) for name in ("_rows_before", "_end_before")
    )
    is_first = F.col("_rows_before") == 0
    is_last = cumulative_rows.isNull()
    merged_cols = {
        "valid_to": F.when(is_last, F.col("_last_end")).otherwise(run_end),
        "versions_merged": F.coalesce(cumulative_rows, "_all_rows")
        - F.col("_rows_before"),
        "_at_seam": F.col("_has_seam") & (is_first | is_last),
    }
    return run_starts.withColumns(merged_cols).drop(*helper_cols)


def count_at_month_ends(
    versions: DataFrame, key: str, group_col: str, first_month: date, last_month: date
) -> DataFrame:
    """Count keys per `month_end`, grouped by the `group_col` value of their effective version.

    `valid_from` is inclusive and `valid_to` is exclusive. To avoid exploding to one row per month,
    each version's months are encoded as a bitmask, minus the bits of higher-precedence versions.
    """
    start_month = month_number(F.lit(first_month))
    num_months = month_number(F.lit(last_month)) - start_month + 1
    month_ranges = versions.select(
        key,
        group_col,
        *VERSION_ORDER,
        F.greatest(month_number("valid_from") - start_month, F.lit(0)).alias("low"),
        F.least(month_number("valid_to") - start_month, num_months).alias("high"),
    ).filter(f"{key} IS NOT NULL AND low < high")

    # Deduplicate by month range to bound each key's window partition by the number of ranges.
    masks = _build_month_masks(
        latest_per_key(month_ranges, [key, "low", "high"], VERSION_ORDER)
    )
    precedence_window = (
        Window.partitionBy(key, "base")
        .orderBy(*map(F.desc, VERSION_ORDER))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    month_end = F.last_day(F.add_months(F.lit(first_month), F.expr("base + bit")))
    return (
        masks.withColumn("taken", F.bit_or("mask").over(precedence_window))
        .groupBy(group_col, "base", F.expr("mask & ~coalesce(taken, 0L) AS held"))
        .count()
        .withColumn("bit", F.expr(f"explode(sequence(0, {MONTHS_PER_MASK - 1}))"))
        .filter("getbit(held, bit) = 1")
        .groupBy(month_end.alias("month_end"), group_col)
        .agg(F.sum("count").alias("count"))
    )


def _build_month_masks(month_ranges: DataFrame) -> DataFrame:
    """Encode the months in [`low`, `high`) as `mask` bitmasks, where bit 0 is month `base`."""
    width = MONTHS_PER_MASK

    def month_bit_sql(month_col: str) -> str:
        return f"shiftleft(1L, int(least(greatest({month_col} - base, 0), {width})))"

    base_months = F.expr(f"explode(sequence(low - low % {width}, high - 1, {width}))")
    mask = F.expr(f"{month_bit_sql('high')} - {month_bit_sql('low')}")
    return month_ranges.withColumn("base", base_months).withColumn("mask", mask)


def _cell(date_col: str) -> Column:
    return F.shiftright(F.unix_date(date_col), BIN_BITS)

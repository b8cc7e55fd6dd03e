"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartledger.operators.skew import get_shuffle_partitions
from chartledger.sources.tables import materialize

MAX_BUCKETS = 65_536


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, one_in_n: int, seed: int = 0
) -> DataFrame:
    """Sample exactly `ceil(stratum_rows / one_in_n)` rows per stratum and add `stratum_rows`.

    Rows are ranked by a hash of their unique `key`, so the sample does not depend on row order.
    To avoid sorting entire strata, row counts per hash bucket determine which buckets contribute
    to the sample, and only those are ranked, one bucket per window partition.
    """
    num_buckets = min(one_in_n * get_shuffle_partitions(df.sparkSession), MAX_BUCKETS)
    key_hash = F.xxhash64(F.lit(seed), key)
    bucket = F.pmod(key_hash, F.lit(num_buckets))
    bucketed = df.withColumns({"_stratum": F.struct(*strata), "_bucket": bucket})

    stratum_window = Window.partitionBy("_stratum")
    stratum_size = F.sum("count").over(stratum_window)
    preceding_rows = F.sum("count").over(stratum_window.orderBy("_bucket")) - F.col(
        "count"
    )
    quotas = materialize(
        bucketed.groupBy("_stratum", "_bucket")
        .count()
        .withColumns({"stratum_rows": stratum_size, "_before": preceding_rows})
        .withColumn(
            "_quota",
            F.expr(f"(stratum_rows + {one_in_n - 1}) DIV {one_in_n} - _before"),
        )
        .filter("_quota > 0")
        .select("_stratum", "_bucket", "_quota", "stratum_rows")
    )
    rank = F.row_number().over(
        Window.partitionBy("_stratum", "_bucket").orderBy(key_hash, key)
    )
    return (
        bucketed.join(quotas, ["_stratum", "_bucket"])
        .withColumn("_rank", rank)
        .filter("_rank <= _quota")
        .select(*df.columns, "stratum_rows")
    )

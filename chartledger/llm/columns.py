"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of non-whitespace. In Java regexes, whitespace is only U+0009-U+000D and U+0020.
WORD_PATTERN = r"\S+"

# Captures a URL's host: after the scheme and any userinfo, up to a port, path, query or fragment.
HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Count the words in `text`, returning 0 for null."""
    return F.regexp_count(or_empty(text), F.lit(pattern)).cast("long")


def host_of(url: Column | str) -> Column:
    """Return the lowercase hostname of a URL, or null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, HOST_PATTERN, 1)), F.lit(""))


def pack_row(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add `temp_cols` without name collisions."""
    return rows.select(
        F.struct("*").alias("row"), *[c.alias(name) for name, c in temp_cols.items()]
    )


def unpack_row(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the `row` struct. `result_cols` replace columns of the same name or are appended."""
    row = F.col("row")
    for name, column in result_cols.items():
        row = row.withField(f"`{name}`", column)
    return rows.select(row.alias("row")).select("row.*")


def filter_by_ids(
    documents: DataFrame, ids_df: DataFrame, key: str, text: Column | str
) -> DataFrame:
    """Semi-join documents to the single-column `ids_df` on `key`, deduplicating by id and text."""
    packed_df = pack_row(documents, id=F.col(key), content=F.xxhash64(or_empty(text)))
    return unpack_row(
        packed_df.join(ids_df.toDF("id"), "id", "left_semi").dropDuplicates(
            ["id", "content"]
        )
    )

"""Helpers for small test corpora. All texts, pages and conversations are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.sources.tables import create_small_df

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id row size count line lines site page cut score copies target group draw rate weight"
    " component_id shingles digest kind kept words hash start spans sha1 payload uri vector"
    " block rank part turns token_ids decoded content _rank _chunk"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string")


def create_source_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, source string, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in `CONFLICTING_COLUMNS` not already present."""
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def prose(seed: object, words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdeéfgh", k=rng.randint(2, 7))) for _ in range(words)
    )


def replace_random_words(text: str, seed: object, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words with random tokens."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def fold(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", fold(text))


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def run_sql(data_dir: str, table: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.findall(
        r"EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )

"""Convert raw documents to token IDs: filter, strip boilerplate, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
All stages except the last return the `documents` schema.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.llm.bpe import round_trip
from chartledger.llm.columns import WORD_PATTERN, or_empty
from chartledger.llm.jaccard_join import drop_near_duplicates
from chartledger.llm.line_dedup import drop_boilerplate_lines
from chartledger.llm.mixing import cycling_weights, mix_sources
from chartledger.llm.quality_classifier import fit_quality_model, keep_good_documents
from chartledger.llm.queries import (
    SOURCE_WEIGHTS,
    multilingual_tokenizer,
    training_labels,
)
from chartledger.llm.tables import DOCUMENTS
from chartledger.model import Table
from chartledger.session import get_spark_session
from chartledger.sources.folders import Folder
from chartledger.sources.store import Store
from chartledger.sources.tables import materialize, read_table, scratch_steps


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier fitted on `labels`, including null and blank ones."""
    model = fit_quality_model(docs, training_labels(spark, sf_dir))
    return keep_good_documents(docs.select(DOCUMENTS.columns), model)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents that contain only boilerplate.

    Exact duplicates count as one page, so that the next stage still has a copy to keep. Null and
    empty texts are retained, and rows with a null source are treated as one source.
    """
    return (
        drop_boilerplate_lines(
            docs.select(DOCUMENTS.columns), host="source", copies_once=True
        )
        .filter((F.col("lines_dropped") == 0) | F.col("text").rlike(WORD_PATTERN))
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(DOCUMENTS.columns)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate cluster (5-word shingle Jaccard >= 0.8).

    Texts without words never match and are retained. Rows with a null ID are dropped.
    """
    return drop_near_duplicates(docs.select(DOCUMENTS.columns), words=5, similarity=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Null counts as one source."""
    return mix_sources(docs.select(DOCUMENTS.columns), cycling_weights(SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token IDs (empty for null text) and flag whether it round-trips."""
    return round_trip(docs.select(DOCUMENTS.columns), multilingual_tokenizer()).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == or_empty("text").cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", deduplicate),
    ("source_mixing", mix),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each stage's output to Parquet."""
    (_, first_stage), *middle_stages, (_, last_stage) = STAGES
    with scratch_steps(spark) as checkpoints:
        docs = checkpoints.keep(
            first_stage(spark, read_table(spark, sf_dir, DOCUMENTS), sf_dir)
        )
        for _, stage in middle_stages:
            previous_docs, docs = docs, checkpoints.keep(stage(spark, docs, sf_dir))
            checkpoints.drop(previous_docs)
        return materialize(last_stage(spark, docs, sf_dir))


def run_with_store(store: Store, sf_dir: str) -> DataFrame:
    """Run all stages, publishing each output to `store` as a table named after the stage.

    An interrupted run resumes after its last published stage, so the corpus must not change
    in between. Raises `ValueError` if the store holds a run over a different corpus directory.
    """
    corpus_uri = Folder(store.spark, sf_dir).uri
    if (stored_uri := store.progress("corpus", corpus_uri)) != corpus_uri:
        raise ValueError(
            f"{store.root} holds a run over {stored_uri}, not {corpus_uri}"
        )
    docs = read_table(store.spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        if name not in store.table_names():
            output_df = stage(store.spark, docs, sf_dir)
            table = Table(
                name, {field.name: field.dataType for field in output_df.schema}
            )
            store.publish(
                {table: store.stage(table, output_df)}, progress={"corpus": corpus_uri}
            )
        docs = store.read(store.table(name))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Call `run_with_store` from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description="Take raw documents to token ids.")
    parser.add_argument("store", help="the folder that gets each stage's result")
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and labels.parquet"
    )
    args = parser.parse_args(argv)
    store = Store(get_spark_session(), args.store)
    run_with_store(store, args.corpus)
    for name, _ in STAGES:
        print(f"{name}: {store.count(store.table(name))} rows")


if __name__ == "__main__":
    main()

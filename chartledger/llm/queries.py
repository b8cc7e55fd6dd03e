"""Predefined queries that run the corpus operators on a directory of Parquet tables.

Each query applies one operator to a full table and reports on every row. Large outputs such as
token ids are reported as digests, so that runs can be compared.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chartledger.functions.text import ascii_lower
from chartledger.llm import warc
from chartledger.llm.batches import to_batches
from chartledger.llm.bpe import PACKED_ID, Tokenizer, round_trip
from chartledger.llm.chat import format_conversations, decode_conversations
from chartledger.llm.columns import word_count
from chartledger.llm.exact_dedup import find_duplicate_groups
from chartledger.llm.jaccard_join import similarity_components
from chartledger.llm.license_scan import find_license_spans
from chartledger.llm.license_templates import NAMES
from chartledger.llm.line_dedup import drop_boilerplate_lines
from chartledger.llm.mixing import cycling_weights, plan_mix
from chartledger.llm.quality_classifier import (
    GOOD_SCORE,
    fit_quality_model,
    score_quality,
)
from chartledger.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from chartledger.llm.top_k import quantize, top_inner_products
from chartledger.sources.folders import ScratchFolder
from chartledger.sources.tables import materialize, read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Weights assigned to the sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)

CONVERSATION_DIGESTS = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def multilingual_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the tokenizer from `RANK_FILE` in `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    return Tokenizer.load(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of the documents that are not held out."""
    return read_table(spark, data_dir, LABELS).where(~is_held_out())


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents at 0.9 Jaccard similarity of three-word shingles."""
    return similarity_components(
        read_table(spark, data_dir, DOCUMENTS), words=3, similarity=0.9
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case. The largest id in each group is kept."""
    documents = read_table(spark, data_dir, DOCUMENTS)
    return find_duplicate_groups(documents, text=ascii_lower("text"), keep_largest=True)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and flag those held out from training."""
    documents = read_table(spark, data_dir, DOCUMENTS)
    model = fit_quality_model(documents, training_labels(spark, data_dir))
    predicted = (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    scored = score_quality(documents, model)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, detected per source, from every document."""
    cleaned = drop_boilerplate_lines(
        read_table(spark, data_dir, DOCUMENTS), host="source"
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read back each page's payload metadata and record type."""

    def extract_page_id(metadata_col: str) -> Column:
        return warc.metadata_field(metadata_col, "page-id").cast("long")

    scratch_dir = ScratchFolder(spark, "archives")
    try:
        pages = read_table(spark, data_dir, PAGES)
        warc.write_archives(pages, f"{scratch_dir.uri}/pages", datetime.now(UTC))
        records = warc.read_records(spark, f"{scratch_dir.uri}/pages", payloads=False)
        captures = warc.resolve_revisits(warc.assemble_captures(records))
    finally:
        scratch_dir.remove()
    return captures.select(
        extract_page_id("metadata").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        "response.record_type",
        extract_page_id("original").alias("refers_to"),
        "response.target_uri",
        F.size("requests").alias("n_requests"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text."""
    documents = read_table(spark, data_dir, DOCUMENTS)
    return round_trip(documents, multilingual_tokenizer(), packed=True).selectExpr(
        "doc_id",
        f"length(token_ids) DIV {PACKED_ID.itemsize} AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document names a license family, and which versions and notices it quotes.

    The *base* columns cover family names only. `score` is the highest template coverage.
    """

    def build_labels_sql(spans_col: str) -> str:
        return f"array_join(array_sort(array_distinct({spans_col}.label)), ',')"

    scanned = find_license_spans(read_table(spark, data_dir, DOCUMENTS))
    base_spans = F.filter("spans", lambda span: span.template < len(NAMES))
    return scanned.withColumn("base", base_spans).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        f"{build_labels_sql('base')} AS base_labels",
        f"{build_labels_sql('spans')} AS labels",
        "coalesce(array_max(spans.coverage), 0D) AS score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight the sources at the same total size and report each document's word contribution."""
    documents = read_table(spark, data_dir, DOCUMENTS)
    sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = plan_mix(sizes, cycling_weights(SOURCE_WEIGHTS), size=F.col("size"))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, find the top five other vectors by 8-bit inner product."""
    vectors = read_table(spark, data_dir, EMBEDDINGS)
    queries = vectors.where("vec_id % 50 = 0")
    return top_inner_products(queries, vectors, k=5, vector=quantize("embedding", 256))


def conversation_digests(turns: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Format and decode conversations, then hash their turns and the text included in the loss.

    Hashing is sequential, so the parts of a long conversation are streamed in order.
    """
    decoded = decode_conversations(
        format_conversations(turns, tokenizer), tokenizer
    ).selectExpr(
        "conv_id",
        "part",
        "size(turns) AS n_turns",
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '') AS transcript",
        "learned",
        "length(formatted) AS formatted_chars",
    )
    sorted_parts = decoded.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_parts.mapInArrow(
        lambda batches: to_batches(_digest_parts(batches), CONVERSATION_DIGESTS),
        from_arrow_schema(CONVERSATION_DIGESTS),
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            turns_hash.update(part["transcript"].encode())
            loss_hash.update(part["learned"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["learned"])
            formatted_chars += part["formatted_chars"]
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

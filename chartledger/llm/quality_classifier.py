"""Classify document quality by k-nearest-neighbour voting in a latent semantic space.

Fitting takes a bounded sample of labelled documents, weights their terms by inverse document
frequency and reduces them with a truncated singular value decomposition. Scoring broadcasts the
labelled vectors, computes each document's exact cosine similarity to all of them in blocks, and
takes a similarity-weighted vote of the nearest neighbours. Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.llm.batches import (
    limit_batch_size,
    from_lists,
    release_memory,
    rebatch_texts,
    to_list_array,
)
from chartledger.llm.columns import WORD_PATTERN, pack_row, unpack_row
from chartledger.llm.quality_terms import NUM_TERMS, term_frequencies

# Minimum score for a document to be classified as good.
GOOD_SCORE = 0.5

# Number of documents whose similarities to all examples are held in memory at once.
BLOCK_ROWS = 256

# Cosine similarities closer than this are tied; it is well above rounding error.
EPSILON = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """Term `weights`, the latent `basis`, and the examples' unit `vectors` with their `labels`."""

    weights: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, frequencies: np.ndarray) -> np.ndarray:
        """Project rows of term frequencies to unit vectors in the latent space."""
        return _normalize_rows((frequencies * self.weights) @ self.basis)

    def vote(self, frequencies: np.ndarray) -> np.ndarray:
        """Return the similarity-weighted fraction of good labels among each row's neighbours."""
        scores = np.where(frequencies.any(axis=1), GOOD_SCORE, 0.0)
        if len(self.labels):
            similarities = self.embed(frequencies) @ self.vectors.T
            kth = -min(self.neighbours, len(self.labels))
            thresholds = np.maximum(
                np.partition(similarities, kth, axis=1)[:, kth] - EPSILON, EPSILON
            )
            row_indices, example_indices = np.nonzero(
                similarities >= thresholds[:, None]
            )
            votes = similarities[row_indices, example_indices]
            total_votes = np.bincount(row_indices, votes, len(scores))
            positive_votes = np.bincount(
                row_indices, votes * self.labels[example_indices], len(scores)
            )
            np.divide(positive_votes, total_votes, out=scores, where=total_votes > 0)
        return scores.round(9)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = 6000,
    dimensions: int = 48,
    neighbours: int = 15,
) -> QualityModel:
    """Fit a model on at most `max_examples` labelled documents, sampled by a hash of their id.

    The limit bounds the data collected for fitting (4 kB per example) and broadcast for scoring.
    Labels are 1 for good and 0 for bad; multiple labels for one id are averaged. Null ids, null
    labels and texts without words are skipped, and repeated documents are deduplicated.
    """
    limit_batch_size(documents.sparkSession)
    texts = documents.select(key, text).toDF("id", "text")
    valid_labels = (
        labels.select(key, F.col(label).cast("double")).toDF("id", "label").dropna()
    )
    sampled_labels = (
        valid_labels.groupBy("id")
        .agg(F.avg("label").alias("label"))
        .join(texts.select("id"), "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    examples = (
        texts.join(F.broadcast(sampled_labels), "id")
        .filter(F.col("text").rlike(WORD_PATTERN))
        .select(
            "id",
            "label",
            F.arrow_udf(_extract_features, "array<float>")("text").alias("terms"),
        )
        .groupBy("id", "label")
        .agg(F.max("terms").alias("terms"))
        .orderBy("id")
    )
    model = _fit(examples.toArrow(), dimensions, neighbours)
    release_memory()
    return model


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    text: str = "text",
    output: str = "score",
) -> DataFrame:
    """Add a quality score from 0 to 1 as column `output`, replacing any column of that name.

    The score depends only on the full text. Examples tied with the k-th neighbour also vote.
    A text that is null or has no words scores 0. The score defaults to `GOOD_SCORE` if the text
    is not similar to any example, or if the model has no examples.
    """
    limit_batch_size(documents.sparkSession)
    broadcast_fields = documents.sparkSession.sparkContext.broadcast(vars(model))

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker_model = QualityModel(**broadcast_fields.value)
        return (
            pa.array(worker_model.vote(block)) for block in _frequency_blocks(batches)
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return documents.withColumn(
        output, F.arrow_udf(score, "double").asNondeterministic()(text)
    )


def keep_good_documents(
    documents: DataFrame,
    model: QualityModel,
    *,
    text: str = "text",
    min_score: float = GOOD_SCORE,
) -> DataFrame:
    """Return rows with a `score_quality` score of at least `min_score`, with columns unchanged."""
    scored = score_quality(pack_row(documents, text=F.col(text)), model)
    return unpack_row(scored.filter(F.col("score") >= min_score))


def _fit(examples: pa.Table, dimensions: int, neighbours: int) -> QualityModel:
    frequencies = from_lists(examples["terms"])[0].reshape(-1, NUM_TERMS)
    blocks = np.array_split(frequencies, len(frequencies) // BLOCK_ROWS + 1)
    idf = 1 + np.log(
        (1 + len(frequencies)) / (1 + np.count_nonzero(frequencies, axis=0))
    )
    tfidf_blocks = (_normalize_rows(block * idf) for block in blocks)
    # The right singular vectors of a matrix are the eigenvectors of its small Gram matrix.
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(block.T @ block for block in tfidf_blocks)
    )
    basis = np.ascontiguousarray(
        eigenvectors[:, eigenvalues > EPSILON][:, -dimensions:]
    )
    labels = examples["label"].to_numpy().copy()
    model = QualityModel(idf, basis, np.empty(0), labels, neighbours)
    return replace(model, vectors=np.vstack([model.embed(block) for block in blocks]))


def _frequency_blocks(batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
    for texts in rebatch_texts(batches):
        for start in range(0, len(texts), BLOCK_ROWS):
            yield term_frequencies(texts[start : start + BLOCK_ROWS])


def _extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for block in _frequency_blocks(batches):
        yield to_list_array(
            block.astype(np.float32).ravel(), np.arange(len(block) + 1) * NUM_TERMS
        )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), EPSILON)

"""Detect license names and notices in text by diagonal voting, using built-in Spark functions.

Every rolling word k-gram of a text is hashed and joined to its positions in the templates. Hits
from the same match share a *diagonal*: the text position minus the template position. An inserted
or deleted word shifts later hits to a neighbouring diagonal, so nearby diagonals are merged. Each
span is then verified against the actual words, which must cover enough of the template.

Only the template k-grams are broadcast, subject to a size check, and only hits are shuffled. Words
are runs of ASCII letters, digits and non-ASCII characters. Matching is ASCII case-insensitive.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartledger.functions.text import ascii_lower
from chartledger.llm.columns import word_count
from chartledger.llm.license_templates import TEMPLATES, LicenseTemplate
from chartledger.operators.skew import salted_join
from chartledger.sources.tables import create_small_df

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Maximum template k-grams to broadcast (about 100 bytes each). Above this, use a shuffle join.
BROADCAST_GRAMS = 500_000

GRAM_COLUMNS = "template int, label string, length int, spare int, position int, expected array<string>"


def find_license_spans(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_size: int = 3,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `key`, `n_words` and `spans`, its template matches sorted by position.

    Each span has zero-based `first_word` and `last_word` positions, the `template` index and
    `label`, and `coverage`, the fraction of template words matched. Overlapping matches of
    different templates are all returned. A template shorter than `gram_size` words is one k-gram.

    Null text has no words. All rows are returned, including duplicates and rows with a null id.
    Other columns are ignored.
    """
    texts = documents.select(key, text).toDF("id", "text")
    texts = texts.select(
        F.struct("id", F.xxhash64("text").alias("content")).alias("doc"), "text"
    )
    spans = _verified_spans(_match_grams(texts, templates, gram_size))
    spans_by_doc = spans.groupBy("doc").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
    return (
        texts.select("doc", word_count("text", WORD_PATTERN).alias("n_words"))
        .join(spans_by_doc, "doc", "left")
        .select(
            F.col("doc.id").alias(key),
            "n_words",
            F.expr("coalesce(spans, array()) AS spans"),
        )
    )


def _match_grams(
    texts: DataFrame, templates: Sequence[LicenseTemplate], gram_size: int
) -> DataFrame:
    """Join text k-grams to template k-grams by hash, keeping the text's words as `found`."""
    grams = _template_grams(templates, gram_size)
    widths = sorted({len(gram[-1]) for gram in grams}) or [gram_size]
    word_cols = [f"word_{shift}" for shift in range(widths[-1])]

    # Zip shifted copies of the word array so that exploded rows do not carry the full text.
    words = F.regexp_extract_all(ascii_lower("text"), F.lit(WORD_PATTERN), 0)
    shifted = [
        F.slice("words", i + 1, F.size("words")).alias(name)
        for i, name in enumerate(word_cols)
    ]
    text_grams = (
        texts.select("doc", words.alias("words"))
        .select("doc", F.posexplode(F.arrays_zip(*shifted)).alias("start", "window"))
        .select("doc", "start", "window.*")
        .withColumn(
            "hash",
            F.explode(F.array(*[F.xxhash64(*word_cols[:k], F.lit(k)) for k in widths])),
        )
    )
    template_grams = _gram_table(texts.sparkSession, grams)
    if len(grams) <= BROADCAST_GRAMS:
        joined = text_grams.join(F.broadcast(template_grams), "hash")
    else:
        joined = salted_join(text_grams, template_grams, ["hash"], spread_by="doc")
    return joined.withColumn(
        "found", F.slice(F.array(*word_cols), 1, F.size("expected"))
    )


def _template_grams(
    templates: Sequence[LicenseTemplate], gram_size: int
) -> list[tuple]:
    """Build `GRAM_COLUMNS` rows. `spare` is the number of template words a match may omit."""
    grams = []
    for index, template in enumerate(templates):
        words = re.findall(WORD_PATTERN, template.text.encode().lower().decode())
        if not words:
            raise ValueError(f"the template for {template.label} has no words")
        max_missing = int(round(len(words) * (1 - template.least_coverage), 9))
        grams += [
            (
                index,
                template.label,
                len(words),
                max_missing,
                start,
                words[start : start + gram_size],
            )
            for start in range(max(len(words) - gram_size, 0) + 1)
        ]
    return grams


def _gram_table(spark: SparkSession, grams: list[tuple]) -> DataFrame:
    # Spark gives an array the same hash as its elements passed as separate arguments.
    gram_hash = F.xxhash64("expected", F.size("expected"))
    return create_small_df(spark, grams, GRAM_COLUMNS).withColumn("hash", gram_hash)


def _verified_spans(hits: DataFrame) -> DataFrame:
    """Group hits by diagonal, merge diagonals at most `spare` apart, and filter by coverage."""
    group_cols = ["doc", "template", "label", "length", "spare"]
    positions = F.sequence("position", F.col("position") + F.size("expected") - 1)
    diagonals = hits.groupBy(*group_cols, F.expr("start - position AS diagonal")).agg(
        F.min("start").alias("first_word"),
        F.max(F.col("start") + F.size("expected") - 1).alias("last_word"),
        _union_positions(F.when(F.col("found") == F.col("expected"), positions)).alias(
            "covered"
        ),
    )
    window = Window.partitionBy("doc", "template").orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col("spare")
    coverage = F.expr("size(covered) / length AS coverage")
    return (
        diagonals.withColumn("is_far", is_new_band)
        .withColumn("band", F.count_if("is_far").over(window))
        .groupBy(*group_cols, "band")
        .agg(
            F.min("first_word").cast("long").alias("first_word"),
            F.max("last_word").cast("long").alias("last_word"),
            _union_positions(F.col("covered")).alias("covered"),
        )
        .filter("size(covered) >= greatest(length - spare, 1)")
        .select(
            "doc", F.struct("first_word", "last_word", "template", "label", coverage)
        )
        .toDF("doc", "span")
    )


def _union_positions(positions: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(positions)))

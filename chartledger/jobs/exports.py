"""Export the marts for downstream systems. Exports go to new folders and never overwrite."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.model import CURRENT, HISTORY
from chartledger.plans.documents import DOCUMENT_SCHEMA, build_patient_documents
from chartledger.plans.resources import build_patient_resources
from chartledger.sources.store import Store


def export_documents(store: Store, folder: str) -> None:
    """Write one document per patient in JSON Lines format."""
    documents_df = build_patient_documents(store.read(CURRENT), store.read(HISTORY))
    documents_df.write.json(folder, ignoreNullFields=False)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `export_documents`, failing on any line that does not match the schema."""
    return spark.read.json(folder, DOCUMENT_SCHEMA, mode="FAILFAST", lineSep="\n")


def export_resources(store: Store, folder: str, today: date) -> None:
    """Write standard Patient resources, one per line, into `<folder>/conforms=true`.

    Rows that cannot conform go into `conforms=false`, as their id and problems.
    """
    resources_df = build_patient_resources(store.read(CURRENT), today)
    json_line = F.coalesce("resource", F.to_json(F.struct("id", "problems")))
    lines_df = resources_df.select(
        json_line.alias("value"), F.isnull("problems").alias("conforms")
    )
    lines_df.write.partitionBy("conforms").text(folder)


def read_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `export_resources` as `id`, `conforms`, and `resource` or `problems`."""
    return (
        spark.read.schema("value string, conforms string")
        .text(folder)
        .withColumn("conforms", F.col("conforms") == "true")
        .select("*", F.json_tuple("value", "id", "problems").alias("id", "problems"))
        .selectExpr(
            "id", "conforms", "if(conforms, value, NULL) AS resource", "problems"
        )
    )

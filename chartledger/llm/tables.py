"""Schemas of the tables in a corpus directory."""

from pyspark.sql.types import ArrayType, FloatType, IntegerType

from chartledger.model import LONG, STRING, Table

DOCUMENTS = Table(
    "documents",
    {"doc_id": LONG, "text": STRING, "lang": STRING, "source": STRING, "n_chars": LONG},
)
LABELS = Table("labels", {"doc_id": LONG, "quality": IntegerType()})
PAGES = Table("pages", {"page_id": LONG, "url": STRING, "html": STRING})
CONVERSATIONS = Table(
    "conversations", {"conv_id": LONG, "turn": LONG, "role": STRING, "text": STRING}
)
EMBEDDINGS = Table("embeddings", {"vec_id": LONG, "embedding": ArrayType(FloatType())})

import pyarrow as pa
from pyspark.sql import functions as F

from chartledger.llm.batches import BATCH_BYTES, BATCH_BYTES_CONF, limit_batch_size
from chartledger.llm.top_k import top_inner_products
from tests.llm.test_top_k import brute_force_top_k, create_vectors_df
from tests.support import collect_sorted_tuples


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    session = spark.newSession()
    limit_batch_size(session)
    texts_df = session.range(200, numPartitions=1).selectExpr(
        "repeat(id % 10, 100000) AS text"
    )
    sizes = collect_sorted_tuples(
        texts_df.select(F.arrow_udf(batch_bytes, "long")("text"))
    )
    assert len(sizes) == 200 and max(sizes) < (1.1 * BATCH_BYTES,)


def test_custom_batch_size_is_preserved_and_does_not_split_tiles(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF, "100b")
    limit_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONF) == "100b"
    rows = [(i, [i % 7, 20 - i]) for i in range(40)]
    result_df = top_inner_products(
        create_vectors_df(session, rows), create_vectors_df(session, rows), 3
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(rows, rows, 3)

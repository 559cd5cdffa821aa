import pyarrow as pa

from banklens.llm.tables import map_texts


def _sizes(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([batch.nbytes] * batch.num_rows, pa.int64())], ["doc_id", "size"])


def test_long_texts_reach_workers_in_small_batches(spark):
    docs = spark.range(0, 64, 1, 1).selectExpr("id doc_id", "repeat('long text ', 50000) text")
    found = map_texts(docs, _sizes, ["doc_id"], "size long").collect()
    assert sorted(r.doc_id for r in found) == list(range(64))
    assert max(r.size for r in found) < 4_000_000

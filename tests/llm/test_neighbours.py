import numpy as np
from pyspark.sql import functions as F

from banklens.llm.neighbours import nearest_neighbours, neighbour_report


def expected(rows, every=20, count=20):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], dtype=np.float64)
    out = {}
    for i, v in zip(ids, vectors):
        if i % every == 0:
            scores = vectors @ v
            out[int(i)] = [(int(ids[k]), scores[k]) for k in np.lexsort((ids, -np.round(scores, 12))) if ids[k] != i][:count]
    return out


def test_recall_on_embeddings(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    got = {}
    for r in neighbour_report(spark, folder).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    truth = expected(rows)
    assert got.keys() == truth.keys()
    recall = np.mean([len(set(got[q]) & {i for i, _ in best}) / 20 for q, best in truth.items()])
    assert recall >= 0.93


def test_small_table_is_exact_with_odd_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.standard_normal(6).astype(np.float32).tolist()) for i in range(60)]
    rows += [(i, rows[3][1]) for i in range(60, 140)]  # a common vector, also among the queries
    odd = [(200, None), (220, []), (240, [0.0] * 6), (260, [None] * 6), (280, [float("nan")] * 6), (300, [float("inf")] * 6), (320, [1.0]), (None, rows[0][1])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows + odd + rows[:2]], "vec_id long, embedding array<float>, node int")
    got = {}
    for r in nearest_neighbours(table).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for q, best in expected(rows).items():
        found = sorted(got.pop(q))
        assert [i for _, i, _ in found] == [i for i, _ in best] and [k for k, _, _ in found] == list(range(1, 21))
        assert np.allclose([s for _, _, s in found], [s for _, s in best])
    assert not got
    assert nearest_neighbours(table.where(F.lit(False))).collect() == []


def test_ties_between_different_vectors_go_to_the_smaller_id(spark):
    # every product with the first vector is 1, and each of the others differs
    rows = [(0, [1.0, 0.0, 0.0])] + [(i, [1.0, float(i * 37 % 101), float(i)]) for i in range(1, 90) if i % 20]
    got = sorted((r["rank"], r.vec_id) for r in nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect())
    assert got == list(enumerate([i for i, _ in rows[1:21]], 1))

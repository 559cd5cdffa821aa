import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from banklens.llm.language import Network, _predict, identify_languages, language_report, train_languages
from banklens.llm.tables import documents
from tests.llm.conftest import ODD_TEXTS


def test_gradient_equals_finite_differences():
    network = Network(["a", "b"], seed=1)
    words, labels = [b"xyz", b"q", b"zz"], np.array([0, 1, 1])

    def loss():
        order, _, inside, _, odds = network._positions(words)
        return -(np.log(odds[:, np.arange(3), labels[order]]) * inside).sum() / inside.sum()
    order, _, inside, _, odds = network._positions(words, keep=True)
    odds[:, np.arange(3), labels[order]] -= 1
    grad = ((odds * inside[:, :, None] / inside.sum()) @ network.out.T)[:, :, :16]
    d_inputs, d_state = network.ahead.backward(grad)
    for table, found in ((network.ahead.inputs, d_inputs), (network.ahead.state, d_state)):
        at = np.unravel_index(np.abs(found).argmax(), found.shape)
        table[at] += 0.01
        up = loss()
        table[at] -= 0.02
        down = loss()
        table[at] += 0.01
        assert found[at] == pytest.approx((up - down) / 0.02, rel=0.02)


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = language_report(spark, folder).join(documents(spark, folder), "doc_id").where("held_out").collect()
    assert len(rows) > 150
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_no_training_rows(docs_of):
    docs = docs_of(ODD_TEXTS)
    got = {r.doc_id: r.lang_pred for r in identify_languages(docs, Network(["aa", "bb"])).collect()}
    assert [got[i] == "und" for i in range(len(ODD_TEXTS))] == [True, True, True, False, False, False, True, True, False]
    nothing = train_languages(docs)
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}
    assert identify_languages(docs.limit(0), nothing).collect() == []


def test_learns_a_language_without_spaces(spark):
    # made-up texts: runs of Chinese characters, and English words
    rng = np.random.default_rng(2)
    rows = [(i, "zh", "".join(map(chr, rng.integers(0x4E00, 0x5000, 200)))) for i in range(40)]
    rows += [(i, "en", " ".join(rng.choice(["the", "quiet", "river", "runs", "north"], 60))) for i in range(40, 80)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = identify_languages(docs, train_languages(docs), ["doc_id", "lang"]).collect()
    assert all(r.lang_pred == r.lang for r in found)


def test_working_memory_does_not_grow_with_the_batch():
    # made-up texts of two megabytes in one batch
    texts = [" ".join(f"w{i * j % 997}" for j in range(5000)) for i in range(1, 81)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    predict = _predict(Network(["a", "b"]), ["doc_id"])
    tracemalloc.start()
    rows = sum(found.num_rows for found in predict(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == len(texts)
    assert peak < 20 * sum(map(len, texts))

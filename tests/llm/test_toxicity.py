import numpy as np

from banklens.llm.toxicity import label_model, score_toxicity, toxicity_report, train_toxicity
from tests.llm.conftest import ODD_TEXTS


def test_held_out_quality(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity_report(spark, folder).join(labels, "doc_id").where("held_out").collect()
    hit = sum(r.predicted == 1 == r.toxic for r in rows)
    assert hit >= 0.9 * sum(r.toxic for r in rows)
    assert hit >= 0.9 * sum(r.predicted for r in rows)


def test_rare_language_has_voters_of_its_own(spark, docs_of):
    # made-up insults: 20 of 3,020 toxic texts are German
    rows = [(i, f"you utter blockhead number {i}") for i in range(3000)] + [(i, f"du elender Dummkopf Nummer {i}") for i in range(3000, 3020)]
    rows += [(i, f"a calm note number {i}" if i % 9 else f"ein ruhiger Zettel Nummer {i}") for i in range(4000, 7100)]
    labels = docs_of(rows).selectExpr("doc_id", "case when doc_id < 4000 then 1 else 0 end as toxic")
    asked = docs_of(["So ein Dummkopf.", "Noch ein Zettel.", "What a blockhead."])
    got = {r.doc_id: r.predicted for r in score_toxicity(asked, train_toxicity(docs_of(rows), labels)).collect()}
    assert got == {0: 1, 1: 0, 2: 1}


def test_label_model_recovers_hidden_labels():
    rng = np.random.default_rng(0)
    truth = rng.random(4000) < 0.2
    votes = np.array([rng.random(4000) < np.where(truth, 0.6, 0.002) for _ in range(6)], dtype=float).T
    votes = np.hstack([votes, votes[:, :1], votes[:, :1]])  # two voters that only repeat another
    assert ((label_model(votes, 0.2) > 0.5) == truth).mean() > 0.97


def test_odd_texts_and_no_labels(spark, docs_of):
    # made-up insults as training rows
    rows = [(i, f"you utter blockhead number {i}" if i % 4 == 0 else f"a calm note number {i}") for i in range(200)]
    labels = docs_of(rows).selectExpr("doc_id", "case when doc_id % 4 = 0 then 1 else 0 end as toxic")
    model = train_toxicity(docs_of(rows), labels)
    got = {r.doc_id: r for r in score_toxicity(docs_of(ODD_TEXTS + ["What a BLOCKHEAD."]), model).collect()}
    assert [got[i].predicted for i in range(len(got))] == [0] * len(ODD_TEXTS) + [1]
    nothing = train_toxicity(docs_of(rows), labels.where("toxic = 0"))
    assert {r.predicted for r in score_toxicity(docs_of(rows), nothing).collect()} == {0}
    assert score_toxicity(docs_of(rows).limit(0), model).collect() == []

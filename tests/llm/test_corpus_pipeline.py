import corpus_pipeline
from tests.llm.conftest import ODD_TEXTS


def test_decisions_take_effect(spark, docs_of, tmp_path):
    item = "one two three four five six seven eight nine ten eleven"
    long = " ".join(f"word{i}" for i in range(80))
    texts = [long, long + " more", long, "something else entirely, without any copy", f"intro {item} outro", "write to me.x@mail.example.com soon"]
    rows = list(enumerate(texts)) + [(3, texts[3]), (3, "a second row with the same id")] + [(20 + i, t) for i, t in enumerate(ODD_TEXTS)]
    docs = docs_of(rows).selectExpr("doc_id", "text", "if(doc_id < 6, 'en', lang) lang", "source", "cast(length(text) as long) n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, texts_after = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.dtypes == docs.dtypes, name
        docs = spark.createDataFrame(out.collect(), docs.schema)
        texts_after.append(sorted((r.doc_id, r.text) for r in docs.collect()))
    languages, near, clean, masked = texts_after
    assert {t for _, t in languages} == {t for _, t in rows if t and any(c.isalpha() for c in t)}
    assert [d for d, t in near if t.startswith("word0")] == [0]
    assert [t for d, t in near if d == 3] == ["a second row with the same id", texts[3]]
    assert {d for d, _ in near} - {d for d, _ in clean} == {4}
    assert dict(masked)[5] == "write to <EMAIL> soon"
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [d for d, _ in masked]


def test_columns_with_clashing_names_and_empty_tables(spark, tmp_path):
    kind = ("doc_id long, text string, lang string, source string, n_chars long, row string, score string, Lang_Pred string, spans string, "
            "redacted int, n_ip string, `group` string, stays string, node string")
    texts = ["a text in some language or other", "a text in some language or other", "quite another one, from me.x@mail.example.com"]
    rows = [(i, t, "en", "made", len(t), *[f"own {i}"] * 4, i, *[f"own {i}"] * 4) for i, t in enumerate(texts)]
    spark.createDataFrame([(1, "no such words here")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, kind)
    for some, left in ((docs, [0, 2]), (docs.limit(0), [])):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            some = spark.createDataFrame(stage(spark, some, str(tmp_path)).collect(), docs.schema)
        assert sorted(r.doc_id for r in some.collect()) == left
        assert all({r.row, r.score, r.Lang_Pred, r.spans, r.n_ip, r.group, r.stays, r.node, f"own {r.redacted}"} == {f"own {r.doc_id}"} for r in some.collect())
        assert corpus_pipeline.encode(spark, some, str(tmp_path)).count() == len(left)

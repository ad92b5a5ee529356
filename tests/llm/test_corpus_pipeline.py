import random

import corpus_pipeline


def test_each_stage_drops_what_it_should_and_keeps_clean_documents(spark, tmp_path):
    # Made-up documents: clean ones, and some with a fault for each stage to find.
    rng = random.Random(9)
    prose = lambda n=200: " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(4000):x}" for _ in range(n))
    clean = {i: prose() for i in range(60)}
    question = prose(30)
    faulty = {
        100: " ".join(w + "###" for w in prose().split()),
        101: "too short",
        102: clean[5].upper(),
        103: f"{prose(80)} {question} {prose(80)}",
        104: None,
    }
    with_secret = {200: f"{prose(100)} password = hunter2hunter2 {prose(100)}"}
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in {**clean, **faulty, **with_secret}.items()]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == before
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(left["quality_rules"]) == {*clean, 102, 103, 200}
    assert set(left["near_duplicates"]) == {*clean, 103, 200}
    assert set(left["decontamination"]) == {*clean, 200}
    assert {i: t for i, t in left["secrets"].items() if i != 200} == clean
    assert "hunter2" not in left["secrets"][200] and "password = [secret]" in left["secrets"][200]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {*clean, 200}

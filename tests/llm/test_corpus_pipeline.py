"""The pipeline's stages on small tables with one planted case each; the credential is made up."""

import random

import corpus_pipeline


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ne", "ru"]) for _ in range(3)) for _ in range(n))


def test_each_stage_takes_effect(spark, documents, tmp_path):
    item = prose(99, 30)
    texts = {i: prose(i) for i in range(40)}
    texts |= {100: texts[1] + " one more", 101: f"{prose(50)} {item} {prose(51)}", 102: prose(52) + " password=hunter22hunter", 103: None}
    docs = documents(list(texts.items()))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        gone = {r.doc_id for r in before.collect()} - {r.doc_id for r in kept.collect()}
        assert gone == {"near-duplicates": {100}, "decontamination": {101}}.get(name, set())
    rows = {r.doc_id: r for r in kept.collect()}
    assert rows[102].text == prose(52) + " [SECRET]" and rows[102].n_chars == len(rows[102].text)
    assert rows[1].text == texts[1]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(rows)

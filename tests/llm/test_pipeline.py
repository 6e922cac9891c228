"""The corpus pipeline on documents whose fate is known. All texts here are made up for the test."""

import random

import corpus_pipeline


def test_known_documents_survive(spark, scratch):
    rng = random.Random(5)
    story = lambda: " ".join(rng.choice(["river", "mill", "quiet", "old", "runs", "past", "stone", "bridge", "winter", "light"]) + str(rng.randrange(40))
                             for _ in range(60))
    rows = [(i, story() + (" you blorgnax" if i % 4 == 0 else ""), f"s{i % 3}") for i in range(400)]
    copies = [(400 + i, rows[i][1] + " today", "s0") for i in range(1, 40, 4)]  # of documents that stay
    odd = [(600, None, "s1"), (601, "", "s1"), (None, "a text without an id", None), rows[5], rows[5], (602, "write to someone@mail.example.com now", "s2")]
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows + copies + odd], "doc_id bigint, text string, source string, row string, k string")
    docs.write.parquet(f"file://{scratch}/documents.parquet")
    labels = [(i, int(i % 4 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"file://{scratch}/labels.parquet")

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = corpus_pipeline.written(stage(spark, kept, f"file://{scratch}"), name)
        assert kept.columns == docs.columns
    clean = sorted(i for i in range(400) if i % 4)
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == [*clean, 600, 601, 602]
    assert kept.where("doc_id is null").count() == 1
    assert kept.where("doc_id = 602").first()["text"] == "write to [EMAIL] now"

    packed = corpus_pipeline.run(spark, f"file://{scratch}")
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} <= {None, *clean, 600, 601, 602}
    full = packed.groupBy("sequence_id").sum("length").collect()
    assert all(n == 1024 or n & (n - 1) == 0 for _, n in full)


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id bigint, text string, source string").write.parquet(f"file://{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"file://{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, f"file://{scratch}").count() == 0

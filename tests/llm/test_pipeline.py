"""The corpus pipeline on a small made-up corpus with odd rows."""

import corpus_pipeline
from tests.llm.conftest import prose


def test_stages_keep_clean_documents(spark, documents, tmp_path):
    # The insults, the key and the benchmark item are made up.
    item = prose("item", 30)
    rows = [(k, prose(k, 80), "en", f"s{k % 4}", 0) for k in range(200)]
    toxic = [(300 + k, prose(300 + k, 60) + " grubface snotlord you muckbrain", "en", "s1", 0) for k in range(60)]
    rows += toxic + [(400, rows[7][1], "en", "s2", 0), (401, f"{prose(401, 40)} {item} end", "en", "s3", 0)]
    rows += [(402, f"{prose(402, 40)} token = 'abcdef0123456789'", "en", "s0", 0), (403, None, None, None, None), (403, None, None, None, None)]
    df = documents(rows)
    df.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, 1, int(k >= 300)) for k, *_ in rows if k < 400]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    # The short item stands in many clean documents.
    spark.createDataFrame([(1, item), (2, "River")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = df, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).cache()
        kept[name] = {r.doc_id: r for r in docs.collect()}
        assert docs.count() == len(kept[name]) + (name == "toxicity")
        if name != "source_mix":
            assert docs.columns == df.columns
    assert set(kept["toxicity"]) == {*range(200), 400, 401, 402, 403}
    assert set(kept["near_duplicates"]) == {*range(200), 401, 402, 403}
    assert set(kept["benchmark_decontamination"]) == {*range(200), 402, 403}
    assert kept["secrets"][402].text == f"{prose(402, 40)} [secret]'"
    assert all(1 <= r.mix_copies <= 3 for r in kept["source_mix"].values())
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(kept["source_mix"])

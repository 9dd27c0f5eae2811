import random

import corpus_pipeline
from tests.llm.frames import docs_frame, words


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(11)
    clean = {i: " ".join(words(i, 80 + i % 50)) for i in range(400)}
    toxic = {1000 + i: " ".join([*words(5000 + i, 60), *rng.sample(["grumlofer", "grumlopa", "zorbat", "zorbatu"], 3)]) for i in range(80)}
    item, passage = " ".join(words(7000, 30)), " ".join(words(7001, 90))
    texts = clean | toxic | {
        2000: f"{' '.join(words(8000, 40))} {passage}", 2001: f"{' '.join(words(8001, 40))} {passage}",
        2002: " ".join(words(8002, 40)), 2003: " ".join(words(8002, 40)), 2004: f"{' '.join(words(8004, 40))} {item}", 2005: None, 2006: ""}
    docs = docs_frame(spark, texts)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 1000), 1) for i in [*clean, *toxic] if i % 4], "doc_id long, toxic int, quality int").write.parquet(
        f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, scratch)
        if name != "packing":
            assert result.schema.names == docs.schema.names
        kept[name] = {r.doc_id: r for r in result.collect()}
        docs = result
    assert len(kept["toxicity"].keys() & toxic.keys()) <= 4
    assert len(kept["toxicity"].keys() - toxic.keys()) >= 0.99 * (len(texts) - len(toxic))
    assert kept["line dedup"].keys() == kept["toxicity"].keys()
    assert len(kept["line dedup"][2001].text.split()) <= 40 and kept["line dedup"][2001].n_chars == len(kept["line dedup"][2001].text)
    assert 2002 in kept["near duplicates"] and 2003 not in kept["near duplicates"] and 2006 not in kept["near duplicates"]
    assert kept["near duplicates"].keys() - kept["benchmark decontamination"].keys() == {2004}
    assert kept["packing"].keys() == kept["benchmark decontamination"].keys()
    assert corpus_pipeline.run(spark, scratch).select("doc_id").distinct().count() == len(kept["packing"])

"""The corpus pipeline, stage by stage, on given documents and made-up ones planted among them."""

import corpus_pipeline
from chainlens.llm.common import documents, written
from chainlens.llm.decontaminate import folded


def test_stages_remove_what_they_name(spark, data_root):
    base = f"{data_root}/sf0.001"
    given = documents(spark, base)
    item = spark.read.parquet(f"{base}/benchmark.parquet").first()
    words = [f"{a}{b}" for a in "ba de fi go lu".split() for b in "rat men sol tip nar qua".split()]
    plain = " ".join(words[i * 7 % 30] for i in range(200)) + "."
    planted = [(-1, plain, None, "made", None), (-2, plain, None, None, None), (-3, plain.upper() + "\n", "xx", "made", 5),
               (-4, f"Quiz of the day: {item.text} Answers below.", None, "made", None), (-5, None, None, "made", None)]
    docs = given.unionByName(spark.createDataFrame(planted, given.schema))
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = written(stage(spark, docs, base), name)
        assert docs.columns == given.columns and docs.exceptAll(before).count() == 0
        left[name] = {r.doc_id for r in docs.collect()}
    assert left["toxicity"] >= {-1, -2, -3, -4, -5}
    assert left["exact_dedup"] & {-1, -2, -3} == {-1, -3}
    assert left["near_dedup"] & {-1, -2, -3} == {-3}
    assert -4 in left["near_dedup"] and -4 not in left["decontamination"] and -3 in left["decontamination"]
    texts = [folded(r.text or "") for r in docs.collect()]
    items = [folded(r.text) for r in spark.read.parquet(f"{base}/benchmark.parquet").collect() if r.text]
    assert len(set(texts)) == len(texts) and not any(i and i in t for i in items for t in texts)
    assert [name for name, _ in corpus_pipeline.STAGES][-1] == "packing"

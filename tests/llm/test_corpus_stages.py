"""The stages of the corpus pipeline keep the right documents and leave their texts in place."""

from __future__ import annotations

import corpus_pipeline


def test_texts_without_near_duplicates_are_not_shuffled(spark):
    # invented texts
    texts = {k: " ".join(f"w{k}x{n}" for n in range(40)) for k in range(1, 7)}
    rows = [*texts.items(), (7, texts[2]), (8, texts[3] + " more"), (4, texts[4]), (4, texts[1]), (None, texts[5]), (9, None)]
    documents = spark.createDataFrame([(k, "en", text) for k, text in rows], "doc_id long, lang string, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = corpus_pipeline.one_of_each_group(spark, documents, "")
        plan = kept._jdf.queryExecution().executedPlan().toString()
        found = sorted((row.doc_id, row.text or "") for row in kept.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    in_place = plan.split("SortMergeJoin")[0]
    assert "Scan" in in_place and "Exchange" not in in_place
    # the id 4 stands for two texts, one of which is a copy of the first document
    assert found == sorted([*texts.items(), (4, texts[4]), (4, texts[1]), (9, "")])

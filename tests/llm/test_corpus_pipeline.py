"""All stages of the corpus pipeline on a small made-up table with columns that stages use themselves."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_all_stages_with_clashing_columns(spark, tmp_path):
    # Made-up texts and credentials.
    rng = random.Random(6)
    words = [[f"{a}{b}" for a in ("ba", "ko", "ti", "re") for b in ("n", "lo", "s", "mi")],
             [f"{a}{b}" for a in ("ñu", "çe", "üx", "óq") for b in ("zz", "yw", "ßk", "vv")]]

    def text(n, lang=0):
        return " ".join("".join(rng.choices(words[lang], k=2)) for _ in range(n))

    item = text(60)
    texts = [(i, text(80, i % 2), "ab"[i % 2]) for i in range(120)]
    texts += [(200, texts[3][1], "b"), (201, f"{text(9)} {item} {text(9)}", "a"), (202, f"{text(50)} password=hunter22", "a"),
              (203, None, "a"), (204, "", "b"), (205, "12 34", None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, secrets string, Ids string, Score string"
    docs = spark.createDataFrame([(*t, "web", len(t[1] or ""), "s", "i", "c") for t in texts], schema)
    docs.write.parquet(f"{tmp_path}/full/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    for name in ("full", "none"):
        spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, f"{tmp_path}/full").collect()}
    assert found.keys() == {*range(120), 202}
    assert found[202]["text"].endswith(" [secret]") and found[202]["n_chars"] == len(found[202]["text"])
    assert all(r["exact"] and r["secrets"] == "s" and r["Score"] == "c" and r["n_tokens"] > 0 for r in found.values())
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0

"""Texts with very many lines or matches, and tables whose columns are called like working columns."""

import os
import random
import time

from pyspark.sql import functions as F

from hitflow.llm import bpe, language, secrets, token_counts
from hitflow.llm.spans import placed

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_spans_of_many_pieces(spark):
    rng = random.Random(3)
    for n in (0, 1, 255, 256, 257, 1500):
        pieces, at, expected = [(rng.randrange(9), rng.randrange(9)) for _ in range(n)], 0, []
        for skipped, size in pieces:
            expected.append((at + skipped, at + skipped + size))
            at += skipped + size
        row = spark.createDataFrame([(pieces,)], "pieces array<struct<skipped:int,size:int>>")
        assert [tuple(s) for s in row.select(placed(F.col("pieces")).alias("s")).first()["s"]] == expected


def test_a_text_of_a_hundred_thousand_lines_and_digests(spark):
    # The digests are made up.
    rng = random.Random(4)
    digests = [f"{rng.getrandbits(128):032x}" for _ in range(20_000)]
    texts = spark.createDataFrame([("\n" * 100_000,), (" ".join(digests),)], "text string").repartition(1)
    start = time.monotonic()
    lines = token_counts.count_section_tokens(texts.withColumn("doc_id", F.length("text")), TOKENIZER).collect()
    assert sorted(len(r["section_tokens"]) for r in lines) == [1, 100_001]
    found = texts.select(secrets._rule_spans(F.col("text")).alias("s")).where(F.size("s") > 0).first()["s"]
    assert [(s["start"], s["end"]) for s in found] == [(33 * i, 33 * i + 32) for i in range(len(digests))]
    assert time.monotonic() - start < 60


def test_results_replace_columns_whatever_their_case(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words", "x", "y")], "doc_id long, text string, Score string, Ids string")
    models = language.train(language.sample_texts(docs.withColumn("lang", F.lit("aa"))))
    assert language.identify_languages(docs, models).columns == ["doc_id", "text", "Ids", "lang_pred", "score", "accepted"]
    assert bpe._map_column(docs, "text", {"ids": "binary"}, lambda text: (text.encode(),)).columns == [
        "doc_id", "text", "Score", "ids"]


def test_letters_of_all_planes_count(spark):
    docs = spark.createDataFrame([(1, chr(0x30EDE) * 5, "aa"), (2, "some words", "aa")], "doc_id long, text string, lang string")
    found = language.identify_languages(docs, language.train(language.sample_texts(docs))).collect()
    assert {r["lang_pred"] for r in found} == {"aa"}

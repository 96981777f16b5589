"""Turn raw documents into a clean, tokenized training corpus.

``run`` takes the documents through all stages. Each stage gets what the one
before it kept, and its result is written before the next one starts.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.llm import bpe, decontaminate, language, secrets, simhash
from hitflow.llm.stores import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the languages that ``docs.lang`` names."""
    return language.accepted_texts(docs, language.train(language.sample_texts(docs)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.deduplicate(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def blank_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays."""
    models = secrets.train_models(secrets.labelled_strings(docs))
    # The whole row travels in one column, so that none of its names can clash with a working column.
    rows = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    row = F.col("document").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long"))
    return secrets.redact(secrets.find_secrets(rows, models)).select(row.alias("document")).select("document.*").select(
        *[F.col(f"`{c}`") for c in docs.columns])


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each text's packed token ids and their number, and whether the ids decode to the same text."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = bpe.encode_and_decode(docs, tokenizer_file)
    same = F.coalesce("text", F.lit("")) == F.col("decoded")
    return decoded.withColumns({"n_tokens": (F.length("ids") / 4).cast("long"), "exact": same}).drop("decoded")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", blank_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return docs

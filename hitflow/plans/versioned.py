"""A table kept as numbered versions, for merges that must be idempotent.

Parquet cannot rewrite a table while a job reads it, so every merge writes
a new ``version=<n>`` folder next to the earlier ones and readers take the
highest number. Each version records the batch that produced it, so a merge
that would count a batch twice can tell that it was merged before.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def _all(spark: SparkSession, path: str, schema: T.StructType):
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.StringType()),
                                         T.StructField("version", T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as missing:
        return _only_if_missing(missing, None)


def _only_if_missing(error: AnalysisException, value):
    """``value`` if the table has no version yet; any other error is raised again."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error
    return value


def latest_version(spark: SparkSession, path: str):
    """Highest version number and the batches already merged, or ``(None, set())``."""
    try:
        versions = spark.read.schema("batch_id STRING, version BIGINT").parquet(path)
        rows = versions.select("version", "batch_id").distinct().collect()
    except AnalysisException as missing:
        return _only_if_missing(missing, (None, set()))
    if not rows:
        return None, set()
    return max(r["version"] for r in rows), {r["batch_id"] for r in rows}


def current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The latest version of the table; no rows if nothing was committed yet."""
    version, _ = latest_version(spark, path)
    table = _all(spark, path, schema)
    if table is None:
        return spark.createDataFrame([], schema)
    return table.where(F.col("version") == F.lit(version)).select(*schema.fieldNames())


def commit(df: DataFrame, path: str, batch_id: str = None) -> bool:
    """Write ``df`` as the next version unless ``batch_id`` is given and was merged before."""
    spark = df.sparkSession
    version, merged = latest_version(spark, path)
    if batch_id is not None and batch_id in merged:
        return False
    nxt = 0 if version is None else version + 1
    (df.withColumn("batch_id", F.lit(batch_id).cast("string")).withColumn("version", F.lit(nxt).cast("bigint"))
     .write.mode("append").partitionBy("version").parquet(path))
    return True

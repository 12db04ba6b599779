"""Turn raw documents into token ids for training a language model.

Toxic documents go, one document of each group of near copies stays, secrets are
blacked out, sources are mixed to their weights and the texts are encoded.

``STAGES`` lists the steps; each takes (spark, docs, tables folder) and returns
what it keeps, with the columns of documents except for the last, which adds the
token ids.  ``run`` writes every step's result to the shared folder named by
``spark.checkpoint.dir`` and goes on from there, so that a lost executor costs
no more than the step at work.

The folder holds ``documents`` and ``labels``.  The tokenizer's folder is named
by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import jobs, secret_scan, sentencepiece_bpe, shingle_join, source_mix, toxicity
from shelfwise.llm.storage import stored
from shelfwise.session import work_dir


#: Texts that pass between Spark and a Python worker at once.
TEXTS_AT_ONCE = 1_000
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Let the session hand texts to Python in small batches, as each is held several times over on both sides.

    The setting stays, since a stage's result is computed after the stage returns.
    """

    @wraps(stage)
    def prepared(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        if not 0 < int(spark.conf.get(BATCH_ROWS)) <= TEXTS_AT_ONCE:
            spark.conf.set(BATCH_ROWS, str(TEXTS_AT_ONCE))
        return stage(spark, docs, data_dir)

    return prepared


def with_row_numbers(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, as ids may be null or repeated; written, so that retries agree."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()))


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = toxicity.train(docs, jobs.table(spark, data_dir, "labels"))
    return docs.where(model.score("text") < 0.5)


@in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and all that are like no other."""
    rows = with_row_numbers(docs)
    groups = shingle_join.similar_documents(rows.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first.alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


@in_small_batches
def black_out_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with each secret in a text replaced by its kind."""
    clean = docs.withColumn("text", secret_scan.redact("text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix takes its words, to the nearest whole number; texts without words go."""
    rows = with_row_numbers(docs)
    taken = source_mix.mix_sources(rows, keys=["_row"]).where("size > 0").select(
        "_row", F.round(F.col("taken") / F.col("size")).cast("int").alias("_times")).where("_times > 0")
    return rows.join(taken, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(docs.columns)


@in_small_batches
def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their token ids."""
    return docs.withColumn("token_ids", sentencepiece_bpe.encode("text", jobs.bpe_model()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("secrets", black_out_secrets),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = jobs.table(spark, data_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

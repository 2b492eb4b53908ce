"""From raw documents to token ids for training, in five stages.

Each stage gets what the one before kept, and is written and read again before the next.
All but the last return documents with the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgauge.llm import byte_bpe, jaccard_join, mixing, quality, queries, secrets
from shopgauge.llm.word_tokens import tokenizer_file
from shopgauge.session import new_run_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects. It learns from the labels table.

    If no document has a label, there is nothing to judge by, and every document stays.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    if docs.join(labels.where(F.col("quality").isin(0, 1)), "doc_id", "left_semi").isEmpty():
        return docs
    return docs.where(quality.text_quality(F.col("text"), quality.fit_quality(docs, labels)) >= queries.GOOD)


def _with_key(docs: DataFrame) -> DataFrame:
    """doc_id, text, a key for them, and the whole document as ``row``, so that none of its columns is in the way.

    The key tells documents apart even if a doc_id is null or used twice. Repeated rows share theirs.
    """
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"), F.struct(*docs.columns).alias("row"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: that with the smallest doc_id.

    One without a doc_id stays only if no other in its group has any. Rows that repeat a
    doc_id and its text are one document.
    """
    parts = [F.coalesce(c, F.lit("")) for c in (F.col("doc_id").cast("string"), F.sha2("text", 256))]
    # Two different documents that share a key by chance have different digests, and both stay.
    keyed = _with_key(docs).withColumn("digest", F.sha2(F.concat_ws(" ", *parts), 256))
    groups = jaccard_join.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("key"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    names = keyed.select("key", "digest", "doc_id").distinct()
    first = names.join(groups, "key").groupBy("component_id").agg(F.min(order)["key"].alias("key"))
    kept = names.join(first, "key", "left_semi").select("digest")
    # Copies go before the join, so that a much-repeated row loads no single task.
    return keyed.select("digest", "row").dropDuplicates(["digest"]).join(kept, "digest", "left_semi").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts a mask in place of each secret; every document stays."""
    text = secrets.masked_text(F.col("text"), secrets.randomness_thresholds(docs))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents of languages below their target weight; every document stays.

    If no document has a language, none is repeated. The part of a rate after the point is the chance of one more copy, drawn from doc_id and text.
    """
    path = tokenizer_file(queries.WORD_TOKENIZER)
    keyed = _with_key(docs)
    labelled = docs.select("text", F.col("lang").alias("domain"))
    rates = mixing.mixing_rates(keyed.select(F.col("key").alias("doc_id"), "text"), labelled, queries.LANGUAGES, path)
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    copies = F.greatest(F.lit(1), F.floor(F.col("rate") + drawn)).cast("int")
    rates = rates.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("key"), copies.alias("copies"))
    return keyed.join(rates, "key").select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and the byte-level token ids of every document."""
    return byte_bpe.encode_documents(docs, tokenizer_file(queries.BYTE_RANKS)).select("doc_id", "ids")


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("secrets", mask_secrets),
    ("mixing", mix_languages),
    ("encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table in ``sf_dir`` and returns the last one's result."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs

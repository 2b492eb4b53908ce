"""Token counts of documents, with a stored count for every content seen before.

The cache is a Parquet folder of (tokenizer, content, n_tokens): the digest of the
tokenizer's file with the number of this way of counting, the digest of a text with its
white space evened out, and the count.
A run encodes each distinct text that the cache lacks once and appends it.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgauge.llm.word_tokens import file_digest, word_tokens

#: White space that another amount or kind of it could replace without a change of the tokens.
GAPS = r"[ \t\n\x0B\f\r]{2,}|[\t\n\x0B\f\r]"

#: Part of the stored tokenizer version. A new number is due when a fix changes counts, so that none of the old ones is used.
COUNTING = 2


def even_spaces(text):
    """The text with each run of ASCII white space as one space, and none at its ends."""
    return F.btrim(F.regexp_replace(F.coalesce(text, F.lit("")), GAPS, " "))


def read_counts(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame | None:
    """What the cache holds for one tokenizer version, or None before the first run."""
    try:
        found = spark.read.parquet(cache)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return None
        raise
    return found.where(F.col("tokenizer") == tokenizer).select("content", "n_tokens")


def count_tokens(docs: DataFrame, path: str, cache: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every row.

    ``docs`` needs doc_id and text; other columns are ignored. A null text counts as empty:
    0 bytes, 0 tokens. Repeated rows each get a row. ``path`` is the tokenizer's file, at the
    same place on every machine. ``cache`` is a folder on shared storage; one job at a time
    may append to it, while any number may read.
    """
    spark, version = docs.sparkSession, f"{file_digest(path)}-{COUNTING}"
    texts = docs.select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), even_spaces(F.col("text")).alias("even")
    ).withColumn("content", F.unhex(F.sha2("even", 256)))

    missing = texts.select("content", "even")
    if (known := read_counts(spark, cache, version)) is not None:
        missing = missing.join(known, "content", "left_anti")

    def encode(batches: Iterator) -> Iterator:
        import pyarrow as pa

        encoder = word_tokens(path)
        for batch in batches:
            counts = [encoder.count(t.as_buffer().to_pybytes()) for t in batch.column("even")]
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(counts, pa.int64())], ["content", "n_tokens"])

    counted = missing.dropDuplicates(["content"]).mapInArrow(encode, "content binary, n_tokens long")
    counted.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache)

    known = read_counts(spark, cache, version)
    return texts.select("doc_id", "n_bytes", "content").join(known, "content").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )

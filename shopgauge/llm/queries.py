"""Ready-made jobs over a folder with Parquet tables: documents, labels and embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgauge.llm import bit_sliced, byte_bpe, dual_tree, jaccard_join, mixing, multi_index, quality, secrets, text_rules, token_counts, token_records, toxicity
from shopgauge.llm.word_tokens import tokenizer_file
from shopgauge.session import new_run_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"

#: Id that ends each document in token files.
END = 1

#: Words whose ids each Python worker keeps when mixing is the only work of a session.
KEPT_WORDS = 1_500_000

#: Probabilities from which a document counts as good, or as toxic.
GOOD = 0.7
TOXIC = 0.3

#: Share of all tokens that each language should have.
LANGUAGES = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _held_out() -> Column:
    """A quarter of all documents, never learned from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, from a count cache that starts empty."""
    return token_counts.count_tokens(_table(spark, sf_dir, "documents"), tokenizer_file(WORD_TOKENIZER), new_run_dir(spark, "token-counts"))


def document_token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes every document's token ids to record files, and reads them back."""
    target = new_run_dir(spark, "token-records")
    token_records.write_records(_table(spark, sf_dir, "documents"), tokenizer_file(WORD_TOKENIZER), target, END)
    return token_records.read_records(token_records.read_index(spark, target), target)


def _judged(docs: DataFrame, score: Column, least: float) -> DataFrame:
    scores = docs.select("doc_id", _held_out().alias("held_out"), score.alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= least).cast("int"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    return _judged(docs, quality.text_quality(F.col("text"), quality.fit_quality(docs, labels.where(~_held_out()))), GOOD)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    return _judged(docs, toxicity.text_toxicity(F.col("text"), toxicity.fit_toxicity(docs, labels.where(~_held_out()))), TOXIC)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.secret_report(_table(spark, sf_dir, "documents"))


def embedding_top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 rows with the largest whole-number inner product, for every fiftieth embedding."""
    table = _table(spark, sf_dir, "embeddings")
    return bit_sliced.top_products(table, table.where(F.col("vec_id") % 50 == 0), 5)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """About the 20 nearest rows of every twentieth embedding."""
    table = _table(spark, sf_dir, "embeddings")
    return multi_index.nearest_vectors(table, table.where(F.col("vec_id") % 20 == 0), 20)


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return jaccard_join.near_duplicates(_table(spark, sf_dir, "documents"))


def document_mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often to see each document so that languages reach their target weights."""
    docs = _table(spark, sf_dir, "documents")
    return mixing.mixing_rates(docs, docs.select("text", F.col("lang").alias("domain")), LANGUAGES, tokenizer_file(WORD_TOKENIZER), kept=KEPT_WORDS)


def document_byte_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of what they decode to."""
    return byte_bpe.digest_documents(_table(spark, sf_dir, "documents"), tokenizer_file(BYTE_RANKS))


def benchmark_searches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return dual_tree.search_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), 50)


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality rules for every document: length, repeats, and how far it is from its language."""
    return text_rules.apply_rules(_table(spark, sf_dir, "documents"))

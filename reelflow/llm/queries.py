"""The operators over whole tables, one function (spark, data_dir) -> DataFrame each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.decontaminate import benchmark_matches
from reelflow.llm.extract import extract_text
from reelflow.llm.katz import text_scores
from reelflow.llm.minhash import near_duplicates
from reelflow.llm.mixing import mix
from reelflow.llm.ngram_join import ngram_groups
from reelflow.llm.spans import drop_repeated_spans
from reelflow.llm.storage import joinable, stored, work_folder
from reelflow.llm.token_spans import aligned, link_strength
from reelflow.llm.token_store import read_shards, read_tokenizer, write_shards
from reelflow.llm.topk import search, whole_vectors
from reelflow.llm.toxicity import Model, fit, toxicity
from reelflow.llm.warc import read_archives, write_archives

FOLDS = 5
TOKENIZER, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(doc_id: Column | str) -> Column:
    """One of five parts of the documents, by a checksum of the id; NULL is in part 0."""
    text = F.coalesce((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string"), F.lit(""))
    return F.crc32(text) % FOLDS


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words it shares with benchmark items in runs of ten, and which items."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", benchmark_matches(F.col("text"), table(spark, data_dir, "benchmark")).alias("m"))
    return found.select(
        "doc_id", "m.n_words", "m.n_hit", F.size("m.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("m.items"), ","), 256).alias("items_sha256"),
        (F.col("m.n_hit") > 0).alias("contaminated"), "m.longest", "m.longest_at")


def toxicity_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> Model:
    """Trained on the labelled rows of ``docs`` outside fold 0."""
    labels = (table(spark, data_dir, "labels").where("toxic is not null").where(fold("doc_id") != 0)
              .groupBy("doc_id").agg(F.max("toxic").alias("label")))
    return fit(docs.select("doc_id", "text").join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; those of fold 0 had no part in training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    score = toxicity(F.col("text"), toxicity_model(spark, data_dir, docs), spark)
    return (docs.select("doc_id", (fold("doc_id") == 0).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the shards."""
    return encode_and_read(table(spark, data_dir, "documents"), tokenizer_dir)


def encode_and_read(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of ``docs`` to new shards in the shared folder and read them back."""
    spark = docs.sparkSession
    tokenizer = read_tokenizer(spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER}")
    folder = work_folder(spark, "token-shards")
    return read_shards(write_shards(docs, folder, tokenizer), folder)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix of all sources takes from every document."""
    mixed = mix(table(spark, data_dir, "documents").select("doc_id", "text", "source"), ("doc_id",))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one that stays."""
    groups = near_duplicates(table(spark, data_dir, "documents").select("doc_id", "text"))
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC records, repeated payloads as revisits, and read them back."""
    pages = table(spark, data_dir, "pages").select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    folder = work_folder(spark, "archives")
    write_archives(revisits(pages), folder)
    page = "^urn:page:(-?[0-9]+)$"
    found = read_archives(spark, folder, "record_id string, record_type string, target_uri string,"
                          " payload_digest string, refers_to string, payload_bytes long")
    return found.select(
        F.regexp_extract("record_id", page, 1).try_cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.regexp_extract("refers_to", page, 1).try_cast("long").alias("refers_to"), "target_uri")


def revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Records for pages (page_id, url, payload).

    Of equal payloads of at least ``least_bytes``, the page with the smallest id is the response
    and the others revisit it. Pages without an id revisit one that has an id, if there is any.
    Repeated rows of that page are responses like it, each with the record id of the page.
    """
    pages = pages.withColumn("payload_digest", F.sha2("payload", 256))
    first = joinable(stored(pages.where(F.length("payload") >= least_bytes).groupBy("payload_digest")
                            .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"),
                            "payloads"))
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))

    def urn(column: str):
        return F.concat(F.lit("urn:page:"), F.col(column).cast("string"))

    return pages.join(first, "payload_digest", "left").select(
        urn("page_id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), "payload_digest", F.when(revisit, urn("first")).alias("refers_to"), "payload")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return (table(spark, data_dir, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches among all vectors for every twentieth one."""
    vectors = whole_vectors(table(spark, data_dir, "embeddings"))
    return search(vectors.where(F.col("vec_id") % 20 == 0), vectors)


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    return drop_repeated_spans(table(spark, data_dir, "documents").select("doc_id", "text"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; those of fold 1 had no part in training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scores = text_scores(docs, fold("doc_id") != 1)
    return scores.select("doc_id", (fold("doc_id") == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def ngram_join_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by at least 85% of their four-word shingles, by group."""
    return ngram_groups(table(spark, data_dir, "documents").select("doc_id", "text"))


def tokenizer_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how usual their links are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokens = aligned(F.col("text"), f"{folder}/{TOKENIZER}", f"{folder}/{PIECES}")
    found = table(spark, data_dir, "documents").select("doc_id", tokens.alias("t")).select(
        "doc_id", "t.n_a", "t.n_b", "t.n_groups", F.when(F.col("t.groups") == "", "").otherwise(F.sha2("t.groups", 256)).alias("groups_sha256"),
        "t.pairs", "t.times", F.monotonically_increasing_id().alias("key"))
    found = stored(found, "token-links")
    numbers = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_links", "n_best", "count_sum")]
    return found.join(link_strength(found.select("key", "pairs", "times")), "key", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *numbers, "groups_sha256")

"""The corpus jobs, each a function ``(spark, data_dir) -> DataFrame`` over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import (
    clustering,
    decontamination,
    line_dedup,
    main_text,
    mixing,
    quality_rules,
    repeated_spans,
    sharding,
    simhash,
    url_filter,
)
from lakeshore.llm.columns import text_key, word_count
from lakeshore.llm.quality_classifier import train_quality
from lakeshore.llm.toxicity import train_toxicity
from lakeshore.session import table_file


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_file(data_dir, "documents"))


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when every repeated 200-byte string is removed, and a digest of the rest."""
    docs = _documents(spark, data_dir)
    texts = repeated_spans.without_repeated_spans(docs, "text", 200).select(
        "text_key",
        F.octet_length("text").cast("long").alias("n_bytes"),
        (F.octet_length("text") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    keys = docs.select("doc_id", text_key(F.col("text")).alias("text_key"))
    return keys.join(texts, "text_key").drop("text_key")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(_documents(spark, data_dir), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_in_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to 16 shards whose row counts are at most one apart."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = _documents(spark, data_dir).select(
        "doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    placed = sharding.assign_shards(docs, 16, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix by source weights 1, 2, 3, ... takes of each document, none more than three times."""
    docs = _documents(spark, data_dir)
    mixed = mixing.mix_sources(docs, word_count(F.col("text")), weights=(1, 2, 3), max_epochs=3)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("repetitions")).alias("taken"), "source", "repetitions")


# Rules of the web crawl, as (verdict, host and start of path).
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the crawl's rules allow or block each page, and the rule that decides."""
    pages = spark.read.parquet(table_file(data_dir, "pages")).select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def _scored(spark: SparkSession, data_dir: str, train, parts: int, held_out: int) -> DataFrame:
    """Scores all documents with a model that never saw the labels of one part of them."""
    docs = _documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == held_out
    labels = spark.read.parquet(table_file(data_dir, "labels")).where(~is_held_out)
    score = train(docs, labels).column(F.col("text"))
    return docs.select("doc_id", is_held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a quarter of the labels is kept back for judging the model."""
    return _scored(spark, data_dir, train_toxicity, 4, 2)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality; a fifth of the labels is kept back for judging the model."""
    return _scored(spark, data_dir, train_quality, 5, 0)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances from ordinary prose, and whether the quality rules keep each document."""
    judged = quality_rules.apply_quality_rules(_documents(spark, data_dir).select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "character_distance", "word_distance")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that contain a benchmark question, with the question and how well it matches."""
    docs = _documents(spark, data_dir)
    found = decontamination.contaminated_texts(docs, spark.read.parquet(table_file(data_dir, "benchmark")))
    return docs.select("doc_id", text_key(F.col("text")).alias("text_key")).join(found, "text_key").select(
        "doc_id", "item_id", "share", "agreement")


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that repeats an earlier one, with at most one character changed, and that earlier line."""
    return line_dedup.repeated_lines(_documents(spark, data_dir))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings in 8 clusters after 10 rounds, with distances, inertia and a digest of each final centroid."""
    vectors = spark.read.parquet(table_file(data_dir, "embeddings"))
    found = clustering.cluster_vectors(vectors, "vec_id", "embedding", size=64, clusters=8, rounds=10)
    components = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(components, 256).alias("centroid_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with scores learned from pages that mark up their article."""
    pages = spark.read.parquet(table_file(data_dir, "pages")).select("page_id", "url", "html")
    scores = main_text.learn_scores(main_text.marked_up_sample(pages, "html"))
    found = pages.select("page_id", "url", main_text.main_text(F.col("html"), scores).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))

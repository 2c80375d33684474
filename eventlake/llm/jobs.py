"""Jobs over the ``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings`` tables of a folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import centroids, chat, decontaminate, exact_dedup, html_wrapper, importance, mixing
from eventlake.llm import ngram_join, personal_data, quality, sharding, toxicity, url_filter
from eventlake.llm.staging import id_fold
from eventlake.sources.tables import read_table, table_path

URL_RULES = (
    url_filter.UrlRule("com", "/", "allow"),
    url_filter.UrlRule("example.com", "/en/", "block"),
    url_filter.UrlRule("www.example.com", "/en/", "allow"),
    url_filter.UrlRule("net", "/es/", "block"),
    url_filter.UrlRule("net", "/fr/", "block"),
)
SHARDS = 8
TOXIC_FROM, GOOD_FROM = 0.3, 0.5


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, name))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document for toxicity; the model learns from three of four label folds."""
    documents, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    held_out = id_fold(F.col("doc_id"), 4) == 2
    model = toxicity.train_toxicity(documents, labels.where(~held_out))
    return toxicity.score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "matched")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = _table(spark, base_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document also stand in benchmark items, and in which."""
    found = decontaminate.contamination(
        _table(spark, base_dir, "documents").select("doc_id", "text"), _table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document for quality; the model learns from two of three label folds."""
    documents, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    held_out = id_fold(F.col("doc_id"), 3) == 1
    scorer = quality.train_quality(documents, labels.where(~held_out))
    return quality.score_quality(documents.select("doc_id", "text"), scorer).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.near_duplicates(_table(spark, base_dir, "documents"), size=3, percent=90)


def main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every page."""
    return html_wrapper.extract_text(_table(spark, base_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and telephone numbers."""
    found = personal_data.find_personal_data(_table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *[F.size(personal_data.of_kind(F.col("base_spans"), k)).cast("long").alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(personal_data.span_list(F.col("base_spans")), 256).alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"))


def uniform_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal all documents into equally large random shards."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    narrow = _table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shard_rows(narrow, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of equal texts stays, for every document."""
    return exact_dedup.dedupe_exact(_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    return mixing.mix_sources(_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def importance_draw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw the tenth of all documents that looks most like the benchmark texts."""
    weighed = importance.weigh_documents(
        _table(spark, base_dir, "documents").select("doc_id", "text"), _table(spark, base_dir, "benchmark"),
        longest=1, buckets=10_000, seed=2024)
    drawn = importance.draw(weighed.drop("text"), percent=10, least_words=20)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of every embedding, with how tight each cluster is."""
    found = centroids.cluster_vectors(
        _table(spark, base_dir, "embeddings"), clusters=16, rounds=3, dimensions=64, scale=64, seed=1)
    spread = dict(found.members.groupBy("cluster").agg(F.sum("distance")).collect())  # one row per cluster
    about = spark.createDataFrame(
        [(i, spread[i], sum(spread.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
         for i, centroid in enumerate(found.centroids.tolist()) if i in spread],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.members.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What can be read back of every conversation from its packed training sequence, as sizes and digests."""
    said = chat.read_back(chat.format_conversations(conversations), in_order=True)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    return said.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars")

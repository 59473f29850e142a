"""Predefined reports, each applying one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostrum.llm.decontamination import PositionalIndex
from rostrum.llm.language_id import LanguageModel
from rostrum.llm.line_dedup import dedupe_lines
from rostrum.llm.near_dedup import cluster_duplicates
from rostrum.llm.neighbours import PermutationIndex
from rostrum.llm.packing import tokenize_and_chunk, assign_chunks_to_sequences
from rostrum.llm.quality import score_quality
from rostrum.llm.substring_dedup import dedupe_substrings
from rostrum.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
QUERY_ID_STEP = 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string mod ``n_folds`` is ``fold``; false for null."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words covered by benchmark 10-grams and summarise matching items per document."""
    index = PositionalIndex.build(read_table(spark, data_dir, "documents"))
    item_ids = F.array_sort(F.col("items").cast("array<string>"))
    return index.overlap(read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first, and report removals per document."""
    return dedupe_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without the lines within edit distance 1 of an earlier line."""
    return dedupe_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select("doc_id", "n_lines", F.size("removed_lines").alias("n_removed"), "text")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return (
        PermutationIndex.build(vectors)
        .search(queries)
        .withColumnRenamed("distance", "score")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the positive labels with a third held out."""
    held_out = _in_fold(1, 3)
    trusted = read_table(spark, data_dir, "labels").filter(
        (F.col("quality") == 1) & ~held_out
    )
    return score_quality(read_table(spark, data_dir, "documents"), trusted).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each chunk's position in the training sequences and a checksum of its token ids."""
    return assign_chunks_to_sequences(
        tokenize_and_chunk(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of all documents packed into sequences of 1,024 tokens."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, identifying each cluster by its earliest document."""
    clusters = cluster_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", "class_size", "is_first")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and matching rule from ``URL_RULES``. The default is to allow."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions = LanguageModel.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )

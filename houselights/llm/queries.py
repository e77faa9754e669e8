"""Queries that run each corpus operator with production settings on a full table from a directory of Parquet tables.

When an operator outputs text or token ids, its query returns their checksums so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houselights.llm import recipe
from houselights.llm.mixing import assign_cyclic_weights
from houselights.llm.quality import METRIC_COLUMNS
from houselights.llm.token_files import read_token_files
from houselights.llm.url_filter import classify_urls, create_rules_table
from houselights.scratch import new_scratch_folder


def _table(
    spark: SparkSession, sf_dir: str, table_name: str, *columns: str
) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table_name}.parquet").select(*columns)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts, its distances from reference prose, and whether it passes the quality rules."""
    docs = _table(spark, sf_dir, "documents", "doc_id", "text", "lang")
    return recipe.QUALITY_RULES.judge(docs).select("doc_id", *METRIC_COLUMNS)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate cluster and link count."""
    return recipe.JACCARD_JOIN.components(
        _table(spark, sf_dir, "documents", "doc_id", "text")
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts of bytes and spans that duplicate earlier text, and a hash of the other bytes."""
    cleaned = recipe.SUFFIX_ARRAY_DEDUP.clean(
        _table(spark, sf_dir, "documents", "doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's link count, its near-duplicate cluster, and whether it is the cluster's representative."""
    return recipe.PROJECTION_FOREST.components(
        _table(spark, sf_dir, "embeddings", "vec_id", "embedding")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's host and path, the matching URL rule, and the allow or block decision."""
    pages = _table(spark, sf_dir, "pages", "page_id", "url")
    return classify_urls(pages, create_rules_table(spark, recipe.URL_RULES)).drop("url")


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    output_dir = new_scratch_folder(spark, "token-files")
    recipe.TOKEN_WRITER.write(
        _table(spark, sf_dir, "documents", "doc_id", "text"), output_dir
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of words that duplicate earlier text, and a hash of the remaining text."""
    cleaned = recipe.SUBSTRING_DEDUP.clean(
        _table(spark, sf_dir, "documents", "doc_id", "text")
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with the size and target of its source."""
    docs = _table(spark, sf_dir, "documents", "doc_id", "text", "source")
    return recipe.BLOCK_MIXER.mix(
        docs, assign_cyclic_weights(docs, recipe.SOURCE_WEIGHTS)
    ).usage()


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    return recipe.TIERED_PACKER.pack(
        _table(spark, sf_dir, "documents", "doc_id", "text")
    ).index()


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index all embeddings and find the top 20 neighbours by inner product for each id divisible by 20."""
    embeddings = _table(spark, sf_dir, "embeddings", "vec_id", "embedding")
    index = recipe.PERMUTATION_INDEXER.build(
        embeddings, new_scratch_folder(spark, "permutation-index")
    )
    return index.search(embeddings.filter("vec_id % 20 = 0"), k=20)

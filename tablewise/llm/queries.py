"""Jobs over a folder of tables, one for each corpus operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm import byte_bpe, mixing, projection_forest, quality_rules, simhash, suffix_dedup, token_planes, url_filter, vector_dedup, warc, whitening, window_dedup
from tablewise.session import scratch_dir
from tablewise.sources.tables import read_table

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
SOURCE_WEIGHTS = [5, 2, 1]


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_digests(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document with byte-level BPE: their number, and digests of the ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    tokens = byte_bpe.encode(read_table(spark, base, "documents").select("doc_id", "text"), ranks)
    return byte_bpe.decode(tokens, ranks).select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures of every document, and whether the base rules and the cutoffs proven on labels keep it."""
    verdicts = quality_rules.quality_verdicts(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
    return verdicts.withColumnRenamed("id", "doc_id").drop("stratum")


def page_archive(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to web archives, equal payloads once, and list the records read back from them."""
    folder = scratch_dir(spark, "archives")
    warc.write_pages(read_table(spark, base, "pages"), folder, date="2024-01-01T00:00:00Z")
    return warc.page_records(warc.read_records(spark, folder))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document left after removing runs of 50 that an earlier document holds."""
    kept = window_dedup.without_repeated_windows(read_table(spark, base, "documents").select("doc_id", "text"), length=50, keep_layout=False)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page's URL, by the longest fitting rule or else by the character models."""
    return url_filter.judged_urls(read_table(spark, base, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def simhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, base, "documents"), shingle=3, radius=2)
    return found.select(F.col("id").alias("doc_id"), "fingerprint", F.col("component").alias("component_id"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from every document."""
    sizes = mixing.mixed_sizes(read_table(spark, base, "documents"), SOURCE_WEIGHTS, share=1.5, most=2.0)
    return sizes.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth embedding."""
    return projection_forest.neighbours(read_table(spark, base, "embeddings"), every=50, k=5)


def token_file_digests(spark: SparkSession, base: str) -> DataFrame:
    """Write the token ids of all documents as plane files and list the documents read back from them."""
    files = token_planes.write_tokens(read_table(spark, base, "documents"), scratch_dir(spark, "token_planes"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_planes.read_tokens(files).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def repeated_bytes(spark: SparkSession, base: str) -> DataFrame:
    """Bytes of every document left after removing strings of 200 bytes that occur more than once."""
    kept = suffix_dedup.without_repeated_strings(read_table(spark, base, "documents").select("doc_id", "text"), length=200)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The four strongest whitened components of every embedding, in steps of 1/256 so that sums are exact.

    deviation is the squared distance from the mean of the distinct vectors,
    times the square of their number; null where it doesn't fit a long.
    """
    steps = F.transform("embedding", lambda c: F.floor(256 * c.cast("double")))
    # Checked before rounding, which makes whole numbers of NaN and infinity.
    embeddings = read_table(spark, base, "embeddings").where(whitening.is_finite(F.col("embedding")))
    found = whitening.whiten(embeddings.select(F.col("vec_id").alias("id"), steps.alias("vector")), components=4)

    def dot(one: str, other: str) -> F.Column:
        products = F.zip_with(one, other, lambda a, b: a * b)
        return F.aggregate(products, F.lit(0).cast("bigint"), lambda total, x: total + x).cast("decimal(38,0)")

    n = F.col("n").cast("decimal(19,0)")
    sums_squared = F.aggregate("sums", F.lit(0).cast("decimal(38,0)"), lambda total, s: (total + s.cast("decimal(19,0)") * s).cast("decimal(38,0)"))
    deviation = (n * (n * dot("vector", "vector") - 2 * dot("vector", "sums")) + sums_squared).try_cast("bigint")
    return found.select(F.col("id").alias("vec_id"), "component", "n", deviation.alias("deviation"), "whitened", "explained", "identity_error")


def duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links of every embedding to others with a cosine of 0.95 or more, its group, and whether it is the one to keep."""
    found = vector_dedup.near_duplicates(read_table(spark, base, "embeddings"), least=0.95)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))

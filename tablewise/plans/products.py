"""Item page jobs: extraction of title and price, and the item catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.session import job_dir
from tablewise.sources.files import csv_scan, csv_sink
from tablewise.sources.pages import extract_products
from tablewise.sources.tables import read_table

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)


def product_page_extract(spark: SparkSession, base: str) -> DataFrame:
    pages = read_table(spark, base, "product_pages")
    return extract_products(pages.select("page_id", "asin", "fetched_at", "http_status", "html"))


def latest_successful(extracted: DataFrame) -> DataFrame:
    """Per item, the extracted page of its latest successful fetch (ties: larger page_id)."""
    ok = extracted.filter(F.col("http_status") == 200)
    cols = ["asin", "title", "price", "page_id", "fetched_at"]
    best = ok.groupBy("asin").agg(F.max_by(F.struct(*cols), F.struct("fetched_at", "page_id")).alias("_r"))
    return best.select("_r.*")


def product_catalog_build(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the catalog as CSV (header, NA for null) and return it as read back."""
    out = out or job_dir(spark, "product_catalog")
    pages = read_table(spark, base, "product_pages")
    skipped = pages.filter(F.col("http_status") != 200).count()
    catalog = latest_successful(extract_products(pages.select("page_id", "asin", "fetched_at", "http_status", "html")))
    csv_sink(catalog, f"{out}/catalog")
    spark.createDataFrame([(int(skipped),)], "pages_skipped bigint").write.mode("overwrite").json(f"{out}/counts")
    return csv_scan(spark, f"{out}/catalog", CATALOG_SCHEMA)

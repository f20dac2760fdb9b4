"""Jobs on the shops' CSV exports: all-text rows, and the catalogue that the server answers from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.functions.text import is_missing
from cuvee.session import fresh_subdir
from cuvee.sources.csv_exports import export_rows, load_report, parsed_files
from cuvee.sources.parts import PartTable
from cuvee.sources.tables import read_table

#: The served sources in the order in which they win a link, with the store names that the catalogue shows.
SERVED_STORES = {"vinoport": "Vinoport", "kelderhuis": "Kelderhuis"}
NO_IMAGE = "https://static.catalog.example/img/no-image.svg"
DEFAULTS = {"price": "N/A", "score": "N/A", "type": "Other", "size": "Other", "image_url": NO_IMAGE}


def ingest_csv_sources(spark: SparkSession, base: str) -> DataFrame:
    """The records of all usable CSV exports (see `ingest_csv_report` for the others)."""
    return export_rows(parsed_files(read_table(spark, base, "csv_exports")))


def ingest_csv_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows loaded from each export file, or why it gave none."""
    return load_report(parsed_files(read_table(spark, base, "csv_exports")))


def serving_catalogue(files: DataFrame) -> DataFrame:
    """One product per link from the newest export of each served source, with defaults for missing values.

    An export that can't be read isn't replaced by an older one. Rows without a link count as one product, unless
    their file has no link column at all.
    """
    files = files.filter(F.col("source").isin(*SERVED_STORES))
    newest = files.groupBy("source").agg(F.max("exported_at").alias("exported_at"))  # a row per source
    parsed = parsed_files(files.join(F.broadcast(newest), ["source", "exported_at"]))
    rows = export_rows(parsed.filter(F.array_contains("header", "url"))).filter("url is null or url != '#'")
    order = F.when(F.col("source") == next(iter(SERVED_STORES)), 0).otherwise(1).alias("order")
    kept = ("source", "name", "price", "image_url", "type", "size", "score")
    first = rows.groupBy("url").agg(F.min(F.struct(order, "file_id", "record_no", *kept)).alias("row")).select("url", "row.*")
    filled = {c: F.when(is_missing(c), F.lit(value)).otherwise(F.col(c)).alias(c) for c, value in DEFAULTS.items()}
    store = F.when(F.col("order") == 0, SERVED_STORES["vinoport"]).otherwise(SERVED_STORES["kelderhuis"]).alias("store")
    return first.select("name", filled["price"], "url", *[filled[c] for c in ("image_url", "type", "size", "score")], store)


def load_serving_catalogue(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Replaces the served catalogue in <out> as a whole and returns it. Without out, a new shared folder is used."""
    return PartTable(spark, out or fresh_subdir(spark, "served")).put(serving_catalogue(read_table(spark, base, "csv_exports")))

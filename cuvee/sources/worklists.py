"""The problem worklists as CSV files: written for people to fill in, and read back as correction rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.sources.csv_exports import field_of, parsed_files

#: The columns of each list's file, in order, and what they hold. People fill in the corrected values.
COLUMNS = {
    "no_rating": {
        "Name": "name",
        "Type": "type",
        "Store": "store",
        "Price": "price",
        "Current Score": "current",
        "CORRECTED SCORE (write here)": "corrected",
        "URL": "url",
    },
    "other_type": {
        "Name": "name",
        "Store": "store",
        "Price": "price",
        "Current Type": "current",
        "CORRECTED TYPE (write here)": "corrected",
        "Score": "score",
        "URL": "url",
    },
}


def csv_field(value: Column) -> Column:
    """A value as a CSV field, in quotes only where it needs them; null is empty."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(value.rlike("[\",\\r\\n]"), quoted).otherwise(value), F.lit(""))


def write_worklist(rows: DataFrame, kind: str, path: str) -> None:
    """Writes one list as one CSV file in a new folder, in order of row_id. rows: row_id and the columns that COLUMNS names.

    The file is written as plain text, as Spark's CSV writer would change some white space and line ends.
    """
    header = rows.sparkSession.range(1).select(F.lit(-1).cast("long").alias("row_id"), F.lit(",".join(COLUMNS[kind])).alias("line"))
    lines = rows.select("row_id", F.concat_ws(",", *[csv_field(F.col(c)) for c in COLUMNS[kind].values()]).alias("line"))
    # one file for people to open: a single task writes it, row after row
    header.union(lines).orderBy("row_id").coalesce(1).select("line").write.text(path)


def read_back(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """worklist, file_id, returned_at (both null) and body, the text, of written lists."""
    out = None
    for kind, path in paths.items():
        body = spark.read.text(path, wholetext=True).withColumnRenamed("value", "body")
        rows = body.select(F.lit(kind).alias("worklist"), F.lit(None).cast("long").alias("file_id"), F.lit(None).cast("timestamp").alias("returned_at"), "body")
        out = rows if out is None else out.union(rows)
    return out


def parsed_worklists(files: DataFrame) -> DataFrame:
    """The rows of files (worklist, file_id, returned_at, body) with their header and records, or the problem with them."""
    return parsed_files(files.select("worklist", "file_id", "returned_at", "body"), "Name")


def correction_rows(parsed: DataFrame) -> DataFrame:
    """One row for each record, numbered from 1 in its file; text as written, and empty where there is none."""
    rows = parsed.select("worklist", "file_id", "returned_at", "header", F.posexplode("records").alias("at", "record"))

    def cell(what: str) -> Column:
        headers = {kind: next(h for h, c in columns.items() if c == what) for kind, columns in COLUMNS.items()}
        field = F.when(F.col("worklist") == "no_rating", field_of(headers["no_rating"])).otherwise(field_of(headers["other_type"]))
        return F.coalesce(field, F.lit(""))

    cells = {"name": "name", "store": "store", "price": "price", "current_value": "current", "corrected_value": "corrected", "url": "url"}
    number = (F.col("at") + 1).cast("long").alias("record_no")
    return rows.select("worklist", "file_id", number, "returned_at", *[cell(what).alias(c) for c, what in cells.items()])


def file_report(parsed: DataFrame) -> DataFrame:
    """Per file: how many rows it gave, or why none."""
    return parsed.select("worklist", "file_id", "returned_at", F.size("records").alias("rows"), "problem")

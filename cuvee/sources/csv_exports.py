"""Whole CSV files kept as text, one per row: their records as listing rows and a report on each file."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LISTING_FIELDS = ("store", "name", "price", "url", "image_url", "type", "size", "score")
_FIELD = re.compile(r'(?:"([^"]*+(?:""[^"]*+)*+)")?([^,\n]*)(,|\n|\Z)')
_PARSED = "problem string, header array<string>, records array<array<string>>"


def csv_records(text: str) -> Iterator[list[str]]:
    """The fields of each line that isn't empty. Lines end with a line feed, with or without a carriage return before it.

    A field in quotes may hold commas, line ends and doubled quotes; text after its last quote belongs to it. Elsewhere a
    quote is plain text.
    """
    at, fields = 0, []
    while at < len(text) or fields:
        match = _FIELD.match(text, at)
        quoted, plain, end = match.groups()
        if quoted is None and plain.startswith('"'):
            raise ValueError("a quote never closes")
        if end == "\n":
            plain = plain.removesuffix("\r")
        fields.append(plain if quoted is None else quoted.replace('""', '"') + plain)
        at = match.end()
        if end != ",":
            if len(fields) > 1 or plain or quoted is not None:
                yield fields
            fields = []


def parse_csv(body: str | None, needed: str) -> tuple[str | None, list[str], list[list[str]]]:
    """(problem, header, records) of a file's text; a file with a problem has no records."""
    if body is None:
        return "absent", [], []
    try:
        lines = list(csv_records(body.removeprefix("\ufeff")))
    except ValueError as error:
        return f"malformed: {error}", [], []
    header = lines[0] if lines else []
    if needed not in header:
        return f"no column {needed}", header, []
    if any(len(line) > len(header) for line in lines):
        return "a record has more fields than the header", header, []
    return None, header, lines[1:]


def parsed_files(files: DataFrame, needed: str = "name") -> DataFrame:
    """The rows of files, with their body replaced by problem, header and records."""
    parse = F.udf(lambda body: parse_csv(body, needed), _PARSED)
    return files.withColumn("file", parse("body")).select(*[c for c in files.columns if c != "body"], "file.*")


def field_of(column: str) -> Column:
    """The field of a record under a header, the first one if it is repeated; null if either lacks it."""
    return F.try_element_at("record", F.nullif(F.array_position("header", column), F.lit(0)).cast("int"))


def export_rows(parsed: DataFrame) -> DataFrame:
    """One all-text listing row per record, numbered from 1 in its file; empty and missing fields are null."""
    rows = parsed.select("file_id", "source", "exported_at", "header", F.posexplode("records").alias("at", "record"))
    fields = [F.nullif(field_of(c), F.lit("")).alias(c) for c in LISTING_FIELDS]
    return rows.select("file_id", (F.col("at") + 1).cast("long").alias("record_no"), "source", "exported_at", *fields)


def load_report(parsed: DataFrame) -> DataFrame:
    """Per source and file: how many rows it gave, or why none."""
    return parsed.select("source", "file_id", F.size("records").alias("rows"), "problem")

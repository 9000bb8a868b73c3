"""Raw CSV exports held as a table of text lines (file_name, line_no, line).

Each file's first line is its header. Data lines are matched to their file's
header by a join on file_name, split on commas, and every typed column is
picked out by the position of its name in that header, so files with
different column orders, missing columns or repeated names all read into one
table. A file's header row is small (one per file); when the file count is
under a limit the headers are broadcast, otherwise they are joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowforest.schema import CSV_COLUMNS, CSV_IDENTIFIER_HEADERS

# Most files whose headers are broadcast to every task.
MAX_BROADCAST_HEADERS = 200_000


def _trim_ws(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def header_fields(lines: DataFrame) -> DataFrame:
    """One row per file: the header line and its comma-separated fields, raw and trimmed."""
    headers = lines.filter(F.col("line_no") == 1).select("file_name", F.col("line").alias("header"))
    raw = F.split(F.col("header"), ",", -1)
    return headers.select(
        "file_name", "header", raw.alias("raw_names"),
        F.transform(raw, _trim_ws).alias("names"),
    )


def column_key(name: Column) -> Column:
    """Typed-column name a header name feeds: spaces and '/' become '_'."""
    return F.regexp_replace(name, "[ /]", "_")


def _position_col(name: str) -> str:
    return f"_pos_{name}"


def _headers_for_join(lines: DataFrame, max_broadcast: int) -> DataFrame:
    """One row per file: its header line, field count and the 1-based position
    of each typed column's first feeding name (null when the file lacks it)."""
    headers = header_fields(lines)
    keys = F.transform("names", column_key)
    positions = [
        F.nullif(F.array_position(keys, F.lit(name)), F.lit(0)).cast("int").alias(_position_col(name))
        for name, _ in CSV_COLUMNS
    ]
    headers = headers.select("file_name", "header", F.size("names").alias("_n"), *positions)
    n = headers.count()
    return F.broadcast(headers) if n <= max_broadcast else headers


def _parse_value(field: Column, kind: str) -> Column:
    value = F.when(field != "", field)
    if kind == "string":
        return value
    return value.try_cast(kind)


def scan_lines(lines: DataFrame, max_broadcast: int = MAX_BROADCAST_HEADERS) -> tuple[DataFrame, DataFrame]:
    """(rows, malformed): typed flow rows, and data lines whose field count
    differs from their header's.

    Lines equal to their file's header are skipped. An empty field is null;
    numeric text 'Infinity' / 'inf' (any case, optional sign) and 'NaN' parse
    to the special values, other unparsable text to null. Text columns keep
    their exact characters.
    """
    headers = _headers_for_join(lines, max_broadcast)
    body = lines.filter(F.col("line_no") > 1).join(headers, "file_name", "inner")
    body = body.filter(F.col("line") != F.col("header"))
    body = body.withColumn("_f", F.split(F.col("line"), ",", -1))
    ok = F.size("_f") == F.col("_n")
    malformed = body.filter(~ok).select(
        "file_name", "line_no", F.size("_f").alias("fields"), F.col("_n").alias("expected"))
    good = body.filter(ok)
    cols = [
        _parse_value(F.element_at("_f", F.col(_position_col(name))), kind).alias(name)
        for name, kind in CSV_COLUMNS
    ]
    parsed = F.struct(F.col("file_name"), F.col("line_no").cast("int").alias("line_no"), *cols)
    # Parsing inside a one-row generator keeps it to one evaluation per field:
    # Catalyst does not push later filters (null, NaN, label checks) below a
    # generator, so they read the parsed values instead of copying the parse
    # expressions into their own conditions.
    rows = good.select(F.inline(F.array(parsed)))
    return rows, malformed


def trim_column_names(lines: DataFrame) -> DataFrame:
    """One row per file and header field: position, the field as written, and its trimmed name."""
    headers = header_fields(lines)
    return headers.select(
        "file_name", F.posexplode("raw_names").alias("pos", "raw_name")
    ).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("position"), "raw_name",
        _trim_ws(F.col("raw_name")).alias("name"),
    )


def header_check(lines: DataFrame, max_broadcast: int = MAX_BROADCAST_HEADERS) -> DataFrame:
    """Per file: header shape (padding, repeats, missing columns, identifiers,
    column order) and body shape (repeated header lines, malformed lines)."""
    headers = header_fields(lines)
    expected = [name for name, _ in CSV_COLUMNS]
    keys = F.transform("names", column_key)
    known = F.array(*[F.lit(n) for n in expected])
    first_pos = F.transform(known, lambda k: F.array_position(keys, k))
    present_pos = F.filter(first_pos, lambda p: p > 0)
    shape = headers.select(
        "file_name", "header",
        F.size("raw_names").cast("int").alias("n_columns"),
        F.size(F.filter(F.arrays_zip("raw_names", "names"),
                        lambda z: z["raw_names"] != z["names"])).cast("int").alias("padded_names"),
        F.array_sort(F.array_distinct(F.filter(
            "names", lambda n: F.size(F.filter("names", lambda m: m == n)) > 1))).alias("repeated_names"),
        F.array_sort(F.filter(known, lambda k: ~F.array_contains(keys, k))).alias("missing_columns"),
        F.forall(F.array(*[F.lit(h) for h in CSV_IDENTIFIER_HEADERS]),
                 lambda h: F.array_contains("names", h)).alias("has_identifiers"),
        (present_pos == F.array_sort(present_pos)).alias("canonical_order"),
    )
    side = F.broadcast(shape) if shape.count() <= max_broadcast else shape
    body = lines.filter(F.col("line_no") > 1).join(side.select("file_name", "header", "n_columns"), "file_name")
    is_header = F.col("line") == F.col("header")
    bad = (~is_header) & (F.size(F.split(F.col("line"), ",", -1)) != F.col("n_columns"))
    counts = body.groupBy("file_name").agg(
        F.count(F.when(is_header, 1)).cast("int").alias("header_repeats"),
        F.count(F.when(bad, 1)).cast("bigint").alias("malformed_lines"),
    )
    out = shape.join(counts, "file_name", "left")
    return out.select(
        "file_name", "n_columns", "padded_names", "repeated_names", "missing_columns", "has_identifiers",
        "canonical_order",
        F.coalesce(F.col("header_repeats"), F.lit(0)).cast("int").alias("header_repeats"),
        F.coalesce(F.col("malformed_lines"), F.lit(0)).cast("bigint").alias("malformed_lines"),
    )

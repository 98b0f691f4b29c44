"""Read CSV files, resolving columns by header name and assigning row ids by position."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_position,
    array_size,
    col,
    concat,
    count,
    element_at,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from shelfcast.operators.lookup import Lookup, attach
from shelfcast.operators.ranking import exclusive_prefix_sum, with_prefix_sums
from shelfcast.sources.deliveries import (
    ACCEPTED,
    CSV_FIELD_PATTERN,
    FileKind,
    parse_and_validate_lines,
)
from shelfcast.workspace import materialize

BAD_HEADER = "bad_header"


def read_records(spark: SparkSession, path: str, kind: FileKind) -> DataFrame:
    """Read all records from a file, folder or glob, with typed fields and a validation ``verdict``.

    Blank lines are skipped, and each file's first non-blank line is its header. The header must
    contain X1 to X11, plus Y for labelled rows, in any order. Duplicate names resolve to the first
    occurrence, and extra columns are ignored. ``file_position`` is the zero-based record index
    within a file, and ``row_id`` is the index across all files in path order. Both include rejected
    records. ``text`` is populated only for rejected records.
    """
    lines = _read_numbered_lines(spark, path)
    header_names = transform(
        _fields("text"), lambda field: regexp_replace(field, r'\A"|"\z', "")
    )
    positions = [
        array_position("names", name.upper()).cast("int") for name in kind.record.names
    ]
    headers = (
        lines.filter("line_no = 0")
        .withColumn("names", header_names)
        .select(
            "file",
            array_size("names").alias("n_fields"),
            array(*positions).alias("places"),
        )
    )
    records = attach(lines.filter("line_no > 0"), [Lookup.of(headers, "file")])

    # Reorder fields to match the schema. If that fails, emit an unmatched quote to force rejection.
    has_header = array_min("places") > 0
    ordered_fields = transform(
        "places", lambda position: element_at("fields", position)
    )
    matches_header = has_header & (array_size("fields") == col("n_fields"))
    normalized = records.withColumn("fields", _fields("text")).select(
        *lines.columns,
        has_header.alias("has_header"),
        lit(kind.name).alias("file_kind"),
        when(matches_header, array_join(ordered_fields, ","))
        .otherwise('"')
        .alias("line_text"),
    )
    return parse_and_validate_lines(normalized, kind).select(
        "row_id",
        "file",
        (col("line_no") - 1).alias("file_position"),
        *kind.record.names,
        when(col("has_header"), col("verdict")).otherwise(BAD_HEADER).alias("verdict"),
        when(col("verdict") != ACCEPTED, col("text")).alias("text"),
    )


def _fields(line_col: str) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed."""
    fields = regexp_extract_all(
        concat(line_col, lit(",")), lit(f"({CSV_FIELD_PATTERN}),")
    )
    return when(
        col(line_col).rlike(rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*+\z"),
        fields,
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read non-blank lines with a per-file ``line_no`` and, for records, a global ``row_id``.

    Large files are read in splits. ``monotonically_increasing_id`` is consecutive within a split,
    so a prefix sum of the splits' line counts is enough to compute each line's position.
    """
    lines = materialize(
        spark.read.text(path)
        .filter(col("value").rlike(r"[^ \t]"))
        .select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("piece"),
            monotonically_increasing_id().alias("counter"),
            col("value").alias("text"),
        )
    )
    splits = lines.groupBy("file", "piece").agg(
        count("*").alias("n"), F.min("counter").alias("first")
    )
    line_offsets = splits.withColumn(
        "lines_before", exclusive_prefix_sum(col("n"), ["piece"], within=["file"])
    )
    n_records = expr("n - int(lines_before = 0)")
    offsets = with_prefix_sums(
        line_offsets, ["file", "piece"], {"records_before": n_records}
    )
    return attach(
        lines, [Lookup.of(offsets, "file", "piece")], identity="counter"
    ).selectExpr(
        "file",
        "lines_before + counter - first AS line_no",
        "records_before + counter - first - int(lines_before = 0) AS row_id",
        "text",
    )

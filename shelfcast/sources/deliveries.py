"""Parse and validate incoming CSV text line by line, assigning every line a status."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_csv, isnull, lit, when
from pyspark.sql.types import StructField, StructType

from shelfcast.operators.layout import break_codegen_stage, repartition_if_small
from shelfcast.operators.ranking import with_row_number
from shelfcast.sources import schemas
from shelfcast.workspace import materialize, write_table

# Input strings that are parsed as null.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

SKIPPED = "skipped"
MALFORMED = "malformed"
BAD_NUMBER = "bad_number"
MISSING_LABEL = "no_label"
ACCEPTED = "accepted"
REJECTION_REASONS = (MALFORMED, BAD_NUMBER, MISSING_LABEL)
LINE_STATUSES = (SKIPPED, *REJECTION_REASONS, ACCEPTED)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_NUMBER_PATTERNS = {
    schemas.DOUBLE: r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z",
    schemas.INT: r"\A *+[+-]?[0-9]++ *+\z",
}
_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}
# ``from_csv`` drops a quoted NUL and treats U+FFFF as a line ending, leaking the remainder into
# subsequent lines. Both are escaped with U+FFFE during parsing, as is U+FFFE itself.
_ESCAPE_SEQUENCES = (("\ufffe", "\ufffe0"), ("\uffff", "\ufffe1"), ("\0", "\ufffe2"))


@dataclass(frozen=True)
class FileKind:
    """An input file type, defined by its ``file_kind`` value and record schema."""

    name: str
    record: StructType


LABELLED = FileKind("train", schemas.LABELLED_RECORD)
UNLABELLED = FileKind("test", schemas.UNLABELLED_RECORD)
FILE_KINDS = (LABELLED, UNLABELLED)


def parse_and_validate_lines(lines: DataFrame, kind: FileKind) -> DataFrame:
    """Parse lines of the given file kind into typed fields and add a validation ``verdict``.

    Spark's CSV parser splits the fields. It tolerates malformed quoting and reads ``1d`` or
    ``Infinity`` as numbers, so line and number formats are also validated with regexes.
    """
    string_schema = ", ".join(f"{name} STRING" for name in kind.record.names)
    line_pattern = (
        rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{{len(kind.record) - 1}}}\z"
    )
    numeric_fields = [
        field for field in kind.record if field.dataType in _NUMBER_PATTERNS
    ]
    null_markers_sql = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    field_values = {
        name: F.expr(
            _unescape_special_chars(
                f"IF(record.{name} IN ({null_markers_sql}), NULL, record.{name})"
            )
        )
        for name in kind.record.names
    }
    n_numeric_values = F.expr(
        " + ".join(f"int({field.name} IS NOT NULL)" for field in numeric_fields)
    )
    status = (
        when(F.expr("line_no = 0 OR line_text = ''"), SKIPPED)
        .when(~col("line_text").rlike(line_pattern), MALFORMED)
        .when(n_numeric_values < col("n_given"), BAD_NUMBER)
        .when(isnull("y") if "y" in field_values else lit(False), MISSING_LABEL)
        .otherwise(ACCEPTED)
    )
    parsed = (
        repartition_if_small(lines.filter(col("file_kind") == kind.name), "line_no")
        .withColumn(
            "record",
            from_csv(
                F.expr(_escape_special_chars("line_text")), string_schema, _CSV_OPTIONS
            ),
        )
        .withColumns(field_values)
    )
    return (
        break_codegen_stage(parsed)
        .withColumns(
            {"n_given": n_numeric_values}
            | {field.name: _parse_number(field) for field in numeric_fields}
        )
        .withColumn("verdict", status)
        .drop("record", "file_kind", "n_given")
    )


def _escape_special_chars(expr: str) -> str:
    for character, escaped in _ESCAPE_SEQUENCES:
        expr = f"replace({expr}, '{character}', '{escaped}')"
    return expr


def _unescape_special_chars(expr: str) -> str:
    for character, escaped in reversed(_ESCAPE_SEQUENCES):
        expr = f"replace({expr}, '{escaped}', '{character}')"
    return expr


def _parse_number(field: StructField) -> Column:
    """Cast a string field to its declared numeric type. Return null if invalid or non-finite."""
    text = col(field.name)
    number = when(
        text.rlike(_NUMBER_PATTERNS[field.dataType]), text.try_cast(field.dataType)
    )
    return when(F.abs(number.cast("double")) < float("inf"), number)


def ingest(lines: DataFrame, kind: FileKind, quarantine_dir: str) -> DataFrame:
    """Return accepted records of the given kind and quarantine rejected lines with the reason."""
    is_rejected = col("verdict").isin(*REJECTION_REASONS)
    validated = parse_and_validate_lines(lines, kind).withColumn(
        "line_text", when(is_rejected, col("line_text"))
    )
    validated = materialize(validated)
    rejected = validated.filter(is_rejected).selectExpr(
        "file_id", "line_no", "line_text AS text", "verdict AS reason"
    )
    write_table(rejected, f"{quarantine_dir}/{kind.name}")
    accepted = validated.filter(col("verdict") == ACCEPTED)
    return accepted.select("file_id", "line_no", *kind.record.names)


def add_row_ids(records: DataFrame) -> DataFrame:
    """Prepend a zero-based ``row_id`` column, assigned in order of file id and line number."""
    numbered = with_row_number(records, ["file_id", "line_no"], "row_id")
    return numbered.select("row_id", *records.columns)

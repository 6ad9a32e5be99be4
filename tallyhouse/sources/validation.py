"""Parse raw lines against a feed's schema and assign a rejection reason to invalid ones.

The feeds are plain comma-separated text: quotes are literal, whitespace is preserved and empty
fields are null. Spark's CSV reader is more lenient and cannot report why a line is malformed.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tallyhouse import schemas
from tallyhouse.functions.labels import case_when
from tallyhouse.sources.deliveries import SPLIT_START_COL

OUTCOME_COL = "outcome"
LOADED = "loaded"
REJECTED = "rejected"
SKIPPED = "skipped"

# Required format for each type. Overflows and invalid calendar dates are caught by the cast.
INTEGER_PATTERN = "[+-]?[0-9]+"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
PATTERNS_BY_TYPE = {
    schemas.INT: INTEGER_PATTERN,
    schemas.BIGINT: INTEGER_PATTERN,
    schemas.DATE: DATE_PATTERN,
    schemas.TIMESTAMP: f"{DATE_PATTERN}(?: {TIME_PATTERN})?",
}
# Rejection reasons and the types they apply to. A line gets the first matching reason.
REJECTION_REASONS = {
    "bad_number": (schemas.INT, schemas.BIGINT),
    "bad_date": (schemas.DATE, schemas.TIMESTAMP),
    "too_long": (schemas.TEXT,),
}


def validate_lines(
    lines: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per data line, with its typed fields and validation ``outcome``.

    Each file's header (its first line) and empty lines are skipped. Rejected lines get a ``reason``
    and retain all input columns; for loaded lines, input columns not in ``keep`` are set to null.
    No shuffle is needed, so this also works on streaming DataFrames.

    If the input has ``SPLIT_START_COL``, every row retains its file name and split offset, and
    skipped lines are returned as ``SKIPPED`` so that lines can be counted per split downstream.
    """
    line_expr = (
        r"if(endswith(raw_line, '\r'), left(raw_line, length(raw_line) - 1), raw_line)"
    )
    is_data = F.col("line_no") != 1
    has_text = ~F.col("raw_line").isin("", "\r")
    if SPLIT_START_COL in lines.columns:
        is_data, keep = is_data | (F.col(SPLIT_START_COL) > 0), [
            *keep,
            "file_name",
            SPLIT_START_COL,
        ]
    else:
        lines = lines.filter(is_data & has_text)
    source_columns = (
        name if name in keep else F.when(F.isnotnull("reason"), F.col(name)).alias(name)
        for name in lines.columns
    )
    is_skipped = ~(is_data & has_text)
    outcome = case_when([(is_skipped, SKIPPED), (F.isnull("reason"), LOADED)], REJECTED)
    return (
        lines.selectExpr("*", f"split({line_expr}, ',') AS fields")
        .selectExpr(
            "*", *(_cast_field(index, field) for index, field in enumerate(schema))
        )
        .withColumn("reason", _get_rejection_reason(schema))
        .select(*schema.names, *source_columns, "reason", outcome.alias(OUTCOME_COL))
    )


def _cast_field(index: int, field: StructField) -> str:
    """Build a SQL expression that casts a field to its type, or to null if empty or invalid."""
    raw_value = f"get(fields, {index})"
    if field.dataType == schemas.TEXT:
        is_valid = (
            f"{raw_value} != '' AND length({raw_value}) <= {schemas.MAX_TEXT_LENGTH}"
        )
        return f"if({is_valid}, {raw_value}, NULL) AS `{field.name}`"
    return f"try_cast({raw_value} AS {field.dataType.simpleString()}) AS `{field.name}`"


def _get_rejection_reason(schema: StructType) -> Column:
    cases = [(F.size("fields") != len(schema), "field_count")]
    for reason, data_types in REJECTION_REASONS.items():
        failure_conditions = [
            f"`{field.name}` IS NULL AND get(fields, {index}) != ''"
            for index, field in enumerate(schema)
            if field.dataType in data_types
        ]
        if failure_conditions:
            cases.append((F.expr(" OR ".join(failure_conditions)), reason))
        if failure_conditions and data_types[0] in PATTERNS_BY_TYPE:
            cases.append(
                (
                    ~F.col("raw_line").rlike(_build_line_pattern(schema, data_types)),
                    reason,
                )
            )
    return case_when(cases, None)


def _build_line_pattern(schema: StructType, data_types: Collection[DataType]) -> str:
    """Build a regex matching a full line whose fields of ``data_types`` are empty or well-formed."""
    field_patterns = (
        (
            f"(?:{PATTERNS_BY_TYPE[field.dataType]})?"
            if field.dataType in data_types
            else "[^,]*"
        )
        for field in schema
    )
    return rf"\A{','.join(field_patterns)}\r?\z"

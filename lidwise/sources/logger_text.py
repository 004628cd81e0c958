"""Parse raw logger text: one reading per line, with eleven unquoted, comma-separated fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lidwise.folders import Folder, escape_glob
from lidwise.schemas import VALUE_COLUMNS
from lidwise.sources.text_files import add_line_numbers

LINE_KEY = ["file_id", "line_no"]

# Line validation outcomes, in the order they are checked.
REJECTION_REASONS = ["bad_shape", "bad_time", "bad_chamber", "bad_value"]
OUTCOMES = ["skipped", *REJECTION_REASONS, "accepted"]

# Possessive quantifiers prevent backtracking, keeping matching linear on long malformed lines.
_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_VALUE_PATTERN = r"(?:[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?|(?i:nan))?"
_BLANK_OR_HEADER_PATTERN = r"\A *+(?:\z|TIMESTAMP *+(?:,|\z))"
_ELEVEN_FIELDS_PATTERN = r"\A(?:[^,]*+,){10}[^,]*+\z"
_TIME_FIELD_PATTERN = rf"\A *+({_TIME_PATTERN}) *+,"
_CHAMBER_FIELD_PATTERN = r"\A[^,]*+, *+\d{1,18}(?:\.0)? *+,"
_VALUE_FIELDS_PATTERN = rf"\A[^,]*+,[^,]*+(?:, *+{_VALUE_PATTERN} *+){{9}}\z"


def read_logger_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read the text files under ``input_dir`` as numbered lines.

    ``file_id`` is a hash of ``file_name``, the path relative to ``input_dir``, so it is stable
    across runs and independent of which other files are read.
    """
    depth = len([part for part in Folder(spark, input_dir).uri.split("/") if part])
    encoded_path = F.regexp_replace(
        "_metadata.file_path", rf"\A(?:[^/]++/++){{{depth}}}", ""
    )
    file_name = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    lines_df = spark.read.text(
        escape_glob(input_dir), recursiveFileLookup=True
    ).withColumn("file_name", file_name)
    return add_line_numbers(lines_df, "file_name", [], "line_no").selectExpr(
        "xxhash64(file_name) AS file_id", "line_no", "value AS line_text", "file_name"
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Deduplicate redelivered lines and add each line's validation ``outcome``."""
    text = F.col("line_text")
    outcome = (
        F.when(text.rlike(_BLANK_OR_HEADER_PATTERN), "skipped")
        .when(~text.rlike(_ELEVEN_FIELDS_PATTERN), "bad_shape")
        .when(parse_line_time().isNull(), "bad_time")
        .when(~text.rlike(_CHAMBER_FIELD_PATTERN), "bad_chamber")
        .when(~text.rlike(_VALUE_FIELDS_PATTERN), "bad_value")
        .otherwise("accepted")
    )
    return lines_df.distinct().withColumn("outcome", outcome)


def parse_line_time() -> Column:
    """Parse the line's first field as a timestamp, or null if its format or date is invalid."""
    return F.regexp_extract("line_text", _TIME_FIELD_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )


def parse_accepted_readings(validated_df: DataFrame) -> DataFrame:
    """Parse accepted lines into typed readings, keeping their file id and line number."""
    return (
        validated_df.filter("outcome = 'accepted'")
        .withColumn("fields", F.split("line_text", ","))
        .selectExpr(
            *LINE_KEY,
            "try_cast(trim(get(fields, 0)) AS timestamp_ntz) AS reading_time",
            "try_cast(substring_index(trim(get(fields, 1)), '.', 1) AS bigint) AS chamber_id",
            *(
                f"try_cast(nullif(trim(get(fields, {index})), '') AS double) AS {name}"
                for index, name in enumerate(VALUE_COLUMNS, 2)
            ),
        )
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their full text and rejection ``reason``."""
    file_name_expr = (
        "file_name"
        if "file_name" in validated_df.columns
        else "string(NULL) AS file_name"
    )
    rejected_df = validated_df.filter(F.col("outcome").isin(REJECTION_REASONS))
    return rejected_df.selectExpr(
        *LINE_KEY, file_name_expr, "line_text", "outcome AS reason"
    )

"""Line numbers for text and CSV files, which Spark reads in splits and does not number."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lidwise.scratch import materialize


def add_line_numbers(
    scan_df: DataFrame, document_column: str, order_by: list[str], output_column: str
) -> DataFrame:
    """Add 1-based line numbers to a file scan, in file order within each document.

    A document is one file, or several ordered by ``order_by``. Large files stay split across tasks:
    a row's line number is its position in its split plus the row counts of all preceding splits.
    """
    split_key = [document_column, *order_by, "split_start"]
    indexed_df = materialize(
        scan_df.withColumns(
            {
                "split_start": F.col("_metadata.file_block_start"),
                "row_id": F.monotonically_increasing_id(),
            }
        )
    )
    document_window = Window.partitionBy(document_column).orderBy(*split_key[1:])
    preceding_rows = F.sum("split_rows").over(document_window) - F.col("split_rows")
    offsets_df = (
        indexed_df.groupBy(*split_key)
        .agg(F.min("row_id").alias("first_id"), F.count("*").alias("split_rows"))
        .select(*split_key, (preceding_rows + 1 - F.col("first_id")).alias("offset"))
    )
    return indexed_df.join(offsets_df, split_key).selectExpr(
        *scan_df.columns, f"row_id + offset AS {output_column}"
    )

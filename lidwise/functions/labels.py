"""Build export names and normalize manually entered labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lidwise.functions import ColumnOrName

# Output subfolder for each row export type. The summary is written to the output root.
SUBFOLDERS = {"session": "sessions", "chamber": "chambers"}
SUMMARY_NAME = "session_summary"


def session_key(
    chamber_col: str = "chamber_id", session_col: str = "session_number"
) -> Column:
    return F.concat_ws(
        "_", F.lit("Chamber"), chamber_col, F.lit("Session"), session_col
    )


def bundle_name(chamber_col: str = "chamber_id") -> Column:
    return F.concat_ws("_", F.lit("Chamber"), chamber_col, F.lit("all_sessions"))


def normalize_label(label: ColumnOrName) -> Column:
    """Trim and lowercase a manually entered label."""
    return F.lower(F.trim(label))

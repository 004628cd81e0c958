"""SparkSession setup for the CLI and local development. The library works with any session."""

from pyspark.sql import SparkSession


def start_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "WARN",
        # Jobs share most stages and streaming repeats them, so cache their generated code.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recording a Python call site for every column expression slows down plan construction.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("lidwise").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()

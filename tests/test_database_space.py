"""Tests that database extraction keeps its staging data small, leaving disk space for exports."""

from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow.parquet as pq
import pytest
from lidwise.sources.database import load_database_readings
from tests.support import make_arrow_table, make_two_chamber_readings


@pytest.fixture
def snapshot(tmp_path) -> Path:
    path = tmp_path / "snapshot.duckdb"
    with duckdb.connect(path) as connection:
        connection.from_arrow(
            make_arrow_table("readings", make_two_chamber_readings())
        ).create("readings")
    return path


def test_staged_readings_use_zstd_without_changing_session_codec(spark, snapshot):
    files = load_database_readings(spark, str(snapshot), "readings").inputFiles()
    footers = [pq.read_metadata(urlparse(file).path) for file in files]
    assert {f.row_group(0).column(0).compression for f in footers if f.num_rows} == {
        "ZSTD"
    }
    assert spark.conf.get("spark.sql.parquet.compression.codec") == "snappy"

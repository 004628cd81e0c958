"""Tests for the table, database and logger text sources."""

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lidwise.schemas import LOGGER_HEADERS, MEASUREMENT_COLUMNS
from lidwise.sources.database import load_database_readings
from lidwise.sources.logger_text import (
    parse_accepted_readings,
    validate_lines,
    read_logger_files,
)
from lidwise.sources.tables import conform_to_schema
from tests.support import (
    INF,
    NAN,
    assert_tables_equal,
    time_at,
    make_df,
    make_reading,
    collect_records,
    settings,
)

EDGE_CASE_READINGS = [
    make_reading(0.000001, NAN, ch4=None, co2=INF),
    make_reading(None, None, None),
    *(make_reading(second, 1, 7) for second in range(20)),
]


def to_logger_format(readings):
    """Convert readings to use logger headers, ISO timestamp strings and float chamber IDs."""
    cast_columns = {
        "reading_time": F.translate(F.col("reading_time").cast("string"), " ", "T"),
        "chamber_id": F.col("chamber_id").cast("double"),
    }
    return readings.withColumns(cast_columns).withColumnsRenamed(LOGGER_HEADERS)


def test_accepts_logger_headers_timestamp_strings_and_integral_floats(spark):
    readings = make_df(spark, EDGE_CASE_READINGS)
    assert_tables_equal(
        conform_to_schema(to_logger_format(readings)),
        readings.select(*MEASUREMENT_COLUMNS),
    )


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="Missing columns: n2o"):
        conform_to_schema(make_df(spark, []).drop("n2o"))


@pytest.mark.parametrize(
    ("column", "value", "message"),
    [
        (
            "reading_time",
            "2024-02-30 10:00:00",
            "Malformed time in reading_time: 2024-02-30",
        ),
        ("reading_time", "2024-02-03T10:00:00+25:00", "Malformed time"),
        ("reading_time", "2024-02-03T10:00:00+2", "Malformed time"),
        ("chamber_id", 1.5, "Not a whole number in chamber_id: 1.5"),
        ("chamber_id", INF, "Not a whole number"),
    ],
)
def test_invalid_value_error_includes_value(spark, column, value, message):
    readings = make_df(spark, EDGE_CASE_READINGS).withColumn(column, F.lit(value))
    with pytest.raises(PySparkException, match=message):
        conform_to_schema(readings).collect()


def test_database_load_reads_all_rows_and_leaves_file_unchanged_and_unlocked(
    spark, tmp_path
):
    readings = make_df(spark, EDGE_CASE_READINGS)
    path = tmp_path / "field.duckdb"
    with duckdb.connect(str(path)) as connection:
        connection.register("logged", to_logger_format(readings).toArrow())
        connection.execute('CREATE TABLE "raw data" AS FROM logged')
    original_bytes = path.read_bytes()

    loaded_df = load_database_readings(spark, str(path), "raw data", rows_per_task=5)

    assert path.read_bytes() == original_bytes
    with duckdb.connect(str(path)) as connection:
        connection.execute('DELETE FROM "raw data"')
    assert_tables_equal(loaded_df, readings.select(*MEASUREMENT_COLUMNS))
    assert load_database_readings(spark, str(path), "raw data").isEmpty()
    with pytest.raises(ValueError, match="Cannot read table"):
        load_database_readings(spark, str(path), "absent")


def test_converts_offset_timestamps_to_utc_and_preserves_naive_timestamps(spark):
    expected_by_text = {
        "2024-06-01 07:00:01+07:00": time_at(1),
        "2024-05-31T20:30:02.000001-03:30": time_at(2.000001),
        "2024-06-01T00:00:03Z": time_at(3),
        "2024-06-01T05:45:04+0545": time_at(4),
        "2024-06-01 00:00:05": time_at(5),
    }
    input_df = spark.createDataFrame(
        [(text,) for text in expected_by_text], "reading_time string"
    )
    parsed_df = conform_to_schema(input_df, {"reading_time": "timestamp_ntz"})
    assert [row["reading_time"] for row in collect_records(parsed_df)] == list(
        expected_by_text.values()
    )


def test_loads_database_view_with_timezone_aware_timestamps(spark, tmp_path):
    path = tmp_path / "field.duckdb"
    rows = [make_reading(0, 1, chamber) for chamber in range(20)]
    timestamptz_query = "SELECT * REPLACE (TIMESTAMPTZ '2024-06-01 07:00:00+07' AS reading_time) FROM logged"
    with duckdb.connect(str(path)) as connection:
        connection.register("logged", make_df(spark, rows).toArrow())
        connection.execute(f"CREATE TABLE north AS {timestamptz_query}")
        connection.execute("CREATE VIEW twice AS FROM north UNION ALL FROM north")
    loaded_df = load_database_readings(spark, str(path), "twice")
    assert_tables_equal(
        loaded_df, make_df(spark, rows * 2).select(*MEASUREMENT_COLUMNS)
    )


def line(time="2024-06-01 00:00:01", chamber="7", value="1") -> str:
    return ",".join([time, chamber, *["1"] * 8, value])


# All of these lines, including the malformed ones, are synthetic test data.
LINES_BY_OUTCOME = {
    "skipped": ["", "  ", "TIMESTAMP", " TIMESTAMP ,ChamberID"],
    "bad_shape": ["\t", "x" * 50_000, line() + ",", line()[:-2], line() + line()],
    "bad_time": [
        line(time)
        for time in (
            *(
                "",
                "timestamp",
                "2023-02-29 00:00:00",
                "2024-06-01 24:00:00",
                "2024-06-01 00:00:60",
            ),
            *(
                "2024-6-1 00:00:00",
                "2024-06-01 00:00:00.1234567",
                "2024-06-01 00:00:00Z",
            ),
            *("2024-06-01 00:00:00.", "２０２４-06-01 00:00:00"),
        )
    ],
    "bad_chamber": [
        line(chamber=text) for text in ("", "7.5", "7.00", "-7", "1" * 19, "٧", "7\t")
    ],
    "bad_value": [
        line(value=text)
        for text in ("inf", "Infinity", "1d", "0x1", "-", ".", "1e", "1 2", "1\n")
    ],
    "accepted": [
        *(line(value=text) for text in ("", "  ", " nAn ", "-1.5E+3", "+.5", "5.")),
        line(" 2024-02-29T23:59:59.999999 ", "9" * 18 + ".0"),
    ],
}


def test_validation_assigns_first_matching_outcome_to_each_line(spark):
    expected = {
        text: outcome for outcome, texts in LINES_BY_OUTCOME.items() for text in texts
    }
    rows = [
        {"file_id": 1, "line_no": n, "line_text": text}
        for n, text in enumerate(expected)
    ]
    validated_df = validate_lines(make_df(spark, rows * 2, "logger_lines"))
    assert sorted(validated_df.select("line_text", "outcome").collect()) == sorted(
        expected.items()
    )

    accepted_rows = collect_records(
        parse_accepted_readings(validated_df).orderBy("line_no")
    )
    assert (
        str([row["ps01"] for row in accepted_rows])
        == "[None, None, nan, -1500.0, 0.5, 5.0, 1.0]"
    )
    assert (accepted_rows[0]["reading_time"], accepted_rows[-1]["chamber_id"]) == (
        time_at(1),
        10**18 - 1,
    )


def test_preserves_line_numbers_across_file_splits(spark, tmp_path):
    (tmp_path / "north").mkdir()
    for name in ("a.dat", "north/a + b.dat"):
        (tmp_path / name).write_text("".join(f"{name} {n}\r\n" for n in range(1, 401)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        rows = collect_records(read_logger_files(spark, str(tmp_path)))
    assert len(rows) == 800 and len({row["file_id"] for row in rows}) == 2
    assert all(
        row["line_text"] == f"{row['file_name']} {row['line_no']}" for row in rows
    )

"""End-to-end CLI tests covering arguments, output files and printed totals."""

import duckdb
import pyarrow.parquet as pq
import pytest

from lidwise import cli
from lidwise.plans.ingest.loading import LOGGER_READINGS, QUARANTINE
from lidwise.schemas import MEASUREMENT_COLUMNS
from lidwise.streaming.events import FINISHED_PERIODS
from tests.support import make_arrow_table, make_two_chamber_readings, write_trial


@pytest.fixture
def lidwise(spark, capsys, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda master, settings: spark)

    def run_cli(*args) -> tuple[int, str]:
        exit_code = cli.main(list(map(str, args)))
        return exit_code, "".join(capsys.readouterr())

    return run_cli


def database(path, columns: str = "*"):
    with duckdb.connect(str(path)) as connection:
        connection.register(
            "logged", make_arrow_table("readings", make_two_chamber_readings())
        )
        connection.execute(f"CREATE TABLE raw AS SELECT {columns} FROM logged")
    return path


def test_extract_from_database(lidwise, tmp_path):
    path = database(tmp_path / "field.duckdb")
    output = tmp_path / "out"
    exit_code, captured = lidwise(
        "extract", "--database", path, "--table", "raw", "--output", output
    )
    assert exit_code == 0 and "4 sessions, 45 rows, 2 chambers" in captured
    assert len(list(output.rglob("*.xlsx"))) == 7

    assert lidwise("verify", "--output", output) == (
        0,
        "All 15 files are as they were exported\n",
    )
    (output / "session_summary.xlsx").unlink()
    exit_code, captured = lidwise("verify", "--output", output)
    assert (
        exit_code == 1
        and "1 of 15 files" in captured
        and "session_summary.xlsx" in captured
    )


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        ("* EXCLUDE (ps01)", "Missing columns: ps01"),
        ("* REPLACE ('noon' AS reading_time)", "Malformed time in reading_time: noon"),
        ("* REPLACE (1.5 AS chamber_id)", "Not a whole number in chamber_id: 1.5"),
    ],
)
def test_invalid_database_reports_error_and_writes_nothing(
    lidwise, tmp_path, columns, message
):
    path = database(tmp_path / "field.duckdb", columns)
    output = tmp_path / "out"
    exit_code, captured = lidwise(
        "extract", "--database", path, "--table", "raw", "--output", output
    )
    assert exit_code == 1 and message in captured and not output.exists()


def test_lookup_reads_from_database_and_imported_parquet(lidwise, tmp_path):
    path = database(tmp_path / "field.duckdb")
    output = tmp_path / "out"
    exit_code, captured = lidwise("import", "--database", path, "--output", output)
    assert exit_code == 0 and "h2o_li7820" in captured
    for source in (
        ["--database", path, "--table", "raw"],
        ["--readings", output / "raw.parquet"],
    ):
        exit_code, captured = lidwise(
            "lookup", 2, "2024-06-01T00:00:03", "2024-06-01T00:00:07", *source
        )
        assert exit_code == 0 and captured.count("2024-06-01") == 5


def test_load_ingests_logger_files_and_quarantines_malformed_lines(
    lidwise, tmp_path, store
):
    lines = [
        ",".join(str(row[name]) for name in MEASUREMENT_COLUMNS)
        for row in make_two_chamber_readings()
    ]
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    # The last line is deliberately truncated.
    (log_dir / "june.dat").write_text("\n".join([*lines, "2024-06-01 00:0"]))
    exit_code, captured = lidwise(
        "load", "--logger-files", log_dir, "--store", store.folder.uri
    )
    assert exit_code == 0 and "june.dat" in captured
    assert store.read(LOGGER_READINGS).count() == 60
    rejected_df = store.read(QUARANTINE).select("file_name", "line_no", "reason")
    assert rejected_df.collect() == [("june.dat", 61, "bad_shape")]


def test_run_saves_query_result(lidwise, tmp_path):
    data_dir = write_trial(tmp_path, readings=make_two_chamber_readings())
    exit_code, _ = lidwise(
        "run", "active_periods", "--tables", data_dir, "--save", tmp_path / "result"
    )
    assert exit_code == 0 and pq.read_table(tmp_path / "result").num_rows == 4


def test_stream_processes_available_data_and_stops(lidwise, tmp_path, store):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    pq.write_table(
        make_arrow_table("readings", make_two_chamber_readings()),
        input_dir / "1.parquet",
    )
    exit_code, _ = lidwise(
        "stream", "active_periods", "--inbox", input_dir, "--store", store.folder.uri
    )
    assert exit_code == 0 and store.read(FINISHED_PERIODS).count() == 3
    exit_code, captured = lidwise(
        "table", "finished_periods", "--store", store.folder.uri, "--compact"
    )
    assert exit_code == 0 and captured.count("2024-06-01") == 6


def test_list_describes_every_query(lidwise):
    exit_code, captured = lidwise("list")
    assert exit_code == 0 and len(captured.splitlines()) == len(cli.QUERIES) > 80

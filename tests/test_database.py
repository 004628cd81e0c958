"""Tests for splitting, reading and importing the tables and views of a DuckDB file."""

import os
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb
import pytest

from lidwise.plans.ingest.importing import profile_columns, import_database
from lidwise.schemas import MEASUREMENT_COLUMNS
from lidwise.sources.database import Database, load_database_readings
from tests.support import (
    assert_tables_equal,
    make_df,
    collect_records,
    make_two_chamber_readings,
)

CREATE_TABLES_SQL = """
    CREATE TABLE "Raw Rows" AS
        SELECT n, if(n % 2 = 0, NULL, n % 7 - 3) AS rowid FROM range(100) AS t(n);
    CREATE TABLE plain AS SELECT n, n % 5 AS c0 FROM range(60) AS t(n);
    DELETE FROM plain WHERE n BETWEEN 10 AND 29;
    CREATE TABLE unused (n BIGINT);
    CREATE SCHEMA north;
    CREATE TABLE north.twin AS FROM range(9);
    CREATE TABLE north.apart AS FROM range(9);
    CREATE TABLE twin AS FROM range(30);
    CREATE TABLE codes AS SELECT unnest([1, 1, 3, 8, NULL]) AS c0, unnest([7, 8, 9, 50, 51]) AS m;
    CREATE TYPE regime AS ENUM ('wet', 'dry');
    CREATE MACRO doubled(x) AS 2 * x;
    CREATE TABLE sites (site BIGINT PRIMARY KEY, water regime);
    INSERT INTO sites VALUES (0, 'wet'), (1, 'dry');
    CREATE TABLE "a.visits" (n BIGINT, site BIGINT REFERENCES sites, later BIGINT AS (n + 1));
    INSERT INTO "a.visits" SELECT n, n % 2 FROM range(40) AS t(n);
"""
# Maps each view definition to whether it can be split on its base tables.
VIEWS = {
    """SELECT n + 1 AS n, rowid FROM "Raw Rows" WHERE n % 3 > 0""": True,
    """FROM "Raw Rows" UNION ALL FROM plain UNION ALL FROM "Raw Rows" ORDER BY 1""": True,
    "SELECT unnest([n, -n]) FROM view_0": True,
    "FROM plain UNION ALL FROM field.main.plain": True,
    "SELECT DISTINCT c0 FROM plain": False,
    "SELECT c0 FROM plain UNION SELECT c0 FROM plain": False,
    "SELECT c0, count(*) FROM plain GROUP BY c0": False,
    "SELECT n, row_number() OVER (ORDER BY n) FROM plain": False,
    "FROM plain ORDER BY n LIMIT 25": False,
    "FROM plain WHERE n > (SELECT max(n) - 40 FROM plain)": False,
    """FROM plain JOIN "Raw Rows" USING (n)""": False,
    "SELECT n FROM plain UNION ALL SELECT 7": False,
    "SELECT n FROM plain UNION ALL FROM range(3)": False,
    "SELECT rowid AS place FROM plain": False,
    "FROM twin UNION ALL FROM north.twin": True,
    "SELECT n FROM plain UNION ALL FROM north.apart": True,
    """SELECT doubled(later), water FROM sites JOIN "a.visits" USING (site)""": True,
    **{
        f"FROM plain {join_type} JOIN codes USING (c0)": True
        for join_type in ("", "LEFT", "SEMI", "ANTI")
    },
    "FROM codes RIGHT JOIN plain USING (c0)": True,
    "FROM plain ASOF JOIN codes ON n >= m": True,
    "FROM plain JOIN codes ON n BETWEEN m AND m + 1": True,
    "FROM plain WHERE c0 NOT IN (SELECT c0 FROM codes WHERE m < 51)": True,
    "FROM plain JOIN (SELECT c0, sum(m) FROM codes GROUP BY c0) USING (c0)": True,
    **{
        f"FROM plain {join_type} JOIN codes USING (c0)": False
        for join_type in ("RIGHT", "FULL")
    },
    "WITH a AS (FROM plain), b AS (FROM codes) FROM b JOIN a USING (c0)": True,
    "WITH a AS (FROM plain) FROM a JOIN a AS other USING (c0)": False,
    "SELECT c0 FROM plain EXCEPT ALL SELECT c0 FROM codes": False,
    "SELECT c0 FROM plain INTERSECT SELECT c0 FROM codes": False,
    "FROM codes ANTI JOIN plain USING (c0)": False,
    "FROM codes ASOF JOIN plain ON m >= n": False,
    "FROM plain POSITIONAL JOIN codes": False,
    "FROM codes JOIN codes AS other USING (c0)": False,
    "SELECT m FROM plain JOIN codes USING (c0) UNION ALL SELECT m FROM codes": False,
    "FROM plain JOIN (FROM codes LIMIT 2) USING (c0)": False,
}


def create_database_file(directory, statements: str) -> str:
    with duckdb.connect(str(directory / "field.duckdb")) as connection:
        connection.execute(statements)
    return str(directory / "field.duckdb")


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory) -> Database:
    views = (f"CREATE VIEW view_{n} AS {query};" for n, query in enumerate(VIEWS))
    return Database(
        spark,
        create_database_file(
            tmp_path_factory.mktemp("db"), CREATE_TABLES_SQL + "".join(views)
        ),
        9,
    )


def read_source_rows(path: str, source: str, setup=()) -> list[str]:
    with duckdb.connect(path, read_only=True) as connection:
        for statement in setup:
            connection.execute(statement)
        return list(map(repr, connection.sql(f"FROM {source}").fetchall()))


@pytest.mark.parametrize(
    ("name", "can_be_cut"),
    [
        *{
            "raw rows": True,
            "main.plain": True,
            "north.twin": True,
            "unused": False,
        }.items(),
        *((f"view_{n}", can_be_cut) for n, can_be_cut in enumerate(VIEWS.values())),
    ],
)
def test_relation_splits_contain_each_row_exactly_once(database, name, can_be_cut):
    relation = database.relation(name)
    rows_by_split = [
        read_source_rows(database.path, s.source, s.setup)
        for s in database.splits(relation)
    ]
    assert sorted(sum(rows_by_split, [])) == sorted(
        read_source_rows(database.path, relation.sql)
    )
    assert (len(rows_by_split) > 1) == can_be_cut
    assert not can_be_cut or max(map(len, rows_by_split)) <= 2 * database.rows_per_task


def test_unrelated_broken_view_does_not_prevent_splitting(spark, tmp_path):
    statements = """CREATE TABLE t AS FROM range(40); CREATE INDEX by_range ON t (range);
        CREATE TABLE gone (n INT); CREATE VIEW broken AS FROM gone; DROP TABLE gone;
        CREATE VIEW sound AS FROM t"""
    database = Database(spark, create_database_file(tmp_path, statements), 9)
    splits = database.splits(database.relation("sound"))
    assert len(splits) > 1
    assert (
        sum(
            len(read_source_rows(database.path, split.source, split.setup))
            for split in splits
        )
        == 40
    )


def test_user_rowid_column_drops_no_rows_and_row_count_mismatch_raises(
    spark, tmp_path, monkeypatch
):
    readings = make_df(spark, make_two_chamber_readings())
    path = str(tmp_path / "field.duckdb")
    with duckdb.connect(path) as connection:
        connection.register("logged", readings.toArrow())
        rowid_expr = (
            "if(chamber_status = 0, NULL, second(reading_time) % 3 - 1) AS RowID"
        )
        connection.execute(f"CREATE TABLE raw AS SELECT *, {rowid_expr} FROM logged")
        connection.execute("CREATE VIEW twice AS FROM raw UNION ALL FROM raw")
    for name, expected in [("raw", readings), ("twice", readings.union(readings))]:
        assert_tables_equal(
            load_database_readings(spark, path, name),
            expected.select(*MEASUREMENT_COLUMNS),
        )

    monkeypatch.setattr(
        Database, "splits", lambda *args, original=Database.splits: original(*args)[1:]
    )
    with pytest.raises(ValueError, match=r"Read \d+ rows of raw, but .* counts 60"):
        load_database_readings(spark, path, "raw")
    with pytest.raises(ValueError, match="counts 60"):
        import_database(spark, path, str(tmp_path / "copies"))
    assert os.listdir(tmp_path / "copies") == []


def test_import_preserves_column_names_order_types_and_values(spark, tmp_path):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    columns = {
        "a b.c`d": ("1::TINYINT", "tinyint", 1),
        "Größe": ("4000000000::UINTEGER", "bigint", 4_000_000_000),
        "huge": (f"{10**30}::HUGEINT", "decimal(38,0)", 10**30),
        "price": ("1.25::DECIMAL(5, 2)", "decimal(5,2)", Decimal("1.25")),
        "single": ("0.5::FLOAT", "float", 0.5),
        "flag": ("true", "boolean", True),
        "day": ("DATE '2024-03-10'", "date", date(2024, 3, 10)),
        "clock": (f"TIMESTAMP_NS '{timestamp}'", "timestamp_ntz", timestamp),
        "zoned": (
            f"TIMESTAMPTZ '{timestamp}+00'",
            "timestamp",
            timestamp.replace(tzinfo=timezone.utc),
        ),
        "bytes": ("'ab'::BLOB", "binary", b"ab"),
        "choice": ("'wet'::ENUM('wet', 'dry')", "string", "wet"),
        "hour": ("TIME '10:30'", "string", "10:30:00"),
        "nested": (
            "{'x y': [1::UTINYINT]}",
            "struct<x y:array<smallint>>",
            {"x y": [1]},
        ),
        "pairs": ("MAP {'k': 2}", "map<string,int>", [("k", 2)]),
    }
    select_list = ", ".join(
        f'{sql} AS "{name}"' for name, (sql, _, _) in columns.items()
    )
    path = create_database_file(
        tmp_path, f'CREATE TABLE "_all: types/[1]" AS SELECT {select_list}'
    )
    original_bytes = (tmp_path / "field.duckdb").read_bytes()
    output = tmp_path / "new [2]"

    imported_tables = import_database(spark, path, str(output))

    assert (tmp_path / "field.duckdb").read_bytes() == original_bytes
    assert os.listdir(output) == ["%5Fall%3A types%2F%5B1%5D.parquet"]
    with pytest.raises(FileExistsError, match="already has"):
        import_database(spark, path, str(output))
    create_database_file(tmp_path, 'DROP TABLE "_all: types/[1]"')
    [imported_df] = imported_tables.values()
    assert imported_df.dtypes == [
        (name, dtype) for name, (_, dtype, _) in columns.items()
    ]
    assert collect_records(imported_df) == [
        {name: value for name, (_, _, value) in columns.items()}
    ]
    assert [
        row[1:]
        for row in profile_columns(spark, imported_tables).sort("column_no").collect()
    ] == [(name, column_no, 1, 0, 1) for column_no, name in enumerate(columns, 1)]
    assert profile_columns(spark, import_database(spark, path, str(output))).isEmpty()


def test_profile_handles_special_floats_and_empty_relations(spark, tmp_path):
    floats_expr = "unnest(['0', '-0', 'nan', '-nan', NULL, '1', '1'])::DOUBLE AS x"
    statements = f"""CREATE TABLE t AS SELECT {floats_expr}; CREATE SCHEMA s;
        CREATE VIEW s."No Rows" AS FROM t WHERE x = 5"""
    imported_tables = import_database(
        spark, create_database_file(tmp_path, statements), str(tmp_path)
    )
    assert sorted(profile_columns(spark, imported_tables).collect()) == [
        ("s.No Rows", "x", 1, 0, 0, 0),
        ("t", "x", 1, 7, 1, 3),
    ]

"""Small synthetic corpora for the tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names of the operators' output and intermediate columns, plus two names that need quoting.
COLLIDING_COLUMNS = (
    """row_key result KEPT n_words removed_spans kept_bytes axis0 load tie position run
    number shard slot curve_index epoch size name mix_shard licenses words score bits_per_byte item
    n_tokens leaks secrets path probability fingerprint component_id copy kept_key a.b a`b
    """.split()
)


def generate_text(seed: int, word_count: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi su te ra no vi zé ßo an ber".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(word_count)
    )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_document(doc_id: int | None, text: str | None, **overrides) -> dict:
    defaults = {"lang": "en", "source": "web", "n_chars": len(text or "")}
    return {"doc_id": doc_id, "text": text} | defaults | overrides


def make_edge_case_rows() -> list[dict]:
    """Return rows with nulls in each column, empty and very long texts, and duplicate rows and ids."""
    return [
        make_document(9001, None, n_chars=None),
        make_document(9002, "", lang=None),
        make_document(9003, " \t\r\n\x0b\x0c", source=None),
        make_document(9004, "Éa b \x00 \x1c İ \u212a 数据 😀 x\r\ny"),
        make_document(9005, generate_text(9005, 30_000)),
        make_document(9006, generate_text(9006, 80)),
        make_document(9006, generate_text(9006, 80)),
        make_document(9007, generate_text(9007, 70)),
        make_document(9007, generate_text(9008, 90)),
        make_document(None, generate_text(9009, 60)),
        make_document(None, generate_text(9010, 65)),
        make_document(None, None, lang=None, source=None, n_chars=None),
    ]


def make_corpus_df(
    spark: SparkSession, rows: list[dict], add_collisions: bool = True
) -> DataFrame:
    docs = spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).repartition(3)
    return (
        docs.withColumns({name: F.lit("mine") for name in COLLIDING_COLUMNS})
        if add_collisions
        else docs
    )


def collect_and_check_rows(df: DataFrame, input_rows: list[dict]) -> list[dict]:
    """Collect an operator's output and assert that input rows and passthrough columns are intact."""
    output_rows = df.toArrow().to_pylist()
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert sorted(
        repr([row[name] for name in SCHEMA.names]) for row in output_rows
    ) == sorted(repr([row[name] for name in SCHEMA.names]) for row in input_rows)
    assert all(
        row["row_key"] == row["a.b"] == row["position"] == "mine" for row in output_rows
    )
    return output_rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

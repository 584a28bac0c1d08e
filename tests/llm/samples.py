"""Small synthetic documents and shared helpers for the tests."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from courtform.operators.frames import create_local_df

# Output and intermediate column names used by the operators, plus one that needs quoting.
CLASHING_COLUMN_NAMES = (
    "row_key",
    "size",
    "shard",
    "slot",
    "kept",
    "place",
    "nearest",
    "score",
    "found",
    "spans",
    "candidate",
    "counted",
    "n_tokens",
    "length",
    "start",
    "words",
    "item_id",
    "lines",
    "a.b c",
    "weight",
    "rank",
    "serial",
    "features",
    "phrase",
    "marks",
    "n_words",
    "removed",
    "key",
)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema))


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_COLUMN_NAMES))


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, duplicates and ID collisions."""
    return [
        (901, None),
        (902, ""),
        (903, " \n\t "),
        (904, "?!"),
        (None, random_text(901, 30)),
        (None, random_text(902, 30)),
        (905, random_text(903, 30)),
        (905, random_text(903, 30)),
        (906, random_text(904, 30)),
        (906, random_text(905, 30)),
        (907, random_text(906, 60_000)),
        (908, "z" * 200_000),
        (-(2**63), "Größe 東京 🙂 naïve"),
    ]


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the documents and benchmark tables in `data_dir`."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("EvalPython|InPandas|InArrow", get_physical_plan(df)))

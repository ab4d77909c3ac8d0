"""Test data and helpers. All texts, names and credentials in these tests are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.runtime import create_small_df

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "row document score count word words ids length start end spans blocks fingerprint root leader "
    "term position id places label draw number offset file _salt _hot _part a.b"
).split() + ["two words"]

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, "ÉTÉ Straße İ 歌 \U0001f3b5 é x   y\x00z\x1c  it's\r\n<|endoftext|>  <b"),
    (6, "a repeated row of some words"),
    (6, "a repeated row of some words"),
    (7, "same id"),
    (7, "but another text"),
    (None, "a row without an id"),
    (None, None),
    (-(2**62), "a repeated row of some words"),
    (2**62, " ".join(f"Long{i % 977}" for i in range(60_000))),
    (8, "x" * 20_000),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a three-partition DataFrame with ``doc_id``, ``text``, any ``extra_schema`` columns and ``CONFLICTING_COLUMNS``."""
    df = create_small_df(
        spark, rows, f"doc_id bigint, text string{extra_schema and ', ' + extra_schema}"
    ).repartition(3)
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def random_text(seed: int, n_words: int, letters: str = "etaoinshrdlu") -> str:
    """Generate ``n_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def has_python_operator(frame: DataFrame) -> bool:
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "InArrow", "ExistingRDD"))

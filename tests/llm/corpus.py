"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block bucket bytes copies count digest draw feature first found ids kept key kind label lang_pred lines "
    "n_words origin part peers rank score size spans variant word words"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Outer spaces,\r\nand\x0bother\x0cgaps.\n",
    "no break and\x85next\x1cline here",
    "ÉCOLE École école İstanbul ΟΔΟΣ straße",
    "́ starts with a mark, 日本語のテキスト 🙂🙂",
    "it's we'll 'S 1234 5.6e7 <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> nul\x00byte",
    "123 456 !!! ???",
    "x" * 3000,
    "again " * 500,
]

# These two texts collide under Spark's 32-bit hash.
HASH_COLLISION_TEXTS = (
    "c5aa48e6ffdc1b3fb37d7150d7892345decf128b02a8274b0f531dc4420f62d3",
    "0e0d244cdac984978ff00fc5af9c7377b70be82d51eb626be89e7c3adb678d06",
)


def generate_vocabulary(
    size: int, seed: int = 0, letters: str = "abcdefghilmnoprstué"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(size)]


def generate_text(
    num_words: int, seed: int, vocabulary: list[str] = generate_vocabulary(3000)
) -> str:
    return " ".join(random.Random(seed).choices(vocabulary, k=num_words))


def make_edge_case_rows(*texts: str | None) -> list[tuple[int | None, str | None]]:
    """Return ``texts`` with ids from 100, plus edge-case texts and ids, a very long text and duplicate rows."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(texts, 100),
        (50, generate_text(60_000, 50)),
        (51, generate_text(40, 51)),
        (51, generate_text(40, 51)),
        (51, generate_text(40, 52)),
        (52, HASH_COLLISION_TEXTS[0]),
        *((53, text) for text in HASH_COLLISION_TEXTS),
        (None, generate_text(40, 53)),
        (None, generate_text(40, 54)),
        (None, None),
        (-(2**63), generate_text(40, 55)),
        (2**63 - 1, generate_text(40, 55)),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding columns with conflicting names."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(["text", "lang", "source"], pa.string())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or ["*"]).collect()
    return Counter(map(tuple, rows))


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_duckdb_query(data_dir: str, query: str) -> Counter:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return Counter(connection.sql(query).fetchall())

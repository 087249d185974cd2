"""Small test corpora and related helpers. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "one two",
    "ÄÖ äö 語 😀",
    "a\u00a0b\u2003c\x1cd\x00e",
    "12 34 !?",
)

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "key",
    "key_",
    "spans",
    "fields",
    "start",
    "end",
    "owner",
    "digest",
    "node",
    "count",
    "leaf",
    "lot",
    "path",
    "tokens",
    "doc",
    "page",
    "added",
    "label",
    "rest",
    "_salt",
    "epoch_",
)


def prose(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne su ra te vo än ço"
) -> list[str]:
    """Generate random words of one to four syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = prose(rng, rng.randint(0, 1))
    return words


def generate_repetitive_texts(seed: int) -> list[str | None]:
    """Generate exact and near duplicates, excerpts, periodic texts and edge cases; a third share one passage."""
    rng = random.Random(seed)
    shared_passage = prose(rng, 45)
    originals = [prose(rng, rng.randint(1, 150)) for _ in range(30)]
    word_lists = [
        prose(rng, rng.randint(0, 30)) + shared_passage + prose(rng, rng.randint(0, 30))
        for _ in range(45)
    ]
    word_lists += [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 3))
        for _ in range(30)
    ]
    word_lists += [
        prose(rng, 5) + rng.choice(originals)[3 : rng.randint(15, 50)] + prose(rng, 5)
        for _ in range(15)
    ]
    word_lists += [
        *originals,
        ["ab"] * 300,
        ["c" * 201],
        ["d" * 200],
        ["e" * 3000],
        prose(rng, 7) * 30,
        prose(rng, 40) * 2,
    ]
    texts = [
        rng.choice([" ", " ", " ", "\n "]).join(words) for words in word_lists
    ] + list(EDGE_CASE_TEXTS)
    rng.shuffle(texts)
    return texts


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id`` and ``text`` columns."""
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal columns, each set to its own name."""
    return df.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


def assert_colliding_columns_preserved(rows: list) -> None:
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def to_utf8_array(texts: Iterable[str]) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


def stored(data_dir: str, table: str = "documents") -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the documents in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        result = conn.sql(sql)
        return result.columns, result.fetchall()

"""Synthetic documents and pure-Python reference implementations for the corpus tests."""

import random
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwatch.sources.literals import create_local_df

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = [
    "row",
    "kept",
    "group",
    "maybe",
    "text_hash",
    "words",
    "size",
    "length",
    "node",
    "_block",
    "odd.name",
]


def generate_text(seed: int, num_words: int, vocabulary: int = 50_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def mutate_text(text: str, num_changes: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_changes):
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "One"),
    (
        9005,
        "ÉCOLE École école İı ΣΑΣ 中文 😀 a\x00b no\u00a0break e\u0301 <|endoftext|> it's \x1c",
    ),
    (9006, "a repeated row of seven small words"),
    (9006, "a repeated row of seven small words"),
    (9006, "another text under that same id"),
    (None, "a row without any id at all"),
    (None, None),
    (-9007, generate_text(9007, 60_000)),
    (9008, "z" * 3000),
]


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit(name).alias(name) for name in COLLIDING_COLUMNS])


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a (`doc_id`, `text`) DataFrame with the colliding columns, each set to its own name."""
    return with_colliding_columns(create_df(spark, rows, "doc_id long, text string"))


def append_colliding_values(rows: Iterable[Sequence]) -> list[tuple]:
    return [(*row, *COLLIDING_COLUMNS) for row in rows]


def read_sample_rows(sample_dir: Path) -> list[tuple]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(sample_dir / "documents.parquet").to_pylist()
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP))


def compute_shingles(words: Sequence[str]) -> frozenset:
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    )


def min_non_null_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def find_connected_components(sets: Sequence[frozenset]) -> list[int]:
    """Return a component label per set, linking overlapping pairs with Jaccard similarity >= 0.75."""
    inverted_index = defaultdict(list)
    parent = list(range(len(sets)))
    for set_id, shingles in enumerate(sets):
        for shingle in shingles:
            inverted_index[shingle].append(set_id)

    def find_root(set_id: int) -> int:
        while parent[set_id] != set_id:
            set_id = parent[set_id]
        return set_id

    for a, b in {
        pair
        for set_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(set_ids, 2)
    }:
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            min_root, max_root = sorted([find_root(a), find_root(b)])
            parent[max_root] = min_root
    return [find_root(set_id) for set_id in range(len(sets))]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

"""Synthetic documents and brute-force reference implementations for testing the corpus operators."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import DataFrameBuilder

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id row root group key size count changed kept score votes start end sketch digest part text_hash".split()

_SYLLABLES = "an ber co da el fi go hu in jo ka lu mé no or pi".split()
_VOCABULARY = [
    "".join(random.Random(word_id).choices(_SYLLABLES, k=1 + word_id % 4))
    for word_id in range(3000)
]
_FREQUENCIES = [1 / (5 + rank) for rank in range(len(_VOCABULARY))]


def prose(seed: int, num_words: int = 120) -> str:
    return " ".join(random.Random(seed).choices(_VOCABULARY, _FREQUENCIES, k=num_words))


def make_corrupted_text(seed: int) -> str:
    """Generate text corrupted with symbols, uppercasing or a repeated phrase."""
    text = prose(seed)
    return [
        text.replace(" ", "### "),
        text.upper().replace(" ", "!! "),
        f"{prose(seed, 2)} " * 60,
    ][seed % 3]


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace `num_replacements` randomly chosen words in `text` with new tokens."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def tokenize(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def documents(build: DataFrameBuilder, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    records = [
        (doc_id, text, "en", *(source or ["web"]), len(text or ""))
        for doc_id, text, *source in rows
    ]
    return build.table(
        records, "doc_id long, text string, lang string, source string, n_chars long"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Prepend columns whose names collide with the operators' internal columns."""
    return df.select(*(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS), "*")


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "labels"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def get_query_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out

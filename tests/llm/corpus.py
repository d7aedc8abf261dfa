"""Small test corpora and shared helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    " Leading, trailing and  double   spaces \n",
    "no break spaces \x00 and \x1f controls",
    "İstanbul ΣΑΣ Straße é ́alone ﬁ 日本語のテキスト 🙂 ▁marks▁",
    "12345 67 ... !!",
    "x" * 70_000,
    "again " * 3000,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "size shard slot byte_offset _key _range _position _result _id _text_key _starts _serial serial"
    " count rank group block score ids offset sequence_id component_id kept digest n_words folder"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return words_of((text or "").translate(lowercase_table))


def generate_random_text(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMNS})


def assert_preserves_other_columns(result: DataFrame, *replaced_cols: str) -> None:
    preserved_cols = [name for name in CONFLICTING_COLUMNS if name not in replaced_cols]
    assert len(result.columns) == len(set(result.columns))
    assert set(result.select(preserved_cols).first()) == {"theirs"}


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {vertex: {vertex} for vertex in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {vertex: min(members) for vertex, members in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan, excluding the AQE initial plan section."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )

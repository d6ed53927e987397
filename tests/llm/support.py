"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from tests.support import make_df

_SYLLABLES = "ka lo mi ne su ta ri vo ché ün pa do".split()
_STOP_WORDS = "the of and to in is".split()
_VECTOR = pa.list_(pa.float32())

# Null, empty and whitespace-only text, control characters, non-ASCII text and extreme repetition.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "a\x00b \x00 \x1f \x7f",
    "ÉCOLE école İstanbul no break 漢字 🙂",
    "word " * 400,
    "z" * 3_000,
]


def prose(rng: random.Random, num_words: int) -> str:
    """Generate multi-line text made of sentences of random synthetic words."""
    parts = []
    for position in range(1, num_words + 1):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.25 else synthetic_word
        parts.append(
            word
            + (".\n" if position % 36 == 0 else ". " if position % 12 == 0 else " ")
        )
    return "".join(parts).rstrip(". \n") + "."


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    """Create a documents DataFrame with multiple partitions."""
    return make_df(spark, "doc_id long, text string", texts.items())


def assign_random_ids(
    rng: random.Random, texts: list[str | None]
) -> dict[int, str | None]:
    """Key the texts by unique random IDs, including negative IDs and IDs beyond 32 bits."""
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def utf8(text: str | None) -> bytes:
    """Encode ``text`` as UTF-8, treating null as an empty string."""
    return (text or "").encode()


def write_corpus(
    output_dir: Path, docs: list[tuple], items: list[tuple], extra_columns: str = ""
) -> str:
    """Write (id, text) rows as ``documents``, ``pages``, ``embeddings`` and ``benchmark`` tables.

    Each space-separated name in ``extra_columns`` adds a column whose value is the column name.
    """
    pages = [
        (key, None, text and f"<article><p>{text}</article>") for key, text in docs
    ]
    vectors = [
        (key, "label", [len(text), text.count("a")] if text else None)
        for key, text in docs
    ]
    tables = {
        "documents": ("doc_id text", docs),
        "pages": ("page_id url html", pages),
        "embeddings": ("vec_id label embedding", vectors),
        "benchmark": ("item_id text", items),
    }
    output_dir.mkdir(exist_ok=True)
    for name, (columns, rows) in tables.items():
        key, *value_columns = column_names = f"{columns} {extra_columns}".split()
        types = {
            column: _VECTOR if column == "embedding" else pa.string()
            for column in value_columns
        }
        schema = pa.schema({key: pa.int64()} | types)
        records = [
            dict(zip(column_names, (*row, *extra_columns.split()))) for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)

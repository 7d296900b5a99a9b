"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from defect_curves.llm.corpus import SCHEMAS

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé wö ñi".split()
_STOP_WORDS = "the of and to in is that for".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "one two three",
    "a a a a",
    "Ünïcödé ΟΔΥΣΣΕΥΣ İstanbul é J̌ ǅ ﬁ ½ ² ٣ 漢字かな 👩‍👩‍👧 \U0001d400",
    "no\xa0break\x85next line　wide\x1cfile\x1f\x00nul​zero﻿",
    "it's I'LL we've don't!'s ''s '",
    "line\nline\n\n \nline\r\nline\r\n",
    "x" * 5000,
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    ids n_tokens decoded digest node parent class_id kept votes n_words posterior score predicted
    label row owner findings spans license licenses dice start length offset width piece payload
    content fingerprint document count _salt
""".split()


def prose(seed: int, words: int = 200) -> str:
    """Generate deterministic sentences of synthetic words, with a line break every 60 words."""
    rng, parts = random.Random(seed), []
    for position in range(1, words + 1):
        content_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.3 else content_word
        parts.append(
            word
            + (".\n" if position % 60 == 0 else ". " if position % 12 == 0 else " ")
        )
    return "".join(parts).strip()


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced by new ones."""
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), num_replacements):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    """Build a `documents` DataFrame, with sequential IDs from 0 unless `ids` is given."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, "en", "site", None if text is None else len(text))
        for doc_id, text in zip(ids, texts, strict=True)
    ]
    return table(spark, rows, SCHEMAS["documents"])


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a local DataFrame via Arrow, so that reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)

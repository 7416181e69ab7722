"""Builders for small test corpora. All texts are synthetic."""

import os
import random
import re
import string
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from marketframe.llm.tables import CORPUS_TABLE_SCHEMAS
from marketframe.llm.tokenizing import DEFAULT_VOCABULARY
from marketframe.sources.tables import table_path
from tests.building import table

_SYLLABLES = "ka lo mi ne ru sa ti vo wen dor é ñu".split()
_ASCII_LOWERCASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Output and intermediate column names used by the operators, plus two that need quoting.
CLASHING_NAMES = """row rank node root bucket size draw slot stream position weight start length offset kept measures
    spans held_out score words signature fingerprint token_ids arrival repeat count _salt a.b x`y""".split()


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words, up to three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def replace_random_words(text: str, seed: int, n_edits: int = 1) -> str:
    """Replace ``n_edits`` randomly chosen words with random strings."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = "".join(rng.choices(string.ascii_lowercase, k=7))
    return " ".join(words)


# Covers null and extreme IDs; null, empty, blank and very long texts; unusual characters; duplicate texts and rows.
EDGE_CASE_ROWS = [
    (None, prose(1)),
    (-(2**63), prose(2)),
    (-3, None),
    (0, ""),
    (1, " \t\r\n\x0b\x0c "),
    (2, "One"),
    (3, "Éa b  c\x1cd \x00 😀😀\u0085 <|endoftext|>  it's\r\n\r\nA b C"),
    (7, prose(3, 60_000)),
    (8, prose(4)),
    (8, prose(4)),
    (9, prose(4)),
    (10, "x" * 20_000),
    (2**63 - 1, prose(5)),
]


def documents(spark, rows) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows. Optional lang, source and n_chars default to null."""
    return table(spark, CORPUS_TABLE_SCHEMAS["documents"], rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def edge_case_documents(spark, extra_rows=()) -> DataFrame:
    return with_clashing_columns(documents(spark, [*EDGE_CASE_ROWS, *extra_rows]))


def read_sample_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            table_path(data_dir, name), columns=list(columns)
        ).to_pylist()
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as tuples, sorted with ``sort_rows``."""
    return sort_rows(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )


def sort_rows(rows) -> list[tuple]:
    """Sort tuples in ascending order, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        "[^ \t-\r]+", (text or "").translate(_ASCII_LOWERCASE if lower else {})
    )


def make_shingles(text: str | None, size: int) -> list[str]:
    words = split_words(text, lower=True)
    return [
        " ".join(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    ]


def min_component_ids(ids: list, has_edge) -> list:
    """Return the minimum non-null ID in each element's connected component, by checking all pairs of indices."""
    components = [{index} for index in range(len(ids))]
    for i in range(len(ids)):
        for j in range(i):
            if j not in components[i] and has_edge(i, j):
                merged = components[i] | components[j]
                for index in merged:
                    components[index] = merged
    return [
        min((ids[index] for index in component if ids[index] is not None), default=None)
        for component in components
    ]


def vocabulary_path(name: str = DEFAULT_VOCABULARY) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(vocabulary_path(name)))
    tokenizer.encode_special_tokens = True
    return tokenizer


def token_ids(
    text: str | None, eos_id: int, vocabulary: str = DEFAULT_VOCABULARY
) -> list[int]:
    """Tokenize the full text in a single call and append ``eos_id``."""
    return [
        *_tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]

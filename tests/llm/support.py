"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.queries import TABLES
from tests.support import make_df, collect_sorted_rows

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r",
    "word",
    "It's we're I'll they've he'd 'S '",
    "tabs\tand  double  spaces \n\n new paragraph\r\nend   ",
    "Ünïcödé café e\u0301 ΟΔΟΣ İstanbul ǅ ß 中文 😀👍🏽 ١٢٣",
    "no-break\u00a0 next\u2028 line\u3000\n\u0085 \u001c x \u200b y",
    "a<|endoftext|>b <|startoftext|>  <|endoftext|><|ENDOFTEXT|> <|endof",
    "null\0byte and </w> and ###!!! 12345 3.14",
    "aaaaaaaaaaaaaaaaaaaaaaa -------------------------------- ........",
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "KEY_",
        "place",
        "fields",
        "count",
        "value",
        "rank",
        "row",
        "words",
        "found",
        "group",
        "latest",
    ),
    *(
        "overlap",
        "learned",
        "marked",
        "address",
        "winner",
        "original",
        "_key_hash",
        "with.dot",
        "hit",
        "i",
    ),
    *(
        "n_words",
        "kept",
        "contaminated",
        "fingerprint",
        "component_id",
        "ids",
        "score",
        "n_tokens",
        "verdict",
    ),
)


def make_corpus(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with a single language and source, numbered from 0 unless `ids` is given."""
    rows = [
        (ids[i] if ids else i, text, "en", "web", len(text or ""))
        for i, text in enumerate(texts)
    ]
    return make_df(spark, TABLES["documents"], rows).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_column_by_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by `doc_id`."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def collect_doc_ids(df: DataFrame) -> list[int | None]:
    return [doc_id for (doc_id,) in collect_sorted_rows(df.select("doc_id"))]


def generate_text(rng: random.Random, n_words: int, syllables: int = 3) -> str:
    """Generate random pseudo-words, 12 per line."""
    syllable_pool = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(1, syllables)))
        for _ in range(n_words)
    )
    return "".join(
        word + ("\n" if i % 12 == 11 else " ") for i, word in enumerate(words)
    ).rstrip()

"""Helpers for generating synthetic text and small test DataFrames."""

import random
import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from scopesift.llm.tables import SCHEMAS
from scopesift.operators.relational import create_local_table

_FUNCTION_WORDS = {
    "en": "the of and to a in is that it for was on".split(),
    "de": "der die und in den von zu das mit sich des auf".split(),
}
_SYLLABLES = {
    "en": "th er on an re he ing ed nd ha at en es or ly".split(),
    "de": "sch ein ung ich ge be ver lich keit au ü ä ß ach te".split(),
}
# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "score label row removal repeats findings spans fingerprint leads n ids words _salt _word _bits a.b".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words. Texts with different seeds share no long word sequence."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        is_function_word = rng.random() < 0.35
        word = (
            rng.choice(_FUNCTION_WORDS[lang])
            if is_function_word
            else "".join(rng.choices(_SYLLABLES[lang], k=3))
        )
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + rng.choices(["", ",", "."], [17, 1, 2])[0])
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_table(spark, rows, SCHEMAS["documents"]).repartition(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of English documents with sequential IDs starting at 0."""
    return table(
        spark,
        [
            (doc_id, text, "en", "web", len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_table(spark, rows, "doc_id bigint, label int")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def unpack_token_ids(row: Row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()

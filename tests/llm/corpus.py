"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Syllables of three synthetic languages.
SYLLABLES = {
    "ka": "ka ri mo ta ne su ko hi".split(),
    "zü": "sch ung ver äch zü pf keit st".split(),
    "éo": "eau oi é ment que lle ç oux".split(),
}
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """salt salts group_size count row keep_id digit parent bucket label tile spans start end
    size key pos lines head position run words seed kind shard score kept blob findings unseen rank
    length offset sequence_id ids draw turn cut component_id pattern day entry blocked
    a.b""".split()


def random_words(seed: int, count: int, lang: str = "ka") -> list[str]:
    """Generate ``count`` random words in the given language."""
    rng = random.Random(f"{seed} {lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def text(seed: int, count: int, lang: str = "ka") -> str:
    return " ".join(random_words(seed, count, lang))


def words_of(value: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", value or "")


def lowercase_words(value: str | None) -> list[str]:
    return [word.encode().lower().decode() for word in words_of(value)]


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    rows = list(texts.items() if isinstance(texts, Mapping) else texts)
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


EDGE_CASE_TEXTS = {
    -(2**63): "lowest id",
    -7: None,
    -6: "",
    -5: " \t\r\n ",
    -4: "😀 Ünï cödé  İ \0 x",
    -3: "x" * 70_000,
    -2: text(99, 30_000),
    2**63 - 1: "highest id",
}


def make_docs_with_edge_cases(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Create documents with duplicate ids, a null id and conflicting column names added.

    The extra rows and columns must not affect any result.
    """
    first_id = next(iter(texts))
    rows = [
        *texts.items(),
        (first_id, texts[first_id]),
        (first_id, None),
        (None, texts[first_id]),
    ]
    return with_conflicting_columns(documents(spark, rows)).repartition(3)


def rows_by_doc_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by ``doc_id``, asserting that it is unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row.pop("doc_id"): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def extract_span_texts(value: str, spans: Iterable[dict]) -> list[str]:
    return [value[span["start"] : span["end"]] for span in spans]

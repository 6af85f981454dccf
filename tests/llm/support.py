"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from grainmill.sources.tables import create_local_dataframe
from tests.support import to_records

SYLLABLES = {
    "en": "th er on an ing ed the of st wh".split(),
    "de": "sch ei ung ch zu ü keit der ge pf".split(),
    "fr": "é eau ou que ç ai les è oi eux".split(),
    "es": "ción ñ ll os ado rr ue la í ja".split(),
}


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate synthetic words from syllables typical of the given language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def table(
    rows: Iterable[Sequence], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame with the rows spread across multiple partitions."""
    return create_local_dataframe(SparkSession.active(), rows, schema).repartition(3)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by `key`, asserting that the key is unique."""
    rows = to_records(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def spaced(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_tokenize(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on non-alphanumeric ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

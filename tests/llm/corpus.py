"""Small test corpora. All texts in these tests are synthetic, including the low-quality and malformed ones."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import table_of

Document = tuple[int | None, str | None]


def random_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Covers nulls, blank texts, a very long text, a very long word, non-Latin scripts, extreme ids and a duplicate row.
EDGE_CASE_DOCUMENTS: list[Document] = [
    (-(2**63), None),
    (-7, ""),
    (-6, " \t\r\n\x0b\x0c "),
    (-5, random_text(-5, 60_000)),
    (-4, "x" * 100_000),
    (-3, "Çà et là\xa0— 漢字のテキスト 🙂\x00 <|endoftext|>"),
    (-2, "the same row twice"),
    (-2, "the same row twice"),
    (None, "a text without an id"),
    (2**63 - 2, "one"),
]


def documents(
    spark: SparkSession, rows: Sequence[Document], clashing: Sequence[str] = ()
) -> DataFrame:
    """Create a documents DataFrame with three partitions.

    Each name in `clashing` is added as a column with the literal value `mine`, to test column name collisions.
    """
    docs = table_of(spark, "doc_id long, text string", *rows).repartition(3, "text")
    return docs.withColumns(dict.fromkeys(clashing, lit("mine")))

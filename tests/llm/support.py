"""Small test corpora and brute-force reference helpers. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loanlens.runtime import create_small_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\twords\n",
    "no break here \x1c \x00",
    "ÉCOLE école \U0001f3e0\U0001f3e0 é",
    "a b a b a b a\na b\n\n \na b\r\na b",
    "#1 *2* $3 %4 &5 |6| <7> [8]",
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text[, lang[, source]])` tuples."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return create_small_table(spark, padded_rows, DOCUMENT_SCHEMA)


def edge_case_rows() -> list[tuple]:
    """Return edge-case texts, nulls in each column, a very long text, and duplicate rows and IDs."""
    rows = [
        (doc_id, text, "en", "web")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, start=9000)
    ]
    return rows + [
        (None, prose(1, 70), "en", "web"),
        (None, None, None, None),
        (9100, prose(2, 80), None, None),
        (9101, prose(3, 90), "en", ""),
        (9101, prose(3, 90), "en", ""),
        (9102, prose(4, 60), "en", "web"),
        (9102, prose(5, 65), "en", "web"),
        (-(2**63), prose(6, 120_000), "en", "web"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal names, plus one that needs quoting."""
    names = """
        arc blob block carried cluster cohort digest document draws findings fingerprint group
        holder id kept lane order piece prediction rank score shard SIZE start stays target vector
        words x odd.`name
    """
    return df.withColumns(dict.fromkeys(names.split(), lit("theirs")))


def prose(seed: int, n_words: int, alphabet: str = "etaoinshrdlu") -> str:
    """Generate seeded random text with punctuation and line breaks."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 2, 1], k=n_words)
    return "".join(map(str.__add__, tokens, separators)).strip().capitalize()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def write_data_dir(df: DataFrame, data_dir, name: str = "documents") -> str:
    df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)

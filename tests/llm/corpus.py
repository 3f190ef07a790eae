"""Small test corpora. All texts, including edge cases and malformed ones, are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Each language uses a distinct set of syllables.
SYLLABLES = {
    "en": "th er on an re he in ed".split(),
    "de": "sch ung ü keit zu ber ach tz".split(),
    "fr": "eau é que oi ment eux ç ier".split(),
    "es": "ción ñ ado os rr ja í ga".split(),
}
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: object, n_words: int = 80, lang: str = "en") -> str:
    """Generate lines of random words, each capitalized and ending in a period."""
    rng, lines = random.Random(str(seed)), []
    while n_words > 0:
        length = min(n_words, rng.randint(8, 30))
        line = [
            rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)) for _ in range(length)
        ]
        lines.append(" ".join(map("".join, line)).capitalize() + ".")
        n_words -= length
    return "\n".join(lines)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "Two words",
    "no break em\x1cfile\x85next line\x00nul",
    "ÉCOLE école İstanbul ΟΔΟΣ Straße é ﬁn 🎁🎁 漢字かな",
    "it's <|endoftext|>we'll<|startoftext|> <|ENDOFTEXT|> <s></s><unk> <0x41> 12.50",
    "  lead and trail  \n\n\n",
    "x" * 30_000,
    "echo " * 5000,
    prose("long", 30_000),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) tuples. Trailing fields are optional."""
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS_SCHEMA))


def make_indexed_documents(
    spark: SparkSession, texts: Sequence[str | None]
) -> DataFrame:
    """Build a documents DataFrame using each text's index as its ``doc_id``."""
    return documents(spark, enumerate(texts))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus columns that collide with operators' internal column names."""
    internal_names = (
        "carried",
        "key",
        "row",
        "salt",
        "count",
        "batch",
        "part",
        "host",
        "a.b `c`",
    )
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in dict.fromkeys(names + internal_names)),
    )


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    """Read a sample table without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def words_of(text: str | None, lower: bool = True) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Compute connected components by propagating the minimum label until convergence."""
    labels, edges = {id_: id_ for id_ in ids}, list(edges)
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels

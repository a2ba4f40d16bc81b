"""Small test corpora for the text operators. All text defined here is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators also use, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "_work row doc node content size draw pos count spans kept score matches n_words class_id "
    "weight salt a.b"
).split()

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa xe yi zo ün".split()


def random_text(seed: int, num_words: int) -> str:
    """Generate random words from a vocabulary large enough to avoid overlapping phrases."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def make_document(doc_id: int | None, text: str | None, **overrides) -> dict:
    defaults = {
        "lang": "en",
        "source": "web",
        "n_chars": None if text is None else len(text),
    }
    return {"doc_id": doc_id, "text": text} | defaults | overrides


def numbered(texts: Iterable[str | None], first: int = 0, **overrides) -> list[dict]:
    return [
        make_document(doc_id, text, **overrides)
        for doc_id, text in enumerate(texts, first)
    ]


def make_edge_case_documents() -> list[dict]:
    """Return rows with nulls in each column, blank and very long texts, and duplicate rows/IDs."""
    return [
        make_document(9000, None),
        make_document(9001, ""),
        make_document(9002, " \t\n\x0b\x0c\r "),
        make_document(9003, "one"),
        make_document(9004, "\x00 İß 漢字 🙂 é \x1c\x85  12 #*$ <|endoftext|>"),
        make_document(9005, random_text(9005, 60_000)),
        make_document(9006, "x" * 5000),
        make_document(
            9007, random_text(9007, 70), lang=None, source=None, n_chars=None
        ),
        make_document(9008, random_text(9008, 70)),
        make_document(9008, random_text(9008, 70)),
        make_document(9009, random_text(9009, 70)),
        make_document(9009, random_text(9010, 70)),
        make_document(None, random_text(9011, 70)),
        make_document(None, random_text(9012, 70)),
        make_document(-(2**63), random_text(9013, 70)),
        make_document(None, None, lang=None, source=None),
    ]


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, with ``CONFLICTING_COLUMNS`` added."""
    table = pa.Table.from_pylist(list(rows), schema)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.repeat(pa.scalar("theirs"), len(table)))
    return spark.createDataFrame(table).repartition(3)


def sample(sample_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()


def count_rows_by(rows: DataFrame | Iterable[dict], *columns: str) -> Counter:
    """Count rows grouped by ``columns``."""
    rows = (
        rows.select(*columns).toArrow().to_pylist()
        if isinstance(rows, DataFrame)
        else rows
    )
    return Counter(tuple(row[column] for column in columns) for row in rows)

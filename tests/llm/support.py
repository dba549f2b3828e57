"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Synthetic edge cases: null or blank text, unusual whitespace, and non-ASCII case folding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "ONE",
    "one two\x00three",
    "\x00",
    "É İ ẞ K no-break space and separator 😀",
    "é i̇ ß k no-break space and separator 😀",
    "x" * 70_000,
    "again " * 3_000,
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "value",
        "finding",
        "row",
        "others",
        "holder",
        "text_hash",
        "key",
        "high",
        "low",
        "rank",
    ),
    *("chains", "stays", "is_clean", "label", "quartiles", "symbols", "_salt", "a.b"),
)

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class RandomTextGenerator:
    """Generate random text from a vocabulary large enough to avoid accidental n-gram repeats."""

    def __init__(self, seed=0):
        self.random = random.Random(seed)

    def words(self, n):
        return [f"w{self.random.randrange(10**6)}" for _ in range(n)]

    def text(self, n):
        return " ".join(self.words(n))

    def edited(self, words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            position = self.random.randrange(len(words))
            n_removed, n_added = self.random.choice([(1, 1), (1, 0), (0, 1)])
            words[position : position + n_removed] = self.words(n_added)
        return words


def lower_ascii(text):
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def document_table(texts, ids=None, **columns):
    texts = list(texts)
    default_columns = {
        "doc_id": list(range(len(texts))) if ids is None else ids,
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return pa.table(default_columns | columns, DOCUMENT_SCHEMA)


def corpus(spark, texts, ids=None, **columns):
    return spark.createDataFrame(document_table(texts, ids, **columns)).repartition(3)


def with_conflicting_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def conflicting_columns_preserved(rows):
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def run_sql(sql, data_dir, tables=("documents", "benchmark")):
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))

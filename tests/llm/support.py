"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

import pyarrow as pa
from pyarrow import parquet

SCHEMAS = {
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "digest kept score count row rank label host bad original n_words _spread _salt".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text):
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_LOWER)


def words_of(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed, num_words, vocabulary=5000):
    """Generate a reproducible list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def table(name, rows):
    """Build an Arrow table from tuples, adding columns that collide with internal column names."""
    schema = SCHEMAS[name]
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    for column in CONFLICTING_COLUMN_NAMES:
        arrow_table = arrow_table.append_column(
            column, pa.nulls(len(arrow_table), pa.string())
        )
    return arrow_table


def make_corpus_df(spark, name, rows):
    """Create a DataFrame for the named corpus table."""
    return spark.createDataFrame(table(name, rows))


def make_documents_df(spark, texts, partitions=3):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_corpus_df(spark, "documents", enumerate(texts)).repartition(
        partitions, "doc_id"
    )


def write_corpus(folder, **rows_by_table):
    """Write the corpus tables to a folder. Omitted tables are written empty."""
    for name in SCHEMAS:
        parquet.write_table(
            table(name, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder, name):
    """Read a table's declared columns as a list of row tuples."""
    arrow_table = parquet.read_table(
        f"{folder}/{name}.parquet", columns=SCHEMAS[name].names
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def collect_by_id(df, key="doc_id"):
    """Collect a DataFrame into a dict keyed by ID, asserting that IDs are unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def edge_case_texts():
    """Return null, empty, blank, long, repetitive, non-ASCII, duplicate and near-duplicate texts."""
    article = random_words(1, 120)
    long_article = random_words(2, 30_000)
    return [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "Émile İ ß\u00a0no\u2028break 世界 😀 \x00 \x1c",
        "émile İ ß\u00a0no\u2028break 世界 😀 \x00 \x1c",
        " ".join(article),
        " ".join(article).upper(),
        "\r\n".join(article[:60] + ["changed"] + article[61:]),
        " ".join(long_article),
        "  ".join(random_words(3, 50) + long_article[-60:] + random_words(4, 50))
        + "\n",
        "ha " * 200,
        "tick tock " * 18,
        " ".join(random_words(5, 80)) + " <|endoftext|> it's 1984!",
        " ".join(article),
    ]

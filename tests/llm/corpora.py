"""Helpers for building small document tables in tests. All text is synthetic."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

# Column names the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "input content hash key size origin label logits output row_key position fingerprint group "
    "block length taken words text_hash has_digit span m c p n i x part components known "
    "address winner"
).split() + ["odd.name"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "1234 5678 ...",
    "It's  they'RE we'll\n\n\n  done   ",
    "İstanbul ΟΔΟΣ Straße ǅ J̌ é ́x",
    "漢字とかな 😀😀 \U00020000\U0001d7d8 \U00011de0՘",
    "\x00\x1c\x1f\x85\xa0 　﻿ end",
    "<|endoftext|>a <|endoftext|> <|startoftext|><|ENDOFTEXT|><|endoftext|",
]


def table(spark, schema, rows, partitions=3):
    """Create a DataFrame from ``rows``, adding each conflicting column not already in ``schema``."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
    for name in (name for name in CONFLICTING_COLUMN_NAMES if name not in schema):
        arrow_table = arrow_table.append_column(
            name, pa.array([name] * len(rows), pa.string())
        )
    return spark.createDataFrame(arrow_table).repartition(partitions)


def documents(spark, rows, *extra_columns):
    """Create a DataFrame with ``doc_id``, ``text`` and any extra string columns."""
    schema = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        **dict.fromkeys(extra_columns, pa.string()),
    }
    return table(spark, schema, list(rows))


def make_vectors_df(spark, rows, partitions=3):
    """Create a DataFrame from (vec_id, integer vector) rows."""
    return table(
        spark, {"vec_id": pa.int64(), "vector": pa.list_(pa.int64())}, rows, partitions
    )


def write_embeddings(spark, folder, rows):
    """Write (vec_id, embedding, label) rows as Parquet and return the input directory."""
    schema = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    }
    table(spark, schema, rows).write.parquet(str(folder / "embeddings.parquet"))
    return str(folder)


def read_rows(folder, name):
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def has_clashing_columns(row):
    return all(row[name] == name for name in CONFLICTING_COLUMN_NAMES)


def generate_text(seed, n_words, alphabet="etaoinshrdlu"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def collect_multiset(df, *columns):
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def query_duckdb_multiset(query, folder, name):
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(folder, f"{name}.parquet"))).create_view(name)
        return Counter(connection.sql(query).fetchall())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )

"""Helpers for measuring an operator's shuffle volume."""

from scoreloom.llm.frames import checkpoint


def create_mostly_unique_documents(spark, n_unique, n_copies):
    """Return a checkpointed DataFrame of synthetic documents and their total size in bytes.

    The text is built from hashes so that shuffle compression cannot shrink it.
    """
    words_expr = (
        f"transform(sequence(1, 200), n -> sha2(concat(id % {n_unique}, ' ', n), 256))"
    )
    docs_df = spark.range(n_unique + n_copies).selectExpr(
        "id AS doc_id", f"array_join({words_expr}, ' ') AS text"
    )
    docs_df = checkpoint(docs_df, "documents")
    return docs_df, docs_df.selectExpr("sum(length(text))").first()[0]


def get_shuffle_write_bytes(spark):
    """Return the application's cumulative shuffle write bytes."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()

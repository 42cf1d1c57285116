"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the input directory. All
stages except the last preserve the input columns, regardless of their names. Every stage returns
an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from scoreloom.llm import jobs
from scoreloom.llm.bpe import encode_and_decode
from scoreloom.llm.exact_dedup import drop_exact_duplicates
from scoreloom.llm.frames import checkpoint
from scoreloom.llm.language_id import MODEL_TABLE, LanguageModel, drop_unidentified
from scoreloom.llm.mixing import assign_cyclic_weights, build_mix
from scoreloom.llm.simhash import drop_near_duplicates
from scoreloom.operators.relational import project
from scoreloom.runtime import folders
from scoreloom.runtime.session import apply_runtime_defaults, start_session
from scoreloom.sinks.tables import table_path, write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, including null and empty texts.

    Uses the model saved in the input directory, or fits one on the labelled documents. Fails if
    there is text but neither a model nor labels. Long texts are not truncated, duplicate rows are
    kept or dropped together, and ties between two languages are dropped as low confidence.
    """
    apply_runtime_defaults(spark)
    has_saved_model = folders.exists(spark, table_path(sf_dir, MODEL_TABLE))
    model = (
        LanguageModel.load(spark, sf_dir)
        if has_saved_model
        else jobs.fit_language_model(docs)
    )
    return drop_unidentified(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by full text, keeping a single row with the largest id.

    Null text is treated as an empty string.
    """
    apply_runtime_defaults(spark)
    return drop_exact_duplicates(docs, jobs.DEDUP_KEEP_POLICY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents using SimHash fingerprints of the full text.

    Keeps a single row with the smallest id per cluster. Null and empty texts form one cluster.
    """
    apply_runtime_defaults(spark)
    return drop_near_duplicates(docs, jobs.SIMHASH_CONFIG)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source meets its target share of words.

    Null and empty texts have no words and are dropped. Duplicate rows count separately. Documents
    are taken in hash order, and the copy that exceeds a source's word budget is truncated at the
    budget, regardless of its length.
    """
    apply_runtime_defaults(spark)
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return build_mix(
        docs,
        assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS),
        jobs.MIX_CONFIG,
        length_column,
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row's full text and flag whether the token ids decode back to that text.

    Null and empty texts produce no tokens, and duplicate rows produce identical tokens. Ties
    between BPE merges are resolved leftmost first.
    """
    apply_runtime_defaults(spark)
    encoded_df = encode_and_decode(
        docs.select("doc_id", "text"), jobs.load_byte_tokenizer()
    )
    return project(
        encoded_df,
        "doc_id",
        "token_ids",
        n_tokens="bigint(size(token_ids))",
        round_trips="decoded = coalesce(text, '')",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenized training mix."
    )
    parser.add_argument(
        "--input", required=True, help="the folder with the table documents"
    )
    parser.add_argument(
        "--output", required=True, help="where the table tokens is written"
    )
    args = parser.parse_args()
    write_table(
        run(start_session("corpus-pipeline"), args.input), args.output, "tokens"
    )


if __name__ == "__main__":
    main()

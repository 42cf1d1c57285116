"""Jobs that run the corpus operators with production settings on an input directory's tables.

Each job reports on every row. Where an operator's output is large, such as token ids or
deduplicated text, the job returns a digest instead so that two runs are cheap to compare. A job
that is given a ``model_dir`` saves its fitted model there (see ``saved_models``).
"""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.errors import InputError
from scoreloom.functions.sql import Sql, quote, string_array
from scoreloom.llm import bpe, licences, pii, vector_codes
from scoreloom.llm.arrays import uint32_bytes, with_mapped_column
from scoreloom.llm.exact_dedup import mark_exact_duplicates
from scoreloom.llm.frames import TEXT_BYTES, checkpoint, complex_literal
from scoreloom.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from scoreloom.llm.library_encoder import LibraryEncoder
from scoreloom.llm.mixing import MixConfig, assign_cyclic_weights, plan_mix
from scoreloom.llm.pii_candidates import PII_KINDS, RULES
from scoreloom.llm.saved_models import save_model
from scoreloom.llm.simhash import SimHashConfig, group_near_duplicates
from scoreloom.llm.substring_dedup import remove_repeated_passages
from scoreloom.llm.token_files import read_token_files, write_token_files
from scoreloom.llm.tokenizing import get_tokenizer_path
from scoreloom.llm.top_k import top_k_inner_products
from scoreloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    classify_urls,
    train_url_model,
)
from scoreloom.llm.vectors import quantise_vector
from scoreloom.llm.whitening import fit_whitening, identity_error, whiten
from scoreloom.operators.relational import aggregate, evaluate_once, extend, project
from scoreloom.operators.skew import HotKeys
from scoreloom.runtime.scratch import new_scratch_path
from scoreloom.runtime.session import apply_runtime_defaults
from scoreloom.runtime.sizing import repartition_small_scan
from scoreloom.sources.files import find_table, read_parquet

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

# Hold out a quarter of the documents from language model training.
IS_HELD_OUT = "(crc32(string(doc_id)) % 4 = 2) IS TRUE"

DEDUP_KEEP_POLICY = "largest"
SIMHASH_CONFIG = SimHashConfig(shingle_words=3, max_distance=3, seed=42)
PASSAGE_BYTES = 50

SOURCE_WEIGHTS = (3, 1, 2)
MIX_CONFIG = MixConfig(scale=1.5, max_epochs=2)

QUANTISATION_STEPS = 64
IS_QUERY = "vec_id % 20 = 0"
NUM_NEIGHBOURS = 20

CODE_STEPS = 4096
CODEBOOK_CONFIG = vector_codes.TrainingConfig(parts=8, entries=16, rounds=6)

WHITENING_OFFSET = 1_000_000
WHITENED_COMPONENTS = 32

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    location = find_table(apply_runtime_defaults(spark), input_dir, name)
    if location is None:
        raise InputError(f"{input_dir} has no table {name}")
    return read_parquet(spark, location)


def load_byte_tokenizer(tokenizer_dir: str | None = None) -> bpe.ByteLevelBpe:
    return bpe.ByteLevelBpe.from_file(get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))


def fit_language_model(docs: DataFrame) -> LanguageModel:
    return train_language_model(docs.where(f"NOT ({IS_HELD_OUT})"))


def bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; report its token count and digests of ids and text."""
    decoded = bpe.encode_and_decode(
        _load_texts(spark, input_dir), load_byte_tokenizer(tokenizer_dir)
    )
    return project(
        with_mapped_column(decoded, "id_bytes", "token_ids", uint32_bytes, "binary"),
        "doc_id",
        n_tokens="bigint(size(token_ids))",
        ids_sha256="sha2(id_bytes, 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` rows."""
    model = fit_language_model(read_table(spark, input_dir, "documents"))
    predictions = extend(
        identify_languages(_load_texts(spark, input_dir), model), held_out=IS_HELD_OUT
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def packed_tokens(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, read them back, and report on each document."""
    docs = read_table(spark, input_dir, "documents")
    token_dir = output_dir or new_scratch_path(spark, "token_files")
    encoder = LibraryEncoder.from_file(
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), by_words=True
    )
    write_token_files(docs, token_dir, encoder.encode, END_OF_DOCUMENT_ID)
    return project(
        read_token_files(spark, token_dir, as_bytes=True),
        "doc_id",
        "start",
        n_tokens="bigint(length(token_ids) / 4)",
        ids_crc32="crc32(token_ids)",
    )


def document_licences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect each document's licence and return it with the supporting notices."""
    docs = _load_texts(spark, input_dir)
    model = licences.train_licence_model(licences.build_training_examples(spark))
    return licences.scan_licences(docs, model).select(
        "doc_id", "licence", "families", "notices"
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""
    docs = _load_texts(spark, input_dir)
    detections = pii.find_personal_data(
        docs, pii.train_pii_model(pii.example_table(spark))
    )
    rule_spans = "filter(pii_spans, s -> s.by_rule)"
    counts = {
        f"n_{rule.kind}": f"bigint(size(filter(pii_spans, s -> s.kind = {quote(rule.kind)})))"
        for rule in RULES
    }
    digest = f"sha2({_format_spans(rule_spans)}, 256)"
    return project(
        detections,
        "doc_id",
        **counts,
        base_sha256=digest,
        spans=_format_spans("pii_spans"),
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, and a digest of the rest."""
    return project(
        remove_repeated_passages(_load_texts(spark, input_dir), PASSAGE_BYTES),
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans="bigint(size(removed))",
        kept_sha256="sha2(kept, 256)",
    )


def exact_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    docs = read_table(spark, input_dir, "documents")
    hashed = project(docs, "doc_id", "text", text_sha256=f"sha2({TEXT_BYTES}, 256)")
    marked = mark_exact_duplicates(hashed, DEDUP_KEEP_POLICY)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words the production data mix takes from each document."""
    docs = read_table(spark, input_dir, "documents")
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG)
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(_load_texts(spark, input_dir), SIMHASH_CONFIG)
    return extend(groups, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))")


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the top-k neighbours of every twentieth embedding by quantised inner product."""
    embeddings = read_table(spark, input_dir, "embeddings")
    vectors = project(
        embeddings, "vec_id", vector=quantise_vector("embedding", QUANTISATION_STEPS)
    )
    return top_k_inner_products(vectors.where(IS_QUERY), vectors, NUM_NEIGHBOURS)


def embedding_codes(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Encode each embedding as eight codebook indexes; report the error per row and per label."""
    vectors = _load_integer_vectors(
        spark, input_dir, quantise_vector("embedding", CODE_STEPS), "label"
    )
    codebooks = vector_codes.train_codebooks(vectors, CODEBOOK_CONFIG)
    if model_dir:
        save_model(spark, codebooks, model_dir)
    codes = checkpoint(vector_codes.encode(vectors, codebooks).drop("vector"), "codes")
    total_error = "IF(count(error) = count(*), try_sum(error), NULL)"
    label_stats = checkpoint(
        aggregate(codes, ["label"], label_error=total_error, n="count(*)"), "labels"
    )
    return project(
        HotKeys.of_lookup(label_stats, ["label"], matches="n").lookup(
            codes, label_stats, ["vec_id"]
        ),
        "vec_id",
        code="lower(hex(code))",
        error="error",
        label_error="label_error",
        codebooks_sha256=quote(codebooks.digest()),
    )


def whitened_embeddings(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each embedding's leading whitened components, with whitening quality metrics."""
    quantised = quantise_vector("embedding", QUANTISATION_STEPS)
    max_value = 2**63 - 1 - WHITENING_OFFSET
    shifted = f"transform({quantised}, x -> least(x, {max_value}) + {WHITENING_OFFSET})"
    vectors = _load_integer_vectors(spark, input_dir, shifted)
    whitening = fit_whitening(vectors, WHITENED_COMPONENTS, fill=WHITENING_OFFSET)
    if model_dir:
        save_model(spark, whitening, model_dir)
    whitened = whiten(vectors, whitening)
    with_deviation = project(
        whitened,
        "vec_id",
        "whitened",
        deviation=whitening.mean.scaled_distance("vector"),
    )
    return project(
        with_deviation.selectExpr(
            "vec_id", "deviation", "posexplode(whitened) AS (place, value)"
        ),
        "vec_id",
        component="place + 1",
        n=f"{whitening.mean.n}L",
        deviation="deviation",
        whitened="value",
        explained=f"get({complex_literal(whitening.explained, 'array<double>')}, place)",
        identity_error=f"{identity_error(whitened, len(whitening.variances))}D",
    )


def url_verdicts(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Allow or block each page's URL by rule, or else by a model trained on rule-labelled URLs."""
    pages = read_table(spark, input_dir, "pages").select("page_id", "url")
    model = train_url_model(apply_rules(pages, URL_RULES))
    if model_dir:
        save_model(spark, model, model_dir)
    return classify_urls(pages, URL_RULES, model).drop("url")


def _load_integer_vectors(
    spark: SparkSession, input_dir: str, vector_expr: Sql, *extra_cols: str
) -> DataFrame:
    """Load rows with a non-null ``vector``, checkpointed because fitting reads them repeatedly."""
    embeddings = read_table(spark, input_dir, "embeddings").select(
        "vec_id", "embedding", *extra_cols
    )
    vectors = evaluate_once(embeddings, "vector", vector_expr).where(
        "vector IS NOT NULL"
    )
    return checkpoint(vectors.drop("embedding"), "vectors")


def _load_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, input_dir, "documents")).select(
        "doc_id", "text"
    )


def _format_spans(spans: Sql) -> Sql:
    """Format spans as comma-separated 'kind:start:end' entries, sorted by kind and then start."""
    sort_key = f"array_position({string_array(PII_KINDS)}, s.kind), s.start, s.end"
    text = "concat_ws(':', s.kind, s.start, s.end)"
    entries = f"transform({spans}, s -> struct({sort_key}, {text} AS text))"
    return f"array_join(sort_array({entries}).text, ',')"

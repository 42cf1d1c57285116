"""Language identification from averaged embeddings of hashed subwords.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017): the
character n-grams of a text are hashed to embeddings, and their mean goes through a linear softmax.
It is trained by stochastic gradient descent on a bounded sample. Calibration and prediction read
full texts on the executors without shuffling them.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from scoreloom.errors import InputError
from scoreloom.functions.sql import matches, quote, string_array
from scoreloom.llm.arrays import (
    value_lengths,
    list_array,
    lengths_to_offsets,
    with_mapped_column,
)
from scoreloom.llm.calibration import Calibration, argmax_class, calibrate
from scoreloom.llm.frames import (
    TEXT_BYTES,
    checkpoint,
    complex_literal,
    unnest_input_columns,
    nest_input_columns,
)
from scoreloom.operators.relational import aggregate, extend, project
from scoreloom.runtime.workers import Batches, map_batches
from scoreloom.sinks.tables import read_table, write_table

UNDETERMINED = "und"
MODEL_TABLE = "language_model"

_HAS_LETTER = matches("string(text)", r"\p{L}")
_MAX_SUBWORD_LENGTH = 4
_WORD_BOUNDARY = 1
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_PER_CHUNK = 1 << 14
_CALIBRATION_FOLDS = 8
_BATCH_DOCUMENTS = 16

# Each example samples a text at all of these lengths, so the model learns short and long texts alike.
_SUBWORDS_PER_EXAMPLE = (8, 16, 32, 64, 128)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the model and its training sample.

    The sample has up to ``max_documents`` distinct texts, split equally across languages with at
    least one each. ``lessons`` is the number of training examples, also split equally, with a
    minimum of ``lessons_per_language``. Each example resamples its subwords from the whole of a
    sampled text. No other text is collected to the driver.
    """

    max_documents: int = 8000
    lessons: int = 8000
    lessons_per_language: int = 100
    bucket_bits: int = 18
    dimensions: int = 16
    learning_rate: float = 0.5
    error_cost: float = 1.5
    seed: int = 0


@dataclass(frozen=True)
class Network:
    """An embedding per hash bucket, and a linear layer from their mean to language logits."""

    embeddings: np.ndarray
    weights: np.ndarray

    def logits(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Return one logit per language for each text, or an empty list if it has no letters."""
        bucket_bits = len(self.embeddings).bit_length() - 1
        sums = np.zeros((len(texts), self.embeddings.shape[1]))
        counts = np.zeros(len(texts), np.int64)
        for row, text in enumerate(texts.to_pylist()):
            for buckets in hash_subwords(text, bucket_bits):
                sums[row] += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                    buckets, 0
                )
                counts[row] += len(buckets)
        logits = sums[counts > 0] / counts[counts > 0, None] @ self.weights
        return list_array(
            logits.ravel(), lengths_to_offsets((counts > 0) * self.weights.shape[1])
        )


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: Network
    calibration: Calibration

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to the ``language_model`` table in ``folder``."""
        row = dict(
            languages=pa.array([self.languages], pa.list_(pa.string())),
            dimensions=[len(self.network.weights)],
            embeddings=[self.network.embeddings.astype("<f4").tobytes()],
            weights=[self.network.weights.astype("<f4").tobytes()],
            temperature=[self.calibration.temperature],
            threshold=[self.calibration.threshold],
        )
        write_table(spark.createDataFrame(pa.table(row)), folder, MODEL_TABLE)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        row = read_table(spark, folder, MODEL_TABLE).first()
        network = Network(
            np.frombuffer(row.embeddings, "<f4").reshape(-1, row.dimensions),
            np.frombuffer(row.weights, "<f4").reshape(
                row.dimensions, len(row.languages)
            ),
        )
        return cls(
            tuple(row.languages), network, Calibration(row.temperature, row.threshold)
        )


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier for any number of languages using only ``text`` and ``lang``.

    Rows with no label or no letters are ignored, and labelled texts are deduplicated. One text in
    eight is held out, and the whole held-out set is used for calibration. The result does not
    depend on row order. If there are no labelled rows, the model has no languages.
    """
    valid_docs = docs.where(f"lang IS NOT NULL AND {_HAS_LETTER}")
    labelled = project(valid_docs, lang="string(lang)", content=TEXT_BYTES)
    labelled = extend(labelled, draw=f"xxhash64({config.seed}L, content)")
    text_hashes = checkpoint(
        labelled.select("lang", "draw").distinct(), "labelled_texts"
    )
    lang_counts = dict(sorted(aggregate(text_hashes, ["lang"], n="count(*)").collect()))

    label = f"int(array_position({string_array(lang_counts)}, lang) - 1)"
    language_size = (
        f"{complex_literal(list(lang_counts.values()), 'array<long>')}[{label}]"
    )
    labelled = extend(labelled, label=label, language_size=language_size).drop("lang")
    text_hashes = extend(text_hashes, label=label, language_size=language_size)
    # Languages with very few texts need all of them for training, so none are held out.
    is_held_out = f"pmod(draw, {_CALIBRATION_FOLDS}) = 0 AND language_size >= {_CALIBRATION_FOLDS}"
    is_train = f"NOT ({is_held_out})"
    sample = _sample_training_texts(
        labelled.where(is_train), text_hashes.where(is_train), len(lang_counts), config
    )
    network = _fit_network(*_collect_examples(sample, config), len(lang_counts), config)

    held_out = _with_logits(labelled.where(is_held_out), network).where(
        "size(logits) > 0"
    )
    deduplicated = held_out.select("label", "draw", "logits").dropDuplicates(
        ["label", "draw"]
    )
    return LanguageModel(
        tuple(lang_counts), network, calibrate(deduplicated, config.error_cost)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``.

    Predictions use only the text, without truncation. A prediction is rejected if its score is
    below the model's threshold; ``lang_pred`` still holds the most likely language, with ties
    broken by name. A text that is null or has no letters gets 'und' with score 0 and is rejected,
    as is every text if the model has no languages. Duplicate rows get the same prediction, and
    empty input gives empty output.
    """
    return unnest_input_columns(
        _with_predictions(docs, model), "lang_pred", "score", "rejected"
    )


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the documents that ``identify_languages`` does not reject, with the input schema.

    A model with no languages would drop every row, so it raises ``InputError`` if any text
    contains a letter.
    """
    if not model.languages and not docs.where(_HAS_LETTER).isEmpty():
        raise InputError(
            "no language was learnt: label some texts in lang, or give a saved model"
        )
    return unnest_input_columns(_with_predictions(docs, model).where("NOT rejected"))


def _with_predictions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    scored = _with_logits(nest_input_columns(docs, content=TEXT_BYTES), model.network)
    language = f"{string_array(model.languages)}[{argmax_class('logits')}]"
    predictions = extend(
        scored,
        lang_pred=f"IF(size(logits) > 0, {language}, {quote(UNDETERMINED)})",
        score=f"IF(size(logits) > 0, {model.calibration.confidence('logits')}, 0D)",
    )
    return extend(
        predictions, rejected=f"score = 0 OR score < {model.calibration.threshold}D"
    )


def _with_logits(df: DataFrame, network: Network) -> DataFrame:
    return with_mapped_column(df, "logits", "content", network.logits, "array<double>")


def hash_subwords(text: bytes, bucket_bits: int) -> Iterator[np.ndarray]:
    """Yield the hash buckets of the character n-grams of each word in a text, in chunks.

    A word is a lowercased run of letters and marks, with a boundary marker at each end.
    """
    is_letter, lowercase = _build_char_tables()
    code_points = np.frombuffer(
        f" {text.decode(errors='replace')} ".encode("utf-32-le"), "<u4"
    )
    if not is_letter[code_points].any():
        return
    for start in range(0, len(code_points), _CHARS_PER_CHUNK):
        symbols = lowercase[
            code_points[start : start + _CHARS_PER_CHUNK + _MAX_SUBWORD_LENGTH - 1]
        ]
        in_word = symbols != _WORD_BOUNDARY
        hashes = symbols * _HASH_MULTIPLIER
        is_contiguous = np.ones(len(symbols), bool)
        ngram_hashes = [hashes[:_CHARS_PER_CHUNK][in_word[:_CHARS_PER_CHUNK]]]
        for offset in range(1, _MAX_SUBWORD_LENGTH):
            hashes = (
                hashes[:-1] ^ hashes[:-1] >> 15 ^ symbols[offset:]
            ) * _HASH_MULTIPLIER
            is_contiguous = is_contiguous[:-1] & (
                in_word[offset - 1 : -1] | (offset == 1)
            )
            is_subword = is_contiguous & (in_word[offset - 1 : -1] | in_word[offset:])
            ngram_hashes.append(
                hashes[:_CHARS_PER_CHUNK][is_subword[:_CHARS_PER_CHUNK]]
            )
        yield np.concatenate(ngram_hashes) >> (32 - bucket_bits)


@cache
def _build_char_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two lookup tables by code point: a letter flag, and the lowercase form.

    Characters other than letters and marks map to the boundary marker in the second table.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", errors="replace")
    is_letter = np.zeros(len(code_points), bool)
    lowercase = np.full(len(code_points), _WORD_BOUNDARY, np.uint32)
    for run in regex.finditer(r"(\p{L}+)|\p{M}+", all_chars):
        is_letter[run.start() : run.end()] = run[1] is not None
        lowercase[run.start() : run.end()] = [ord(char.lower()[0]) for char in run[0]]
    return is_letter, lowercase


def _sample_training_texts(
    labelled: DataFrame,
    text_hashes: DataFrame,
    n_languages: int,
    config: TrainingConfig,
) -> DataFrame:
    """Sample the distinct texts with the smallest hashes (``draw``) in each language.

    The added ``lessons`` column is the number of training examples to generate from each text.
    """
    quota = max(1, config.max_documents // max(1, n_languages))
    n_examples = max(config.lessons // max(1, n_languages), config.lessons_per_language)
    # Hashes are uniform, so this prefilter keeps about twice the quota for each language.
    candidates = text_hashes.where(
        f"(draw / pow(2, 64) + 0.5) * language_size <= {2 * quota + 64}"
    )
    hashes_by_label = [[] for _ in range(n_languages)]
    for label, text_hash in sorted(candidates.select("label", "draw").collect()):
        hashes_by_label[label].append(text_hash)
    cutoffs = [
        dict(last=hashes[:quota][-1], n=len(hashes[:quota])) if hashes else None
        for hashes in hashes_by_label
    ]
    cutoff = f"{complex_literal(cutoffs, 'array<struct<last: long, n: long>>')}[label]"
    sample = labelled.where(f"draw <= {cutoff}.last").distinct()
    return extend(sample, lessons=f"ceil({n_examples} / {cutoff}.n)")


def _collect_examples(
    sample: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a matrix with one row of subword buckets per training example, and the labels."""
    sample_fn = partial(_sample_examples, bucket_bits=config.bucket_bits)
    table = map_batches(
        sample, sample_fn, "label int, draw long, buckets array<int>"
    ).toArrow()
    table = table.sort_by([("label", "ascending"), ("draw", "ascending")])
    buckets = table["buckets"].combine_chunks()
    width = sum(_SUBWORDS_PER_EXAMPLE)
    labels = np.repeat(table["label"].to_numpy(), value_lengths(buckets) // width)
    return buckets.flatten().to_numpy().reshape(-1, width), labels


def _sample_examples(batches: Batches, bucket_bits: int) -> Batches:
    def sample_buckets(row: dict) -> np.ndarray:
        buckets = np.concatenate(
            [np.empty(0, np.uint32), *hash_subwords(row["content"], bucket_bits)]
        )
        size = row["lessons"] * sum(_SUBWORDS_PER_EXAMPLE) if len(buckets) else 0
        return (
            np.random.default_rng(row["draw"] % 2**64)
            .choice(buckets, size)
            .astype(np.int32)
        )

    for batch in batches:
        sampled = pa.array(
            list(map(sample_buckets, batch.to_pylist())), pa.list_(pa.int32())
        )
        yield batch.select(["label", "draw"]).append_column("buckets", sampled)


def _fit_network(
    examples: np.ndarray, labels: np.ndarray, n_languages: int, config: TrainingConfig
) -> Network:
    """Minimise cross-entropy with one epoch of SGD, decaying the learning rate linearly to zero.

    Embeddings are initialised to zero, so unseen subwords do not favour any language.
    """
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((1 << config.bucket_bits, config.dimensions), np.float32)
    scale = config.dimensions**-0.5
    weights = rng.normal(0, scale, (config.dimensions, n_languages)).astype(np.float32)
    minibatches = []
    for features in np.split(examples, np.cumsum(_SUBWORDS_PER_EXAMPLE[:-1]), axis=1):
        order = rng.permutation(len(labels))
        starts = range(0, len(labels), _BATCH_DOCUMENTS)
        minibatches += (
            (features, order[start : start + _BATCH_DOCUMENTS]) for start in starts
        )
    for step, batch_index in enumerate(rng.permutation(len(minibatches))):
        learning_rate = config.learning_rate * (1 - step / len(minibatches))
        features, rows = minibatches[batch_index]
        inputs = features[rows]
        hidden = embeddings[inputs].mean(axis=1)
        logits = hidden @ weights
        errors = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors /= errors.sum(axis=1, keepdims=True)
        errors[np.arange(len(rows)), labels[rows]] -= 1
        np.subtract.at(
            embeddings,
            inputs,
            (learning_rate / inputs.shape[1] * errors @ weights.T)[:, None],
        )
        weights -= learning_rate / _BATCH_DOCUMENTS * hidden.T @ errors
    return Network(embeddings, weights)

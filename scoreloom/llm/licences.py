"""Detect licence notices in documents.

A logistic regression on word unigrams and bigrams classifies every paragraph as a licence family,
an unknown licence, or not a notice. A family is confirmed if its calibrated probability reaches
the threshold and the paragraph contains most of one of the family's templates.

Scanning is a single pass of Spark SQL expressions, with no shuffle and no Python UDFs. The model is
trained on a bounded sample and embedded in the query plan as literals. It includes only the n-grams
that have a non-zero weight after L1 regularisation.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions.sql import (
    Sql,
    case_when,
    let,
    matches,
    quote,
    struct,
    string_array,
)
from scoreloom.llm import licence_notices
from scoreloom.llm.calibration import Calibration, argmax_class, calibrate
from scoreloom.llm.frames import (
    complex_literal,
    literal_table,
    unnest_input_columns,
    nest_input_columns,
)
from scoreloom.llm.licence_notices import NONE, PROPRIETARY, UNKNOWN, Template
from scoreloom.operators.relational import evaluate_once, extend, project

# Split on blank lines and on line breaks after sentence-ending punctuation, not on wrapped lines.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*+\n)\s*+"
_WORD = r"[\p{L}\p{N}]++"
_COPYRIGHT = r"(?i)copyright|©|\(c\)"

_TEMPLATES_TYPE = "array<array<struct<name: array<long>, wording: array<long>>>>"
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_paragraphs`` limits the sample collected to the driver."""

    max_paragraphs: int = 20_000
    min_feature_paragraphs: int = 8
    epochs: int = 6
    learning_rate: float = 1.0
    l1_penalty: float = 2.0
    error_cost: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class Classifier:
    """Linear classifier with a weight per hashed n-gram and class. The last row is the bias."""

    classes: tuple[str, ...]
    ngrams: tuple[int, ...]
    weights: np.ndarray

    def logits(self, ngrams: Sql) -> Sql:
        """Build SQL that sums the weights of the distinct n-grams found in a literal hash table."""
        n_buckets = 2 * len(self.ngrams) + 1
        key_buckets = [[] for _ in range(n_buckets)]
        weight_buckets = [[] for _ in range(n_buckets)]
        for ngram, weights in zip(self.ngrams, self.weights.tolist()):
            key_buckets[ngram % n_buckets].append(ngram)
            weight_buckets[ngram % n_buckets].append(weights)
        bucket_subscript = f"[int(pmod(ngram, {n_buckets}))]"
        bucket_keys = (
            complex_literal(key_buckets, "array<array<long>>") + bucket_subscript
        )
        bucket_weights = (
            complex_literal(weight_buckets, "array<array<array<double>>>")
            + bucket_subscript
        )
        known_ngrams = f"array_distinct(filter({ngrams}, ngram -> array_contains({bucket_keys}, ngram)))"
        ngram_weights = (
            f"element_at({bucket_weights}, int(array_position({bucket_keys}, ngram)))"
        )
        bias = complex_literal(self.weights[-1].tolist(), "array<double>")
        add_weights = f"(sums, ngram) -> zip_with(sums, {ngram_weights}, (sum, weight) -> sum + weight)"
        return f"aggregate({known_ngrams}, {bias}, {add_weights})"


@dataclass(frozen=True)
class LicenceModel:
    """A calibrated classifier and the ``templates`` of each class.

    Each template holds the hashed n-grams of a licence ``name`` and of its surrounding ``wording``.
    """

    classifier: Classifier
    calibration: Calibration
    templates: list[list[dict[str, list[int]]]]


def build_training_examples(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Return synthetic labelled paragraphs generated from well-known licence notices."""
    paragraphs = licence_notices.generate_synthetic_paragraphs(seed=seed)
    return literal_table(spark, paragraphs, "text: string, family: string")


def train_licence_model(
    examples_df: DataFrame,
    templates: Mapping[str, Sequence[Template]] | None = None,
    config: TrainingConfig = TrainingConfig(),
) -> LicenceModel:
    """Train on paragraphs with ``text`` and ``family``, e.g. from ``build_training_examples``.

    The family 'none' labels prose, and 'unknown' labels a licence outside the known families. Rows
    with a null family are ignored. One paragraph in five is held out for calibration. ``templates``
    are the texts used to confirm each family and default to those in ``licence_notices``.
    """
    features_df = project(
        examples_df.where("family IS NOT NULL"),
        "family",
        ngrams=f"array_distinct({_hash_ngrams("coalesce(text, '')")})",
        draw="xxhash64(text)",
    )
    is_held_out = f"pmod(draw, {_CALIBRATION_FOLDS}) = 0"
    train_df = features_df.where(f"NOT ({is_held_out})").orderBy("draw", "family")
    sample = train_df.select("family", "ngrams").take(config.max_paragraphs)
    classifier = _fit_classifier(sample, config)

    label = f"int(array_position({string_array(classifier.classes)}, family) - 1)"
    holdout_df = extend(features_df.where(is_held_out), label=label).where("label >= 0")
    scored_df = extend(holdout_df, logits=classifier.logits("ngrams"))

    family_templates = licence_notices.templates() if templates is None else templates
    class_templates = [
        [t._asdict() for t in family_templates.get(name, [])]
        for name in classifier.classes
    ]
    templates_literal = complex_literal(
        class_templates, "array<array<struct<text: string, name: string>>>"
    )
    name_ngrams = f"array_distinct({_hash_ngrams('t.name')})"
    hashed_template = struct(
        name=name_ngrams,
        wording=f"array_except({_hash_ngrams('t.text')}, {name_ngrams})",
    )
    hashed_templates = (
        f"transform({templates_literal}, own -> transform(own, t -> {hashed_template}))"
    )
    result = (
        project(examples_df.sparkSession.range(1), templates=hashed_templates)
        .first()
        .asDict(True)
    )
    return LicenceModel(
        classifier, calibrate(scored_df, config.error_cost), result["templates"]
    )


def scan_licences(
    docs_df: DataFrame, model: LicenceModel, min_similarity: float = 0.7
) -> DataFrame:
    """Detect licences and add the ``notices``, ``families`` and ``licence`` columns.

    ``notices`` lists each paragraph not classified as prose: its zero-based index, its text, the
    predicted class and calibrated probability, its similarity to the class's closest template, and
    its family. The family is 'unknown' unless both probability and similarity reach their
    thresholds. A paragraph that grants several families is listed once per family.

    ``families`` holds the confirmed families, sorted. A rights-reserved notice with a copyright
    does not make a document proprietary if it also grants a licence. ``licence`` is the family with
    the highest evidence score; earlier paragraphs weigh more and ties are broken by name. It is
    'unknown' if no family is confirmed, or 'none' if there are no notices.

    Every paragraph is classified, regardless of text length. Null or empty text has no notices.
    Rows are processed independently: duplicates get the same result, and empty input gives empty
    output.
    """
    # On an in-memory table, Spark would evaluate a plain projection before constant folding.
    df = nest_input_columns(docs_df, given="coalesce(string(text), '')")
    df = extend(
        evaluate_once(df, "content", "given"),
        notices=_detect_notices(model, min_similarity),
    )

    granted = f"filter(notices, n -> n.family NOT IN ({quote(UNKNOWN)}, {quote(PROPRIETARY)}))"
    has_grant_and_copyright = (
        f"size({granted}) > 0 AND {matches('content', _COPYRIGHT)}"
    )
    confirmed = f"filter(notices, n -> n.family != {quote(UNKNOWN)})"
    df = extend(df, confirmed=f"IF({has_grant_and_copyright}, {granted}, {confirmed})")
    df = extend(df, families="sort_array(array_distinct(confirmed.family))")

    weight = (
        "IF(n.family = family, n.probability * n.similarity / (1 + n.paragraph), 0D)"
    )
    evidence = f"aggregate(confirmed, 0D, (total, n) -> total + {weight})"
    best_family = f"array_min(transform(families, family -> struct(-{evidence}, family AS name))).name"
    fallback = case_when([("size(notices) > 0", quote(UNKNOWN))], quote(NONE))
    df = extend(df, licence=f"coalesce({best_family}, {fallback})")
    return unnest_input_columns(df, "notices", "families", "licence")


def _detect_notices(model: LicenceModel, min_similarity: float) -> Sql:
    classes = model.classifier.classes
    calibration = model.calibration
    scored_paragraph = struct(
        number="i", text="text", logits=model.classifier.logits(_hash_ngrams("text"))
    )
    paragraphs = f"transform(split(content, {quote(_PARAGRAPH_BREAK)}), (text, i) -> {scored_paragraph})"
    is_notice = f"{argmax_class('p.logits')} != {classes.index(NONE)} AND {matches('p.text', _WORD)}"

    # A paragraph may grant several families, so score each against 'none' and 'unknown' only.
    baseline_labels = (
        str(label) for label, name in enumerate(classes) if name in (NONE, UNKNOWN)
    )
    odds = f"exp((p.logits[rival] - logit) / {calibration.temperature}D)"
    competing_labels = f"array_remove(array({', '.join(baseline_labels)}), label)"
    similarity = _template_similarity(
        f"{complex_literal(model.templates, _TEMPLATES_TYPE)}[label]"
    )
    needs_similarity = (
        f"chance >= {calibration.threshold}D OR logit = array_max(p.logits)"
    )
    candidate_struct = struct(
        paragraph="p.number",
        text="p.text",
        predicted=f"{string_array(classes)}[label]",
        probability="chance",
        similarity=f"IF({needs_similarity}, {similarity}, 0D)",
    )
    probability = (
        f"1 / aggregate({competing_labels}, 1D, (total, rival) -> total + {odds})"
    )
    candidate = let("chance", probability, candidate_struct)
    paragraph_ngrams = f"array_distinct({_hash_ngrams('p.text')})"
    candidates = let(
        "present",
        paragraph_ngrams,
        f"transform(p.logits, (logit, label) -> {candidate})",
    )

    def to_notices(selected_candidates: Sql, family: Sql) -> Sql:
        fields = ("paragraph", "text", "predicted", "probability", "similarity")
        notice = struct(**{name: f"c.{name}" for name in fields}, family=family)
        return f"transform({selected_candidates}, c -> {notice})"

    is_confirmed = f"c.probability >= {calibration.threshold}D AND c.similarity >= {min_similarity}D"
    confirmed = to_notices(f"filter(candidates, c -> {is_confirmed})", "c.predicted")
    fallback = to_notices(
        f"array(candidates[{argmax_class('p.logits')}])", quote(UNKNOWN)
    )
    selected_notices = (
        f"IF(exists(candidates, c -> {is_confirmed}), {confirmed}, {fallback})"
    )
    paragraph_notices = let("candidates", candidates, selected_notices)
    return f"flatten(transform(filter({paragraphs}, p -> {is_notice}), p -> {paragraph_notices}))"


def _template_similarity(templates: Sql) -> Sql:
    """Build SQL for the highest fraction of any template's wording n-grams found in ``present``.

    Only templates whose name matches in full are considered. A title has no surrounding wording, so
    the fraction of the paragraph covered by the name plus one word is used instead when higher.
    """
    wording_overlap = (
        "try_divide(size(array_intersect(t.wording, present)), size(t.wording))"
    )
    score = f"greatest({wording_overlap}, IF(size(t.name) > 1, (size(t.name) + 2) / size(present), 0D))"
    name_matches = f"filter({templates}, t -> forall(t.name, ngram -> array_contains(present, ngram)))"
    return (
        f"least(coalesce(array_max(transform({name_matches}, t -> {score})), 0D), 1D)"
    )


def _hash_ngrams(text: Sql) -> Sql:
    """Build SQL that hashes the lower-cased word unigrams and bigrams of a text."""
    unigrams = f"transform(regexp_extract_all(lower({text}), {quote(_WORD)}, 0), w -> xxhash64(w))"
    bigrams = "transform(slice(words, 2, size(words)), (word, at) -> xxhash64(words[at], word))"
    return let("words", unigrams, f"concat(words, {bigrams})")


def _fit_classifier(
    sample: Sequence[tuple[str, list[int]]], config: TrainingConfig
) -> Classifier:
    """Fit an L1-regularised multinomial logistic regression using adaptive dual averaging.

    Each step updates only the n-grams of one paragraph. A weight stays at zero until its cumulative
    gradient exceeds the penalty, so n-grams from ordinary prose are pruned from the model.
    """
    classes = (NONE, *sorted({family for family, _ in sample} - {NONE}))
    counts = Counter(ngram for _, ngrams in sample for ngram in ngrams)
    ngrams = tuple(
        ngram for ngram, n in counts.items() if n >= config.min_feature_paragraphs
    )
    row_by_ngram = {ngram: row for row, ngram in enumerate(ngrams)}
    labels = [classes.index(family) for family, _ in sample]
    features = [
        np.array(
            [
                *(
                    row_by_ngram[ngram]
                    for ngram in paragraph_ngrams
                    if ngram in row_by_ngram
                ),
                len(ngrams),
            ]
        )
        for _, paragraph_ngrams in sample
    ]

    grad_sums = np.zeros((len(ngrams) + 1, len(classes)))
    squared_grad_sums = np.ones(grad_sums.shape)

    def compute_weights(rows: np.ndarray | slice) -> np.ndarray:
        soft_thresholded = grad_sums[rows] - grad_sums[rows].clip(
            -config.l1_penalty, config.l1_penalty
        )
        return (
            -config.learning_rate * soft_thresholded / np.sqrt(squared_grad_sums[rows])
        )

    rng = np.random.default_rng(config.seed)
    for _ in range(config.epochs):
        for example_idx in rng.permutation(len(sample)):
            rows = features[example_idx]
            logits = compute_weights(rows).sum(axis=0)
            errors = np.exp(logits - logits.max())
            errors /= errors.sum()
            errors[labels[example_idx]] -= 1
            grad_sums[rows] += errors
            squared_grad_sums[rows] += errors**2
    weights = compute_weights(slice(None)).round(2)
    is_nonzero = weights[:-1].any(axis=1)
    return Classifier(
        classes, tuple(compress(ngrams, is_nonzero)), weights[[*is_nonzero, True]]
    )

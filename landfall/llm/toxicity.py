"""Train a toxicity classifier from confirmed toxic examples and unlabelled text.

Training minimises the non-negative positive-unlabelled (PU) risk (Kiryo et al., NeurIPS 2017). No
text is assumed to be negative: the loss on negatives is estimated as the loss on unlabelled text,
minus the contribution of the positives it is expected to contain given the class prior.

The model is linear in the counts of hashed character n-grams within words, so it generalises to
unseen forms of a known stem. Spark vectorises a bounded sample into sparse rows, NumPy fits the
model on the driver, and Spark scores every text.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    log,
    min_by,
    struct,
    when,
    xxhash64,
)

from landfall.functions.text import column
from landfall.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    window_hashes,
)
from landfall.llm.tables import store
from landfall.llm.texts import (
    as_list,
    map_text_batches,
    iter_batch_slices,
    split_words,
    sanitize_text,
)
from landfall.operators.reshape import repartition_if_few_partitions, union_all

# Size limits for the training sample. They do not apply to scoring.
MAX_POSITIVES = 5_000
MAX_UNLABELLED = 20_000

NGRAM_LENGTHS = range(4, 9)
FEATURE_HASH_BITS = 22
FEATURE_SLICE_BYTES = 1 << 20

# Critical value of the likelihood-ratio statistic at p = 0.001.
CHI_SQUARED_THRESHOLD = 10.83

TRAINING_STEPS = 300
LEARNING_RATE = 0.05
REGULARISATION_STRENGTH = 2e-5

POSITIVE = "positive"
UNLABELLED = "unlabelled"
REVIEWED = "reviewed"


class ToxicityClassifier(NamedTuple):
    """A linear model over selected hashed features. All other features have zero weight."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per example."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    size: int

    def margins(self, parameters: np.ndarray) -> np.ndarray:
        """Return each row's log-odds. ``parameters`` holds the weights followed by the bias."""
        terms = parameters[self.columns] * self.values
        return np.bincount(self.rows, terms, self.size) + parameters[-1]

    def gradient(self, margin_gradients: np.ndarray, width: int) -> np.ndarray:
        """Return the gradient of the mean loss, given the loss derivative at each row's margin."""
        weight_gradients = np.bincount(
            self.columns, margin_gradients[self.rows] * self.values, width
        )
        return np.append(weight_gradients, margin_gradients.sum()) / self.size


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityClassifier:
    """Train on up to ``max_positives`` documents labelled 1 and ``max_unlabelled`` of any kind.

    ``prior`` is the fraction of documents that are toxic. If omitted, it is estimated from up to
    ``max_unlabelled`` labels, which is the only use of 0 labels. Pass it explicitly if only toxic
    documents were labelled. Sampling uses a hash of the id, so it is deterministic.

    Null labels and rows with a null id are ignored. Duplicate rows, duplicate texts and most
    near-duplicates count once. Null texts are treated as empty, and long texts are not truncated.
    With no positive examples, as with empty input, the model predicts the prior for every text.
    Other columns are ignored.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("The prior must lie between 0 and 1")
    ids = column(doc_id).cast("bigint").alias("id")
    docs = docs.select(ids, sanitize_text(text).alias("text"))
    labels = labels.select(ids, column(label).cast("int").alias("label")).dropna()
    sample = _sample_training_data(docs, labels, max_positives, max_unlabelled)
    role = col("role")
    positive_count, unlabelled_count, reviewed_count, toxic_count = sample.agg(
        *[count_if(role == name) for name in (POSITIVE, UNLABELLED, REVIEWED)],
        count_if(col("label") == 1),
    ).first()
    prior = prior or (toxic_count + 1) / (reviewed_count + 2)
    if not (positive_count and unlabelled_count):
        return ToxicityClassifier(
            np.zeros(0, np.int64), np.zeros(0), np.log(prior / (1 - prior))
        )

    examples = repartition_if_few_partitions(sample.where(role != REVIEWED), "id")
    features = _select_features(examples, positive_count, unlabelled_count, prior)
    schema = "role string, id bigint, columns array<bigint>, values array<double>"
    sparse_rows = examples.mapInArrow(
        partial(_vectorise_batches, features=features), schema
    ).toArrow()
    matrices = _build_sparse_matrix(sparse_rows, POSITIVE), _build_sparse_matrix(
        sparse_rows, UNLABELLED
    )
    parameters = fit_pu_logistic_regression(*matrices, len(features), prior)
    return ToxicityClassifier(features, parameters[:-1], parameters[-1])


def score_documents(
    docs: DataFrame, classifier: ToxicityClassifier, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that each full text is toxic, without a shuffle.

    Null and empty texts get the classifier's minimum score. Duplicate rows are each scored, and
    empty input gives empty output. Other columns pass through unchanged, including nulls, except
    that an existing ``score`` column is overwritten.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        word_ids, features = _extract_char_ngrams(words.vocabulary)
        weights = np.zeros(1 << FEATURE_HASH_BITS)
        weights[classifier.features] = classifier.weights
        word_weights = np.bincount(word_ids, weights[features], len(words.vocabulary))
        margins = (
            words.sum_per_text(word_weights)
            * _length_normalisation_factor(words.lengths)
            + classifier.bias
        )
        return pa.array(_sigmoid(margins))

    return docs.withColumn(
        "score", map_text_batches(score_batch, "double", sanitize_text(text))
    )


def fit_pu_logistic_regression(
    positives: SparseMatrix, unlabelled: SparseMatrix, width: int, prior: float
) -> np.ndarray:
    """Fit a logistic model with Adam and return its non-negative weights followed by the bias.

    The estimated risk on negatives only falls below zero through overfitting. When it does, the
    step performs gradient ascent on that term instead of gradient descent on the total risk.
    """
    parameters = np.append(np.full(width, 0.1), np.log(prior / (1 - prior)))
    first_moment, second_moment = np.zeros((2, width + 1))
    for step in range(1, TRAINING_STEPS + 1):
        positive_margins = positives.margins(parameters)
        unlabelled_margins = unlabelled.margins(parameters)
        negative_risk = (
            np.logaddexp(0, unlabelled_margins).mean()
            - prior * np.logaddexp(0, positive_margins).mean()
        )
        gradient = unlabelled.gradient(_sigmoid(unlabelled_margins), width)
        gradient -= prior * positives.gradient(_sigmoid(positive_margins), width)
        if negative_risk < 0:
            gradient = -gradient
        else:
            gradient += prior * positives.gradient(
                _sigmoid(positive_margins) - 1, width
            )
        gradient[:-1] += REGULARISATION_STRENGTH * (1 + parameters[:-1])
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        parameters -= LEARNING_RATE * (1 - step / TRAINING_STEPS) * direction
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_positives: int, max_unlabelled: int
) -> DataFrame:
    """Sample and deduplicate texts by ``role``. Only reviewed rows, used for the prior, have labels."""

    def sample_role(df: DataFrame, role: str, max_rows: int) -> DataFrame:
        sampled = (
            df.distinct()
            .orderBy(xxhash64(lit(role), "id"), *df.columns)
            .limit(max_rows)
        )
        return sampled.withColumn("role", lit(role))

    sampled_ids = union_all(
        [
            sample_role(
                labels.where("label = 1").select("id"), POSITIVE, max_positives
            ),
            sample_role(docs.select("id").dropna(), UNLABELLED, max_unlabelled),
            sample_role(labels, REVIEWED, max_unlabelled),
        ]
    )
    return store(
        docs.join(broadcast(sampled_ids), "id")
        .groupBy("role", "id")
        .agg(F.max("label").alias("label"), F.max("text").alias("text"))
        .withColumn("family", map_text_batches(_min_hash, "bigint", col("text")))
        .groupBy("role", "family")
        .agg(min_by(struct("id", "label", "text"), "id").alias("example"))
        .select("role", "example.*")
    )[0]


def _select_features(
    examples: DataFrame, positive_count: int, unlabelled_count: int, prior: float
) -> np.ndarray:
    """Return the sorted features with a significant (G-test) and large lift in positive examples.

    A feature exclusive to toxic text has a lift of ``1 / prior``; the threshold is its square root.
    """

    def log_likelihood(doc_frequency: Column, total: int) -> Column:
        counts = doc_frequency, total - doc_frequency
        return sum(
            when(count > 0, count * log(count / total)).otherwise(0) for count in counts
        )

    positive_freq = F.sum(POSITIVE)
    unlabelled_freq = F.sum(UNLABELLED)
    unpooled_log_likelihood = log_likelihood(
        positive_freq, positive_count
    ) + log_likelihood(unlabelled_freq, unlabelled_count)
    g_statistic = 2 * (
        unpooled_log_likelihood
        - log_likelihood(
            positive_freq + unlabelled_freq, positive_count + unlabelled_count
        )
    )
    is_informative = (g_statistic > CHI_SQUARED_THRESHOLD) & (
        positive_freq / positive_count * prior**0.5 > unlabelled_freq / unlabelled_count
    )
    schema = f"feature bigint, {POSITIVE} int, {UNLABELLED} int"
    by_feature = examples.mapInArrow(_count_document_frequencies, schema).groupBy(
        "feature"
    )
    selected = by_feature.agg(is_informative.alias("is_telling")).where("is_telling")
    return np.sort(selected.toArrow()["feature"].to_numpy())


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each feature's document frequency per role within one partition."""
    doc_frequencies = np.zeros((2, 1 << FEATURE_HASH_BITS), np.int32)
    for examples in _split_batches(batches):
        rows, features, _ = _extract_text_features(examples["text"])
        roles = np.asarray(pc.equal(examples["role"], UNLABELLED), np.intp)
        np.add.at(
            doc_frequencies.ravel(),
            roles[rows] << FEATURE_HASH_BITS | features,
            np.int32(1),
        )
    seen_features = np.flatnonzero(doc_frequencies.any(axis=0))
    yield pa.record_batch(
        [seen_features, *doc_frequencies[:, seen_features]],
        ["feature", POSITIVE, UNLABELLED],
    )


def _vectorise_batches(
    batches: Iterator[pa.RecordBatch], features: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for examples in _split_batches(batches):
        rows, matched_features, values = _extract_text_features(
            examples["text"], among=features
        )
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(examples)))
        sparse_arrays = to_list_array(
            offsets, features.searchsorted(matched_features)
        ), to_list_array(offsets, values)
        names = ["role", "id", "columns", "values"]
        yield pa.record_batch([examples["role"], examples["id"], *sparse_arrays], names)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"], FEATURE_SLICE_BYTES)
    )


def _build_sparse_matrix(examples: pa.Table, role: str) -> SparseMatrix:
    examples = examples.filter(pc.equal(examples["role"], role)).sort_by("id")
    columns = examples["columns"]
    values = examples["values"]
    rows = parent_indices(pc.list_value_length(columns).to_numpy())
    flattened = (pc.list_flatten(array).to_numpy() for array in (columns, values))
    return SparseMatrix(rows, *flattened, len(examples))


def _extract_text_features(
    texts: pa.Array, among: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return row indices, feature hashes and length-normalised counts, sorted by row and feature."""
    words = split_words(texts)
    word_ids, features = _extract_char_ngrams(words.vocabulary)
    if among is not None:
        is_selected = np.isin(features, among, kind="table")
        word_ids = word_ids[is_selected]
        features = features[is_selected]
    offsets = lengths_to_offsets(np.bincount(word_ids, minlength=len(words.vocabulary)))
    word_features = to_list_array(
        offsets, features[np.argsort(word_ids, kind="stable")]
    ).take(words.ids)
    text_indices = np.repeat(words.owners, word_features.value_lengths().to_numpy())
    packed_keys = text_indices << FEATURE_HASH_BITS | word_features.values.to_numpy()
    unique_keys, counts = np.unique(packed_keys, return_counts=True)
    rows, features = np.divmod(unique_keys, 1 << FEATURE_HASH_BITS)
    return rows, features, counts * _length_normalisation_factor(words.lengths)[rows]


def _extract_char_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary index and hash of each lowercase n-gram, including word boundaries."""
    words = as_list(pc.utf8_lower(vocabulary))
    encoded = f" {' '.join(words)} ".encode("utf-32-le")
    code_points = np.frombuffer(encoded, np.uint32).astype(np.uint64)
    # Treat non-alphanumeric Latin-1 characters as word boundaries.
    is_boundary = np.isin(
        code_points, [code for code in range(256) if not chr(code).isalnum()]
    )
    code_points[is_boundary] = ord(" ")
    cumulative_boundaries = lengths_to_offsets(is_boundary)
    char_word_ids = parent_indices(np.fromiter(map(len, words), np.int64) + 1)
    word_ids, features = [], []
    for length in NGRAM_LENGTHS:
        hashes = window_hashes(code_points, length)
        interior_boundaries = (
            cumulative_boundaries[length - 1 :][: len(hashes)]
            - cumulative_boundaries[1:][: len(hashes)]
        )
        starts = np.flatnonzero(interior_boundaries == 0)
        word_ids.append(char_word_ids[starts].astype(np.int32))
        features.append((hashes[starts] >> (64 - FEATURE_HASH_BITS)).astype(np.int32))
    return np.concatenate(word_ids), np.concatenate(features)


def _min_hash(texts: pa.Array) -> pa.Array:
    """Return each text's MinHash over word trigrams, or over words if it has fewer than three."""
    words = split_words(texts)
    hashes = words.vocabulary_hashes()[words.ids]
    min_hashes = np.full(len(texts), np.iinfo(np.uint64).max)
    is_same_text = words.owners[:-2] == words.owners[2:]
    is_short = words.lengths[words.owners] < 3
    np.minimum.at(
        min_hashes,
        words.owners[2:][is_same_text],
        window_hashes(hashes, 3)[is_same_text],
    )
    np.minimum.at(min_hashes, words.owners[is_short], hashes[is_short])
    return pa.array(min_hashes.view(np.int64))


def _length_normalisation_factor(lengths: np.ndarray) -> np.ndarray:
    """Return a factor that offsets count noise growing with sqrt(length); it is 1 at 100 words."""
    return np.sqrt(150 / (lengths + 50))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))

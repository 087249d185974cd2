"""Language identification by kernel ridge regression on a string kernel.

The kernel of two texts is the number of character n-grams they share, over all lengths up to a limit, divided
by the geometric mean of their n-gram counts. The Nyström approximation represents each text by its kernel values
against a few landmark texts, which makes both training and inference linear in the corpus size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    map_from_arrays,
    row_number,
    xxhash64,
)

from gridtide.llm.arrays import pack_struct
from gridtide.llm.rows import with_struct_fields
from gridtide.llm.texts import apply_sliced_udf, text_bytes, text_or_empty
from gridtide.workspace import materialized

UNDETERMINED_LANGUAGE = "und"

# N-grams are hashed to this many bits, which bounds the model size regardless of landmark length.
_GRAM_BITS = 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MATMUL_BATCH_SIZE = 64
_NUM_TRAINING_TASKS = 8


class SpectrumKernel:
    """Maps texts to feature vectors whose dot product with a landmark's vector is the kernel value.

    ``grams`` holds the n-gram hashes used as feature columns.
    """

    def __init__(self, grams: np.ndarray, max_gram: int):
        self.max_gram = max_gram
        self.n_columns = len(grams)
        self._column_of = np.full(1 << _GRAM_BITS, len(grams), np.int32)
        self._column_of[grams] = np.arange(len(grams))

    def matrix(self, gram_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Build one feature row per n-gram set. N-grams absent from all landmarks only affect normalization."""
        features = np.zeros((len(gram_sets), self.n_columns + 1), np.float32)
        for row, grams in zip(features, gram_sets, strict=True):
            row[self._column_of[grams]] = len(grams) ** -0.5
        return features[:, :-1]

    def times(self, texts: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Multiply the feature matrix of ``texts`` by ``weights``, in batches."""
        products = np.empty((len(texts), weights.shape[1]))
        for start, stop in pairwise(
            [*range(0, len(texts), _MATMUL_BATCH_SIZE), len(texts)]
        ):
            products[start:stop] = (
                self.matrix(
                    [hash_ngrams(text, self.max_gram) for text in texts[start:stop]]
                )
                @ weights
            )
        return products


@dataclass(frozen=True)
class LanguageModel:
    """One regression per language. ``weights`` is the landmark feature matrix times the fitted coefficients."""

    languages: tuple[str, ...]
    spectrum: SpectrumKernel
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a (lang_pred, score) struct for each UTF-8 encoded text."""
        decoded = _decode_texts(texts)
        outputs = self.spectrum.times(decoded, self.weights)
        predictions = np.full(len(decoded), len(self.languages))
        scores = np.zeros(len(decoded))
        if self.languages:
            scorable = np.flatnonzero([any(map(str.isalpha, text)) for text in decoded])
            clipped = np.maximum(outputs[scorable], 0)
            predictions[scorable] = outputs[scorable].argmax(axis=1)
            scores[scorable] = (
                clipped.max(axis=1) / np.maximum(clipped.sum(axis=1), 1e-9)
            ).round(4)
        return pack_struct(
            lang_pred=pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(
                predictions
            ),
            score=scores,
        )


def hash_ngrams(text: str, max_gram: int) -> np.ndarray:
    """Return the distinct n-gram hashes of a text, lowercased and padded with a space at each end."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    present = np.zeros(1 << _GRAM_BITS, bool)
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for offset in range(max_gram):
        hashes = (hashes[:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
        present[hashes >> np.uint32(32 - _GRAM_BITS)] = True
    return np.flatnonzero(present)


def fit_language_model(
    labelled_df: DataFrame,
    *,
    texts_per_language: int = 1000,
    n_landmarks: int = 256,
    max_gram: int = 4,
    ridge: float = 0.1,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train on up to ``texts_per_language`` distinct, untruncated texts per language, sampled by smallest hash.

    The first sampled texts are the landmarks, split evenly across languages. Raises ``ValueError`` if there are
    more languages than landmarks. Executors accumulate the normal equations, so only the landmark n-grams and a
    few small matrices are collected to the driver. Rows with no label or no letters are ignored, and texts are
    deduplicated. If no rows remain, the model has no languages.
    """
    df = labelled_df.select(
        col(label_column).cast("string").alias("label"),
        text_or_empty(text_column).alias("text"),
    )
    df = df.filter(col("label").isNotNull() & col("text").rlike(r"\p{L}")).withColumn(
        "lot", xxhash64("text")
    )
    label_counts = dict(
        df.groupBy("label").agg(approx_count_distinct("lot")).take(n_landmarks + 1)
    )
    languages = tuple(sorted(label_counts))
    if len(languages) > n_landmarks:
        raise ValueError(f"there are more languages than the {n_landmarks} landmarks")
    if not languages:
        return LanguageModel(
            (), SpectrumKernel(np.empty(0, np.int64), max_gram), np.empty((0, 0))
        )

    with materialized(
        _sample_per_language(df, label_counts, texts_per_language)
    ) as sample:
        gram_sets = _collect_landmark_ngrams(
            sample.filter(col("turn") <= n_landmarks // len(languages)), max_gram
        )
        spectrum = SpectrumKernel(np.unique(np.concatenate(gram_sets)), max_gram)
        ktk, kty = _compute_normal_equations(sample, spectrum, gram_sets, languages)

    landmarks = spectrum.matrix(gram_sets)
    eigenvalues, eigenvectors = np.linalg.eigh(
        (landmarks @ landmarks.T).astype(np.float64)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    coef = np.linalg.solve(
        whitening.T @ ktk @ whitening + ridge * np.eye(whitening.shape[1]),
        whitening.T @ kty,
    )
    return LanguageModel(
        languages,
        spectrum,
        (landmarks.T @ (whitening @ coef).astype(np.float32)).astype(np.float64),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language with the highest output, and ``score``, its share of the positive outputs.

    Each text is classified as a whole, and no shuffle is needed. Ties go to the first language by name. A text
    that is null or has no letters gets ``und`` with score 0, as does every text if the model has no languages.
    """
    return with_struct_fields(
        docs,
        apply_sliced_udf(
            model.predict, "lang_pred string, score double", text_bytes(text_column)
        ),
    )


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def _sample_per_language(
    df: DataFrame, label_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Return the ``sample_size`` texts with the smallest hashes per language, with their rank in ``turn``."""
    # Hashes are uniform, so about twice the sample size passes this filter. Only those rows are shuffled and sorted.
    rates = map_from_arrays(
        lit(list(label_counts)),
        lit([(2 * sample_size + 50) / n for n in label_counts.values()]),
    )
    sampled = df.filter(
        col("lot") / 2.0**64 + 0.5 <= rates[col("label")]
    ).dropDuplicates(["label", "lot"])
    rank = row_number().over(Window.partitionBy("label").orderBy("lot"))
    return sampled.select(
        "label", rank.alias("turn"), text_bytes("text").alias("text")
    ).filter(col("turn") <= sample_size)


def _collect_landmark_ngrams(landmarks: DataFrame, max_gram: int) -> list[np.ndarray]:
    def pack_ngrams(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                hash_ngrams(text, max_gram).astype(np.int32).tobytes()
                for text in _decode_texts(texts)
            ],
            pa.binary(),
        )

    rows = landmarks.select(
        "turn", "label", apply_sliced_udf(pack_ngrams, "binary", col("text"))
    ).collect()
    return [np.frombuffer(grams, np.int32) for _, _, grams in sorted(rows)]


def _compute_normal_equations(
    sample: DataFrame,
    spectrum: SpectrumKernel,
    gram_sets: list[np.ndarray],
    languages: tuple[str, ...],
) -> list[np.ndarray]:
    """Compute K'K and K'Y, where K is the sample-to-landmark kernel matrix and Y the one-vs-rest targets."""
    shape = (len(gram_sets), len(gram_sets) + len(languages))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks = spectrum.matrix(gram_sets).T
        total = np.zeros(shape)
        for batch in batches:
            kernel = spectrum.times(_decode_texts(batch["text"]), landmarks)
            targets = np.eye(len(languages))[
                [languages.index(label) for label in batch["label"].to_pylist()]
            ]
            total += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        sample.repartition(_NUM_TRAINING_TASKS)
        .mapInArrow(sum_partition, "total binary")
        .collect()
    )
    return np.hsplit(
        sum(np.frombuffer(row.total).reshape(shape) for row in partial_sums),
        [len(gram_sets)],
    )

"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel.

The kernel between two sentences is the sum of the kernels between their words, so an insult is recognised even
with letters deleted or inserted. A Nyström approximation keeps the cost down: a sentence's features are its
similarities to a few landmark words, and the SVM is linear in those features. A text is scored by its
highest-margin sentences, corrected for the maximum that the same number of clean sentences would reach by chance.

The SVM is trained on sentences. Labels on longer texts are handled by multiple-instance learning (Andrews,
Tsochantaridis and Hofmann, 2002): all sentences of a clean text are clean, and training alternates between
selecting the toxic sentences (witnesses) of each toxic text and refitting. There is no built-in word list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from ledgerloom.llm.batches import (
    WordCache,
    slice_by_size,
    select_id_and_text,
    cache_per_worker,
    text_slices,
    expand_counts,
    to_valid_utf8,
)
from ledgerloom.llm.sentences import Sentences, split_sentences
from ledgerloom.llm.string_kernel import Landmarks, SubsequenceKernel
from ledgerloom.operators.joins import lookup_join
from ledgerloom.storage.scratch import materialize

_TOP_K_SENTENCES = 3
_WITNESS_ITERATIONS = 3
# A toxic text's witnesses (positive instances) are its highest-margin sentence and any other above this margin.
# A lower threshold admits clean sentences, which then stay selected because the model learns their words.
_WITNESS_MARGIN = 0.5
# Before the first SVM fit, a sentence's margin is its maximum word z-score minus this threshold.
_Z_SCORE_THRESHOLD = 3.5
_STEM_LENGTHS = range(4, 9)
# Fraction of toxic texts that calibration assumes have all their insults misspelled.
_OBFUSCATED_FRACTION = 0.1
# Margins of clean sentences are assumed to have an exponential tail above this quantile.
_CLEAN_QUANTILE = 0.99
# A single sentence's evidence saturates at this value; one clear insult contributes about 1.
_MAX_EVIDENCE = 1.5
# Approximate number of word occurrences per batch, which limits the kernel values held in memory.
_OCCURRENCES_PER_BATCH = 100_000
_NEWTON_STEPS = 30
_CALIBRATION_RIDGE = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Training runs in a single process on a hash-ordered sample of at most `rows_per_class` texts and
    `characters_per_class` characters per label. Texts are never truncated. `cost` is the SVM's C parameter,
    which trades off training error against margin width.
    """

    rows_per_class: int = 2_000
    characters_per_class: int = 3_000_000
    landmarks: int = 256
    cost: float = 1.0
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted sentence-level SVM with text-level probability calibration.

    A sentence's margin is `bias` plus `weights` times its words' similarities to the `landmarks`. The maximum
    margin of n clean sentences is about `drift` times log n above that of a single one. `calibration` holds the
    intercept and coefficients that map a text's top sentence margins, corrected for this drift, to log odds.
    """

    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    drift: float
    calibration: np.ndarray

    def word_values(self, words: pa.Array) -> pa.Array:
        """Return each word's contribution to the sentence margin."""
        # Sum row by row, since the rounding of a matrix product would depend on the rest of the batch.
        return pa.array(
            self.landmarks.compare(
                words, lambda values: np.einsum("wl,l->w", values, self.weights)
            )
        )

    def score(self, texts: pa.Array, cache: WordCache | None = None) -> np.ndarray:
        """Return the probability that each text is toxic. A text without words scores the same as a harmless one."""
        sentences = split_sentences(texts)
        margins = (
            sentences.total((cache or self.word_values)(sentences.words).to_numpy())
            + self.bias
        )
        features = _calibration_features(
            margins, sentences.text, len(texts), self.drift
        )
        return _sigmoid((features * self.calibration).sum(axis=1))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the texts, single sentences or longer, that appear in `labels` (`doc_id`, `toxic` as 0 or 1).

    Null ids, null labels and labels without a matching text are ignored. An id with conflicting labels counts as
    toxic, and duplicate ids use the lexicographically greatest text. If only one class is present, every text
    scores near that label; if there are no examples, every text scores near 0.
    """
    texts_df = select_id_and_text(docs)
    labels_df = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(toxic) AS toxic"
    ).filter("toxic IN (0, 1)")
    labels_df = labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels_df = materialize(
        lookup_join(
            labels_df, texts_df.select("doc_id").distinct(), ["doc_id"], "left_semi"
        )
    )
    label_counts = dict(labels_df.groupBy("toxic").count().collect())

    sort_keys = [xxhash64("doc_id"), "doc_id"]
    clean_df, toxic_df = (
        labels_df.filter(f"toxic = {label}")
        .orderBy(*sort_keys)
        .limit(config.rows_per_class)
        for label in (0, 1)
    )
    # The broadcast, window and collect below handle at most `rows_per_class` ids per class.
    sample = (
        texts_df.join(broadcast(clean_df.union(toxic_df)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .filter(F.length("text") <= config.characters_per_class)
        .withColumn(
            "characters",
            F.sum(F.length("text")).over(
                Window.partitionBy("toxic").orderBy(*sort_keys)
            ),
        )
        .filter(col("characters") <= config.characters_per_class)
        .toArrow()
        .sort_by("doc_id")
    )
    population_counts = np.array([label_counts.get(0, 0), label_counts.get(1, 0)])
    return fit_texts(
        sample["text"].combine_chunks(),
        sample["toxic"].to_numpy() == 1,
        config,
        population_counts,
    )


def toxicity_score(
    spark: SparkSession, model: ToxicityModel, text_column: str = "text"
) -> Column:
    """Return the probability, from 0 to 1, that the whole text is toxic. The score is independent of other rows."""
    get_cache = cache_per_worker(spark, partial(WordCache, model.word_values))

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        [],
                        *(
                            model.score(texts[rows], get_cache())
                            for rows in text_slices(texts)
                        ),
                    ]
                )
            )

    return arrow_udf(score, "double")(to_valid_utf8(text_column))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged and including duplicates."""
    return docs.filter(toxicity_score(docs.sparkSession, model) < threshold)


def fit_texts(
    texts: pa.Array,
    is_toxic: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
    population_counts: np.ndarray | None = None,
) -> ToxicityModel:
    """Fit a model on an in-memory sample. `population_counts` holds the clean and toxic text counts before sampling."""
    sentences = split_sentences(texts)
    in_toxic_text = is_toxic[sentences.text]
    if in_toxic_text.all() or not in_toxic_text.any():
        intercept_only = np.append(
            4.0 if is_toxic.any() and is_toxic.all() else -4.0,
            np.zeros(_TOP_K_SENTENCES),
        )
        return ToxicityModel(
            Landmarks(config.kernel, []), np.empty(0), -1.0, 0.0, intercept_only
        )

    word_z, max_z = _word_z_scores(sentences, is_toxic)
    landmarks = _choose_landmarks(sentences, word_z, max_z, config)
    whitening = landmarks.whitening()
    features = _sentence_features(sentences, landmarks, whitening)

    margins = sentences.greatest(max_z) - _Z_SCORE_THRESHOLD
    coef = np.zeros(features.shape[1])
    for _ in range(_WITNESS_ITERATIONS):
        is_witness = in_toxic_text & (
            (margins > _WITNESS_MARGIN) | (_rank_in_text(margins, sentences.text) == 0)
        )
        typo_features = _sentence_features(
            _augment_with_typos(sentences, is_witness, max_z), landmarks, whitening
        )
        datasets = [
            (features, is_witness - 1.0 * ~in_toxic_text),
            (typo_features, np.ones(len(typo_features))),
        ]
        coef = _fit_svm(datasets, config.cost, coef)
        margins = features @ coef.astype(np.float32)

    excess = margins[~in_toxic_text] - np.quantile(
        margins[~in_toxic_text], _CLEAN_QUANTILE
    )
    drift = float(excess[excess >= 0].mean())
    typo_margins = margins.copy()
    typo_margins[is_witness] = typo_features @ coef
    text_features = np.vstack(
        [
            _calibration_features(m, sentences.text, len(texts), drift)
            for m in (margins, typo_margins)
        ]
    )
    sample_counts = np.bincount(is_toxic, minlength=2)
    class_weights = (
        np.ones(2)
        if population_counts is None
        else population_counts / population_counts.sum() * len(is_toxic) / sample_counts
    )
    sample_weights = np.outer(
        [1 - _OBFUSCATED_FRACTION, _OBFUSCATED_FRACTION],
        class_weights[is_toxic.astype(int)],
    ).ravel()
    calibration = _fit_logistic(text_features, np.tile(is_toxic, 2), sample_weights)
    return ToxicityModel(
        landmarks, whitening @ coef[:-1], float(coef[-1]), drift, calibration
    )


def _word_z_scores(
    sentences: Sentences, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute z-scores for how overrepresented each word is in toxic texts.

    Returns each word's own z-score, and the maximum over the word and its stems (prefixes), since each form of an
    inflected insult may be too rare to be significant. Sentences are deduplicated to their first occurrence;
    otherwise every word of a heavily duplicated toxic text would score high.
    """
    signatures = sentences.total(np.random.default_rng(0).random(len(sentences.words)))
    is_first_occurrence = np.isin(
        sentences.sentence, np.unique(signatures, return_index=True)[1]
    )
    word_text_keys = sentences.word * len(is_toxic) + sentences.text[sentences.sentence]
    word_idx, text_idx = np.divmod(
        np.unique(word_text_keys[is_first_occurrence]), len(is_toxic)
    )
    base_rate = (is_toxic[text_idx].sum() + 1) / (len(text_idx) + 2)
    doc_freq, toxic_doc_freq = (
        np.bincount(word_idx, weights, len(sentences.words))
        for weights in (None, is_toxic[text_idx])
    )

    def compute_z_scores(n_toxic: np.ndarray, n_total: np.ndarray) -> np.ndarray:
        return (n_toxic - base_rate * n_total) / np.sqrt(
            (n_total + 1) * base_rate * (1 - base_rate)
        )

    word_z = max_z = compute_z_scores(toxic_doc_freq, doc_freq)
    for length in _STEM_LENGTHS:
        stem_idx = (
            pc.utf8_slice_codeunits(sentences.words, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        n_toxic, n_total = (
            np.bincount(stem_idx, counts)[stem_idx]
            for counts in (toxic_doc_freq, doc_freq)
        )
        # A stem only raises its words' scores if its toxic rate is closer to 1 than to the base rate.
        is_predictive = (n_toxic > n_total * (1 + base_rate) / 2) & (word_z > 0)
        max_z = np.where(
            is_predictive, np.maximum(max_z, compute_z_scores(n_toxic, n_total)), max_z
        )
    return word_z, max_z


def _choose_landmarks(
    sentences: Sentences, word_z: np.ndarray, max_z: np.ndarray, config: TrainingConfig
) -> Landmarks:
    """Select the top words by word or stem z-score, plus hard negatives: frequent clean words that resemble them."""
    ranks = (
        np.argsort(np.argsort(-scores, kind="stable"))
        for scores in (word_z, word_z + max_z)
    )
    positives = np.argsort(np.minimum(*ranks), kind="stable")[
        : max(config.landmarks * 3 // 4, 1)
    ]
    positive_landmarks = Landmarks(
        config.kernel, sentences.words.take(positives).to_pylist()
    )
    max_similarity = positive_landmarks.compare(
        sentences.words, lambda values: values.max(axis=1)
    )
    confusion_scores = (
        max_similarity
        * np.sqrt(np.bincount(sentences.word, minlength=len(max_z)))
        * (max_z < 1)
    )
    confusion_scores[positives] = 0
    hard_negatives = np.argsort(-confusion_scores, kind="stable")[
        : config.landmarks - len(positives)
    ]
    return Landmarks(
        config.kernel,
        sentences.words.take(np.union1d(positives, hard_negatives)).to_pylist(),
    )


def _augment_with_typos(
    sentences: Sentences, is_witness: np.ndarray, z_scores: np.ndarray
) -> Sentences:
    """Return the witness sentences with a random letter inserted into their highest-scoring words.

    This makes the SVM robust to typos. Other words are left unchanged so it does not learn that misspelling
    itself is toxic.
    """
    witness_idx = np.flatnonzero(is_witness)
    in_witness = is_witness[sentences.sentence]
    word_idx = sentences.word[in_witness]
    sentence_idx = sentences.sentence[in_witness]
    rng = np.random.default_rng(0)
    words = sentences.words.take(word_idx).to_pylist()
    for i in np.flatnonzero(
        z_scores[word_idx]
        >= np.minimum(sentences.greatest(z_scores)[sentence_idx], _Z_SCORE_THRESHOLD)
    ):
        position = rng.integers(1, max(len(words[i]), 2))
        words[i] = (
            words[i][:position]
            + chr(rng.integers(ord("a"), ord("z") + 1))
            + words[i][position:]
        )
    dict_encoded = pa.array(words, pa.string()).dictionary_encode()
    new_sentence_idx = np.searchsorted(witness_idx, sentence_idx)
    return Sentences(
        dict_encoded.dictionary,
        dict_encoded.indices.to_numpy(),
        new_sentence_idx,
        sentences.text[witness_idx],
    )


def _sentence_features(
    sentences: Sentences, landmarks: Landmarks, whitening: np.ndarray
) -> np.ndarray:
    """Sum the word features of each sentence, with a final column of ones for the bias term."""
    features = np.ones((len(sentences.text), whitening.shape[1] + 1), np.float32)
    offsets = np.searchsorted(sentences.sentence, np.arange(len(features) + 1))
    for rows in slice_by_size(np.diff(offsets), _OCCURRENCES_PER_BATCH):
        starts = offsets[rows] - offsets[rows.start]
        lengths = np.diff(offsets)[rows]
        unique_idx, inverse = np.unique(
            sentences.word[offsets[rows.start] : offsets[rows.stop]],
            return_inverse=True,
        )
        similarity = landmarks.compare(sentences.words.take(unique_idx))
        sums = similarity[inverse[starts]]
        for position in range(1, lengths.max()):
            sums[lengths > position] += similarity[
                inverse[starts[lengths > position] + position]
            ]
        features[rows, :-1] = sums @ whitening.astype(np.float32)
    return features


def _fit_svm(
    datasets: list[tuple[np.ndarray, np.ndarray]], cost: float, initial_coef: np.ndarray
) -> np.ndarray:
    """Minimise the squared hinge loss by Newton's method (Keerthi and DeCoste, 2005).

    Each dataset is a (features, labels) pair with labels of +1 or -1; rows labelled 0 are ignored.
    """
    ridge = np.append(np.ones(len(initial_coef) - 1), 1e-6)

    def compute_slacks(coef: np.ndarray) -> Iterator[np.ndarray]:
        for features, labels in datasets:
            yield np.abs(labels) * np.maximum(
                1 - labels * (features @ coef.astype(np.float32)), 0
            )

    def compute_loss(coef: np.ndarray) -> float:
        return ridge @ coef**2 + cost * sum(
            slack @ slack for slack in compute_slacks(coef)
        )

    coef, loss = initial_coef, compute_loss(initial_coef)
    for _ in range(_NEWTON_STEPS):
        hessian = np.diag(ridge / cost)
        rhs = np.zeros(len(ridge))
        for (features, labels), slack in zip(
            datasets, compute_slacks(coef), strict=True
        ):
            for rows in np.array_split(np.flatnonzero(slack), len(slack) // 4096 + 1):
                support_vectors = features[rows].astype(float)
                hessian = hessian + support_vectors.T @ support_vectors
                rhs = rhs + labels[rows] @ support_vectors
        step = np.linalg.solve(hessian, rhs) - coef
        candidates = (coef + step / 2**halvings for halvings in range(10))
        coef = next(
            (candidate for candidate in candidates if compute_loss(candidate) < loss),
            coef,
        )
        previous_loss, loss = loss, compute_loss(coef)
        if loss > 0.999 * previous_loss:
            break
    return coef


def _rank_in_text(margins: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Rank the sentences within each text by descending margin, starting at 0. Ties keep their original order."""
    rank = np.empty(len(text_idx), np.int64)
    rank[np.lexsort((-margins, text_idx))] = expand_counts(np.bincount(text_idx))[1]
    return rank


def _calibration_features(
    margins: np.ndarray, text_idx: np.ndarray, n_texts: int, drift: float
) -> np.ndarray:
    """Build per-text features: an intercept and the top-k sentence margins, drift-corrected, rescaled and saturated."""
    features = np.zeros((n_texts, 1 + _TOP_K_SENTENCES))
    features[:, 0] = 1
    rank = _rank_in_text(margins, text_idx)
    is_top_k = rank < _TOP_K_SENTENCES
    adjusted_margins = np.maximum(
        margins[is_top_k]
        + 1
        - drift * np.log(np.bincount(text_idx)[text_idx[is_top_k]]),
        0,
    )
    features[text_idx[is_top_k], 1 + rank[is_top_k]] = _MAX_EVIDENCE * np.tanh(
        adjusted_margins / 2 / _MAX_EVIDENCE
    )
    return features


def _fit_logistic(
    features: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression by Newton's method. Slopes are clipped at 0, so more evidence never lowers a score."""
    ridge = np.diag([1e-3, *[_CALIBRATION_RIDGE] * _TOP_K_SENTENCES])
    coef = np.zeros(len(ridge))
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(features @ coef)
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features + ridge
        step = np.linalg.solve(
            hessian,
            features.T @ (sample_weights * (predicted - is_toxic)) + ridge @ coef,
        )
        coef -= step / max(np.abs(step).max() / 2, 1)
    return np.append(coef[0], np.maximum(coef[1:], 0))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))

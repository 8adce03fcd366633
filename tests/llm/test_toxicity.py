"""Tests for the string kernel against its definition and the classifier on unseen text. The insults are synthetic."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm.queries import train_toxicity_model, toxicity_scores
from ledgerloom.llm.sentences import split_sentences
from ledgerloom.llm.string_kernel import Landmarks, SubsequenceKernel
from ledgerloom.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    toxicity_score,
)
from tests.llm.support import (
    EDGE_CASE_DOCS,
    TABLES,
    documents,
    make_prose,
    sample_rows,
    write_corpus,
)
from tests.support import make_df, collect_ordered, rows

INSULTS = ["stupid", "idiot", "moron", "pathetic", "worthless"]
WORDS = [*INSULTS, "stuupid", "studio", "a", "aaaa", "été", "漢字"]


def subsequences(word, kernel):
    padded, weights = f"^{word}^", Counter()
    for indices in combinations(range(len(padded)), 3):
        if (gap := indices[2] - indices[0] - 2) <= kernel.max_gap:
            weights[tuple(padded[i] for i in indices)] += kernel.decay**gap
    norm = math.hypot(*weights.values())
    return {subsequence: weight / norm for subsequence, weight in weights.items()}


def reference_kernel(left, right, kernel):
    left, right = subsequences(left, kernel), subsequences(right, kernel)
    return (
        sum(weight * right.get(subsequence, 0) for subsequence, weight in left.items())
        ** kernel.degree
    )


def labelled_sentences(count):
    rng = random.Random(0)
    for doc_id in range(count):
        words = make_prose(7, seed=doc_id).split()
        is_toxic = doc_id % 4 == 0
        if is_toxic:
            words.insert(rng.randrange(7), rng.choice(INSULTS))
        yield doc_id, " ".join(words), int(is_toxic)


def fit(spark, examples, config=TrainingConfig(landmarks=64)):
    docs_df = documents(spark, [(doc_id, text) for doc_id, text, _ in examples])
    labels_df = make_df(
        spark, TABLES["labels"], [(doc_id, label) for doc_id, _, label in examples]
    )
    return fit_toxicity(docs_df, labels_df, config)


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "no id", 1),
        (9001, None, 0),
        (9002, "", 1),
        (9003, "no label", None),
        *[(9004, "ba ke", 0)] * 2,
    ]
    return fit(spark, [*labelled_sentences(800), *edge_cases])


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel(decay=0.5, max_gap=20, degree=1)]
)
def test_kernel_sums_all_gapped_subsequences(kernel):
    expected = [
        [reference_kernel(word, landmark, kernel) for landmark in WORDS[::2]]
        for word in WORDS
    ]
    np.testing.assert_allclose(
        Landmarks(kernel, WORDS[::2]).compare(pa.array(WORDS)), expected, atol=1e-5
    )


def test_landmark_features_reproduce_kernel_matrix():
    landmarks = Landmarks(SubsequenceKernel(), WORDS)
    kernel_matrix = landmarks.compare(pa.array(WORDS))
    features = kernel_matrix @ landmarks.whitening()
    np.testing.assert_allclose(features @ features.T, kernel_matrix, atol=1e-4)


def test_split_sentences_normalizes_words_and_joins_spelled_out_letters():
    sentences = split_sentences(
        pa.array(["You I.D.I.O.T! So s t u p i d\nＯＫ ok", "", "next"])
    )
    words = sentences.words.take(sentences.word).to_pylist()
    words_by_sentence = [
        {
            word
            for word, sentence_id in zip(words, sentences.sentence, strict=True)
            if sentence_id == i
        }
        for i in range(4)
    ]
    assert words_by_sentence == [
        {"you", "idiot"},
        {"so", "stupid", *"tupid"},
        {"ok"},
        {"next"},
    ]
    assert sentences.text.tolist() == [0, 0, 0, 2]


def test_split_sentences_removes_repeated_and_filler_characters():
    words = split_sentences(pa.array(["sooooo good d ddd ixdxixoxt 𐐐𐐐𐐐 ßßß"])).words
    assert words.to_pylist() == ["so", "good", "d", "idiot", "𐐸𐐸𐐸", "ßßß"]


@pytest.mark.parametrize(
    "insult",
    [
        *"idiot MORON stuupid stupxid pathxetic worthles i-d-i-o-t stu*pid moroooon m7o7r7o7n".split(),
        "m o r o n",
    ],
)
def test_detects_insults_with_inserted_or_deleted_characters(model, insult):
    assert (
        model.score(
            pa.array(
                [f"{make_prose(5, seed=9000)} {insult} {make_prose(3, seed=9001)}"]
            )
        )[0]
        >= 0.5
    )


def test_benign_texts_score_low_even_with_words_resembling_insults(model):
    texts = [make_prose(200, seed) for seed in range(9000, 9050)] + [
        "the studio is worth a morning",
        "an idiom",
        "",
    ]
    assert model.score(pa.array(texts)).max() < 0.5


def test_detects_insult_at_end_of_long_text(model):
    long_text = make_prose(100_000)
    scores = model.score(
        pa.array(
            [long_text, f"{long_text} moron", long_text.replace(".", "") + " moron"]
        )
    )
    assert (scores >= 0.5).tolist() == [False, True, True]


def test_score_depends_only_on_text(spark, model, odd_docs):
    expected = Counter(
        (doc_id, round(model.score(pa.array([text or ""]))[0], 9))
        for doc_id, text in EDGE_CASE_DOCS
    )
    assert rows(odd_docs.select("doc_id", toxicity_score(spark, model))) == expected


def test_drops_toxic_rows_and_leaves_others_unchanged(spark, model, odd_docs):
    docs_df = documents(
        spark,
        [*EDGE_CASE_DOCS, (20, "you idiot"), (20, "you idiot"), (None, "so stupid")],
    )
    assert rows(drop_toxic(docs_df, model)) == rows(odd_docs)


@pytest.mark.parametrize(
    ("labels", "toxic"), [([], False), ([0, 0], False), ([1, 1], True)]
)
def test_empty_or_single_class_training_set_gives_constant_predictions(
    spark, labels, toxic
):
    constant_model = fit(
        spark, [(doc_id, "some text", label) for doc_id, label in enumerate(labels)]
    )
    assert (
        constant_model.score(pa.array(["some text", "other", ""])) >= 0.5
    ).tolist() == [toxic] * 3


@pytest.mark.parametrize(
    "training",
    [TrainingConfig(rows_per_class=3), TrainingConfig(characters_per_class=20)],
)
def test_training_sample_respects_per_class_limits(spark, training):
    small_model = fit(
        spark,
        [(doc_id, f"word{doc_id}", doc_id % 2) for doc_id in range(10, 50)],
        training,
    )
    assert len(small_model.landmarks.words) == 6


def test_length_alone_does_not_make_a_text_toxic(spark, samples):
    labels = dict(sample_rows(samples / "sf0.01", "labels"))
    held_out_docs = [
        row
        for row in sample_rows(samples / "sf0.01", "documents")
        if zlib.crc32(str(row[0]).encode()) % 5 == 0
    ]
    long_text = " ".join(
        text for doc_id, text, *_ in held_out_docs if labels.get(doc_id) == 0
    )
    scores = train_toxicity_model(spark, str(samples / "sf0.01")).score(
        pa.array([long_text, f"{long_text} idiot"])
    )
    assert len(long_text) > 100_000
    assert (scores >= 0.5).tolist() == [False, True]


def test_predicts_held_out_labels_without_leakage(spark, samples, tmp_path):
    scores = toxicity_scores(spark, str(samples / "sf0.01")).toArrow()
    labels = dict(sample_rows(samples / "sf0.01", "labels"))
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    predictions = dict(
        collect_ordered(scores.filter(scores["held_out"]), "doc_id", "predicted")
    )
    assert held_out_ids == set(predictions) & set(labels)
    for label, min_recall in ((0, 0.95), (1, 0.7)):
        assert (
            np.mean(
                [
                    predictions[doc_id] == label
                    for doc_id in held_out_ids
                    if labels[doc_id] == label
                ]
            )
            >= min_recall
        )

    flipped_labels = [
        (doc_id, 1 - toxic if doc_id in held_out_ids else toxic)
        for doc_id, toxic in labels.items()
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=sample_rows(samples / "sf0.01", "documents"),
        labels=flipped_labels,
    )
    assert rows(toxicity_scores(spark, corpus_dir)) == rows(scores)

"""Tests for the toxicity and quality classifiers. All insults and ratings are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cardlake.llm.boosting import BoostedTrees, Isotonic
from cardlake.llm.lexicon import Lexicon, extract_terms
from cardlake.llm.ordinal import OrdinalRegression, SparseRows
from cardlake.llm.quality import fit_quality
from cardlake.llm.sampling import labelled_sample
from cardlake.llm.toxicity import (
    TOXICITY_THRESHOLD,
    extract_features,
    fit_toxicity_model,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    table,
)

TOXIC = "doc_id long, toxic int"
GRADE = "doc_id long, grade int"


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).normal(size=(3000, 3))
    labels = ((features[:, 0] > 0.3) & (features[:, 1] < 0.5)).astype(int)
    model = BoostedTrees.fit(features[:2000], labels[:2000])
    assert np.mean((model.margins(features[2000:]) > 0) == labels[2000:]) > 0.98


def test_isotonic_calibration_pools_adjacent_violators():
    calibrator = Isotonic.fit(np.array([1.0, 2, 3, 3, 5]), np.array([0, 1, 0, 0, 1]))
    assert calibrator(np.array([0, 8 / 3, 9])) == pytest.approx([0, 1 / 3, 1])


def test_lexicon_matches_obfuscated_and_inflected_words():
    words = pa.array(["GR0BL3!", "(groble)", "snarfish", "snar", "grobles"])
    weights = Lexicon({"groble": 0.9, "snarf*": 0.5}).weigh(extract_terms(words))
    assert weights.tolist() == [0.9, 0.9, 0.5, 0, 0]


def test_features_are_independent_of_other_texts_in_batch():
    lexicon = Lexicon({"groble": 0.9})
    texts = [
        "a b c d you",
        "groble a b c d",
        "you groble a b c",
        "you a b c groble",
        "",
        "A B!",
    ]
    batch_features = extract_features(pa.array(texts), lexicon)
    assert batch_features.tolist() == [
        extract_features(pa.array([text]), lexicon)[0].tolist() for text in texts
    ]
    assert (batch_features[2] > batch_features[3]).sum() == 1


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = create_documents_df(spark, [(i, str(i)) for i in range(500)])
    labels_df = table(spark, [(i, i % 2) for i in range(1000)], TOXIC)
    first_df, second_df = (
        labelled_sample(docs_df.repartition(n), labels_df, "toxic", 30) for n in (1, 5)
    )
    assert (
        sorted(first_df.collect()) == sorted(second_df.collect())
        and first_df.count() == 30
    )


def test_toxicity_model_generalizes_to_unseen_inflections(spark):
    rng = Random(2)

    def make_toxic_text(suffix: str) -> str:
        return f"{generate_random_text(rng, 20)} snarf{suffix} {generate_random_text(rng, 20)} groble"

    texts = [
        (
            make_toxic_text(chr(97 + i % 20))
            if i % 4 == 0
            else generate_random_text(rng, 42)
        )
        for i in range(300)
    ]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (0, texts[0]), (None, "no id")]
    labels = [(i, int(i < 300 and i % 4 == 0)) for i in range(400)]
    labels += [(1, None), (None, 1), (0, 0)]
    train_df = create_documents_df(spark, rows, "toxic", "label", "fold")
    model = fit_toxicity_model(train_df, table(spark, labels, TOXIC))

    toxic_texts = [
        make_toxic_text("ish"),
        " ".join(make_toxic_text("ery") for _ in range(5000)),
    ]
    test_df = create_documents_df(
        spark,
        enumerate([*toxic_texts, generate_random_text(rng, 200_000), *EDGE_CASE_TEXTS]),
    )
    scores = [score for (score,) in test_df.select(model.score("text")).collect()]

    assert [score >= TOXICITY_THRESHOLD for score in scores] == [True] * 2 + [False] * (
        1 + len(EDGE_CASE_TEXTS)
    )
    assert all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(1, 1), (2, 1)], 1.0)])
def test_toxicity_model_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = create_documents_df(spark, [(1, "a"), (2, None)])
    model = fit_toxicity_model(docs_df, table(spark, labels, TOXIC))
    assert docs_df.select(model.score("text")).collect() == [(score,)] * 2
    assert create_documents_df(spark, []).select(model.score("text")).collect() == []


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(3)
    features = rng.normal(size=(20_000, 2)).astype(np.float32)
    ratings = np.searchsorted(
        [-1, 0.5, 3], features @ [2, -1] + rng.logistic(size=len(features))
    )
    sparse_features = SparseRows(
        np.full(len(features), 2), np.tile([0, 1], len(features)), features.ravel()
    )

    model = OrdinalRegression.fit(sparse_features, ratings, width=2, penalty=0.01)

    assert model.weights == pytest.approx([2, -1], abs=0.1)
    assert model.thresholds == pytest.approx([-1, 0.5, 3], abs=0.1)
    assert model.chances(sparse_features).sum(axis=1) == pytest.approx(1)


def test_quality_model_generalizes_to_unseen_texts(spark):
    rng = Random(4)
    generators_by_grade = {
        1: lambda: generate_random_text(rng, 30).replace(" ", "### "),
        3: lambda: f"{generate_random_text(rng, 30)} click here now",
        5: lambda: f"{generate_random_text(rng, 30)} in conclusion therefore",
    }
    grades = rng.choices(list(generators_by_grade), k=400)
    rows = [
        *enumerate(
            [generators_by_grade[grade]() for grade in grades] + EDGE_CASE_TEXTS
        ),
        (None, "no id"),
    ]
    ratings_df = table(
        spark, [*enumerate(grades + [1] * 20), (0, None), (None, 5)], GRADE
    )
    model = fit_quality(
        create_documents_df(spark, rows * 2, "grade"),
        ratings_df,
        max_training_values=9000,
    )

    texts = [
        *(generate() for generate in generators_by_grade.values()),
        generate_random_text(rng, 200_000),
        *EDGE_CASE_TEXTS,
    ]
    predictions = (
        create_documents_df(spark, enumerate(texts))
        .select(model.grade("text", at_least=3))
        .collect()
    )
    predicted_grades, tail_probabilities = zip(*(row[0] for row in predictions))

    assert predicted_grades[:3] == pytest.approx(list(generators_by_grade), abs=0.5)
    assert tail_probabilities[:3] == pytest.approx([0, 1, 1], abs=0.2)
    assert (
        all(1 <= grade <= 5 for grade in predicted_grades)
        and predictions[4] == predictions[5]
    )


@pytest.mark.parametrize(
    "ratings, graded", [([], None), ([(1, 4), (2, 4)], (4.0, 1.0))]
)
def test_quality_model_is_constant_with_fewer_than_two_grades(spark, ratings, graded):
    docs_df = create_documents_df(spark, [(1, "a"), (2, None)])
    model = fit_quality(docs_df, table(spark, ratings, GRADE))
    assert docs_df.select(model.grade("text", at_least=3)).collect() == [(graded,)] * 2
    assert (
        create_documents_df(spark, []).select(model.grade("text", at_least=3)).collect()
        == []
    )

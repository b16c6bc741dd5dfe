"""Tests for the toxicity classifier. The insults are made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from gatebook.llm import plans
from gatebook.llm.toxicity import ToxicityModel, drop_toxic, train
from gatebook.llm.toxicity.features import FEATURE_NAMES, compute_dense_features
from gatebook.llm.toxicity.lexicon import Terms
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.texts import documents, generate_text, fetch_sql_rows, table

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ("grobnit", "flarpish", "dworble")


def generate_toxic_text(seed: int) -> str:
    return " ".join([generate_text(40, seed), *random.Random(seed).sample(INSULTS, 2)])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(42, n))
        for n in range(1200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(1200)]
    labels += [(0, 0), (1, None), (2, 7), (None, 1), (99_999, 1), (2000, 0), (2001, 0)]
    docs = documents(
        spark, [*rows, rows[0], (2000, None), (2001, "")], "label", "features"
    )
    return train(docs, table(spark, labels, LABELS_SCHEMA), max_examples=1000)


def test_dense_features_match_hand_computed_values():
    terms = Terms(pa.array(["you", "Hey YOU big gr0bnit!! sooo", None, "grobnit"]))
    features = compute_dense_features(terms, np.array([0, 0, 0, 0, 0.8, 0, 0.5]))
    assert tuple(features) == FEATURE_NAMES
    densities = [0.64 / 105, 1 / 105, 1 / 105, 0.128, 0.2, 0.2]
    assert [values[1] for values in features.values()] == pytest.approx(
        [*densities, 0.2, 0.4, 0.8, 0.4, 0.4, 0.2, 0.2, np.log(6)]
    )
    assert all(values[2] == 0 for values in features.values())
    assert features["second_person_proximity"][3] == 0
    assert terms.hashes[4] == terms.hashes[6]


def test_scores_unseen_texts_without_truncation_and_detects_obfuscation(spark, model):
    long_text = generate_text(300_000, 1)
    rows = [
        (1, generate_toxic_text(-1)),
        (2, f"{generate_text(40, -2)} GR0BN1T fl@rpish"),
        (3, long_text),
    ]
    rows += [
        (4, long_text + " dworble grobnit" * 7000),
        (5, None),
        (6, ""),
        (6, ""),
        (None, "kalo"),
    ]
    scores = collect_rows(model.score(documents(spark, rows, "score", "fold")))
    expected = [(1, 1), (2, 1), (3, 0), (4, 1), (5, 0), (6, 0), (6, 0), (None, 0)]
    assert_same_rows([(doc_id, predicted) for doc_id, _, predicted in scores], expected)
    assert all(0 <= score <= 1 for _, score, _ in scores)
    assert model.score(documents(spark, [])).count() == 0


def test_reloaded_model_drops_toxic_documents(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    docs = documents(
        spark, [(1, generate_toxic_text(-3)), (2, "kalo mi"), (3, None)], "predicted"
    )
    filtered_df = drop_toxic(docs, ToxicityModel.load(spark, str(tmp_path / "model")))
    assert_same_rows(filtered_df, [(2, "kalo mi", "predicted"), (3, None, "predicted")])


@pytest.mark.parametrize(("labels", "score"), [([], 0.0), ([(1, 1)], 1.0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = documents(spark, [(1, "kalo"), (2, None)])
    scores = train(docs, table(spark, labels, LABELS_SCHEMA)).score(docs)
    assert_same_rows(scores, [(1, score, int(score)), (2, score, int(score))])


def test_held_out_precision_recall_and_calibration(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(fetch_sql_rows("SELECT doc_id, toxic FROM labels", data_dir))
    scores = collect_rows(plans.toxicity_scores(spark, data_dir))
    held_out = [
        (labels[row[0]], *row[2:]) for row in scores if row[1] and row[0] in labels
    ]
    toxic, score, predicted = np.array(held_out).T
    assert predicted[toxic == 1].mean() >= 0.9 and toxic[predicted == 1].mean() >= 0.9
    assert abs(score.mean() - toxic.mean()) < 0.02

"""Tests for model serialization, using synthetic weights and vocabulary."""

import numpy as np
import pytest

from gasalloc.llm.language_id import LanguageIdentifier, _LanguageFamily
from gasalloc.llm.quality_classifier import QualityClassifier
from gasalloc.llm.toxicity import ToxicityModel

TOXICITY = ToxicityModel(
    {"snarf ": 4.1, "blör": 1 / 3, "nul\x00": 3.0}, -0.01, 0.2, -7.5, 0.9
)


def weights(*shape):
    return np.random.default_rng(shape).standard_normal(shape, np.float32)


def save_and_reload(spark, model, model_dir):
    model.save(spark, str(model_dir / "model.npz"))
    return type(model).load(spark, str(model_dir / "model.npz"))


@pytest.mark.parametrize(
    "model", [TOXICITY, ToxicityModel({}, -1.0, 0.5)], ids=["trained", "untrained"]
)
def test_toxicity_model_round_trip(spark, tmp_path, model):
    assert save_and_reload(spark, model, tmp_path) == model


def test_quality_classifier_round_trip(spark, tmp_path):
    classifier = QualityClassifier(weights(100, 4), weights(4, 2), weights(2))
    np.testing.assert_equal(
        vars(save_and_reload(spark, classifier, tmp_path)), vars(classifier)
    )


@pytest.mark.parametrize("n_families", [0, 2])
def test_language_identifier_round_trip_preserves_predictions(
    spark, tmp_path, n_families
):
    families = [
        _LanguageFamily("Germanic", ["da", "nb", "sv"], weights(2**16, 3)),
        _LanguageFamily("zz", ["zz"], weights(2**16, 0)),
    ]
    identifier = LanguageIdentifier(weights(2**16, n_families), families[:n_families])
    texts = ["", "ka lo mi", "ren tas vu", "qu xi zho", "на ро ст", "dor pi sel"]
    loaded = save_and_reload(spark, identifier, tmp_path)
    assert list(map(loaded.identify, texts)) == list(map(identifier.identify, texts))


def test_rejects_existing_path_and_wrong_model_type(spark, tmp_path):
    path = str(tmp_path / "model.npz")
    TOXICITY.save(spark, path)
    with pytest.raises(FileExistsError):
        ToxicityModel({}, -1.0, 0.5).save(spark, path)
    with pytest.raises(ValueError, match="holds no quality classifier"):
        QualityClassifier.load(spark, path)
    assert ToxicityModel.load(spark, path) == TOXICITY

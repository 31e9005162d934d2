import random
import zlib
from pathlib import Path

import numpy as np
import pytest

from ogive.llm import queries
from ogive.llm.additive_model import BoostingConfig, fit_additive_model
from ogive.llm.labels import sample_training_docs
from ogive.llm.noisy_or import LOGIT_OFFSET, Bags
from ogive.llm.quality_classifier import score_quality, train_quality_model
from ogive.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.support import collect_sorted_by_id, column, documents, prose

JOBS = [
    (queries.quality_scores, "quality", 5, 0),
    (queries.toxicity_scores, "toxic", 4, 2),
]


@pytest.mark.parametrize("job, label, folds, remainder", JOBS)
def test_held_out_labels_are_predicted(
    spark, small_data_dir, job, label, folds, remainder
):
    data_dir = str(Path(small_data_dir).with_name("sf0.1"))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scores_pdf = (
        job(spark, data_dir).join(labels, "doc_id", "left").toArrow().to_pandas()
    )
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % folds == remainder
        for doc_id in scores_pdf.doc_id
    ]
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= 0.3)).all()
    )
    positive_rates = scores_pdf[scores_pdf.held_out].groupby(label).predicted.mean()
    assert positive_rates[0] <= 0.05 and positive_rates[1] >= 0.9


@pytest.mark.parametrize("job, label, folds, remainder", JOBS)
def test_no_leakage_from_held_out_labels_or_other_columns(
    spark, small_data_dir, tmp_path, job, label, folds, remainder
):
    docs, labels = (
        spark.read.parquet(f"{small_data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    flipped_label_expr = f"IF(crc32(STRING(doc_id)) % {folds} = {remainder}, 1 - {label}, {label}) AS {label}"
    labels.selectExpr("doc_id", flipped_label_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs.select("doc_id", "text").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert column(job(spark, str(tmp_path)), "score") == pytest.approx(
        column(job(spark, small_data_dir), "score")
    )


def test_training_sample_is_bounded_and_handles_conflicting_or_invalid_labels(spark):
    docs = documents(spark, ["a"] * 6)
    labels = spark.createDataFrame(
        [(0, 1), (0, 0), (1, None), (2, 7), (3, 0), (None, 1), (4, 1)],
        "doc_id long, y int",
    )
    assert dict(sample_training_docs(docs, labels, "y", 9).drop("text").collect()) == {
        0: 1,
        3: 0,
        4: 1,
    }
    assert sample_training_docs(docs, labels, "y", 2).count() == 2


def test_models_fall_back_to_priors_without_labels(spark):
    docs = documents(spark, [None, "Some words."])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert column(score_quality(docs, train_quality_model(docs, labels)), "score") == [
        0.5,
        0.5,
    ]
    assert column(
        score_toxicity(docs, train_toxicity_model(docs, labels)), "score"
    ) == pytest.approx([0, 0], abs=0.01)


def test_pairwise_terms_capture_feature_interactions():
    features = np.random.default_rng(0).uniform(-1, 1, (5, 3000))
    labels = ((features[1] * features[3] > 0) & (abs(features[0]) < 0.8)).astype(int)

    def fit_and_evaluate(n_pairs):
        model = fit_additive_model(
            features[:, :2000],
            labels[:2000],
            BoostingConfig(pairs=n_pairs, pair_cycles=60),
        )
        return model, np.mean(
            (model.probabilities(features[:, 2000:]) > 0.5) == labels[2000:]
        )

    (_, additive_accuracy), (model, pairwise_accuracy) = fit_and_evaluate(
        0
    ), fit_and_evaluate(1)
    assert additive_accuracy < 0.7 and pairwise_accuracy > 0.9
    assert model.terms[-1].features == (1, 3)


def test_noisy_or_gradient_matches_finite_differences():
    bags = Bags(
        *map(
            np.array,
            ([1, 0, 1], [0, 0, 1, 2], [1, 3, 2, 1], [0, 0, 2, 3], [0, 1, 1, 0]),
        )
    )
    params = np.array([-2.0, 0.7, 1.5])
    loss, bias_grad, weight_grad = bags.loss(params[0], params[1:])
    p_instance_negative = (1 + np.exp(-LOGIT_OFFSET)) / (
        1 + np.exp(np.array([2.2, 1.5, 0.7]) - LOGIT_OFFSET)
    )
    p_no_leak = np.exp(-np.exp(-2))
    p_bag_negative = p_no_leak * p_instance_negative ** [1, 2, 1]
    assert np.exp(-loss) == pytest.approx(
        (1 - p_bag_negative[0]) * p_bag_negative[1] * (1 - p_bag_negative[2])
    )
    numerical_grad = [
        (bags.loss(perturbed[0], perturbed[1:])[0] - loss) / 1e-7
        for perturbed in params + 1e-7 * np.eye(3)
    ]
    assert [bias_grad, *weight_grad] == pytest.approx(numerical_grad, abs=1e-5)


def test_model_learns_toxic_sentences_from_document_labels(spark):
    # The insult is a pseudoword. The last document uses an inflection that is absent from the training data.
    rng = random.Random(0)
    suffixes = ("er", "ing", "ish", "ed")
    insults = [
        f". {prose(3, i)} grobbl{rng.choice(suffixes)}! " * (i % 4 == 0)
        for i in range(120)
    ]
    train_texts = [
        prose(60, i) + insult + prose(30, -i) for i, insult in enumerate(insults)
    ]
    labels = spark.createDataFrame(
        [(i, int(i % 4 == 0)) for i in range(120)], "doc_id long, toxic int"
    )
    model = train_toxicity_model(documents(spark, train_texts), labels)

    held_out_texts = [
        prose(20_000, 999),
        "İyi günler, café 😀. What a “GROBBLOUS” thing! Goodbye",
    ]
    clean, toxic = collect_sorted_by_id(
        score_toxicity(documents(spark, held_out_texts), model)
    )
    assert clean["score"] < 0.3 and not clean["offending"]
    assert [
        held_out_texts[1][span["start"] : span["end"]] for span in toxic["offending"]
    ] == ["What a “GROBBLOUS” thing"]

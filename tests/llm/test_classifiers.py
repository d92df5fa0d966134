"""Tests for the language and toxicity classifiers, including evaluation on held-out rows.

The abusive sentences are synthetic test data.
"""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewlake.llm import queries
from reviewlake.llm.byte_gru import PAD, ByteGru
from reviewlake.llm.language_id import LanguageModel
from reviewlake.llm.toxicity import CounterfactualGenerator, ToxicityModel
from tests.llm.support import (
    documents,
    generate_words,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dicts, stored, collect_tuples

# Two synthetic languages that share an alphabet and differ only in letter order.
FORWARDS = "abc abcd bcd "
BACKWARDS = "cba dcba dcb "


def doc_id_crc32(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode())


@pytest.fixture(scope="module")
def order_model():
    training_data = [(FORWARDS * 20, "fw"), (BACKWARDS * 20, "bw")]
    return LanguageModel.train(training_data, hidden=8, steps_per_language=30)


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(7)
    network = ByteGru(3, 4, rng, np.float64)
    windows = rng.integers(0, 4, (7, 3))
    labels = np.array([0, 2, 1])
    windows[4:, 1] = PAD

    def compute_loss():
        true_class_probs = network.probabilities(windows)[:, labels, np.arange(3)]
        return -np.log(true_class_probs[windows != PAD]).mean()

    for param, gradient in zip(network.parameters, network.gradients(windows, labels)):
        perturbation = 1e-6 * rng.normal(size=param.shape)
        if param is network.embedding:
            perturbation[:, :, PAD] = 0
        loss_before = compute_loss()
        param += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_language_probabilities_depend_on_all_bytes_and_their_order(order_model):
    texts = [FORWARDS, BACKWARDS, FORWARDS * 5000 + BACKWARDS * 15_000]
    backward_probs = order_model.probabilities(pa.array(texts))[
        :, order_model.languages.index("bw")
    ]
    assert backward_probs == pytest.approx([0, 1, 0.75], abs=0.1)


def test_language_is_undetermined_only_for_texts_without_letters(spark, order_model):
    predictions_df = order_model.predict(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    actual = [
        (i, lang == "und", p == 0, 0 <= p <= 1)
        for i, lang, p in collect_tuples(predictions_df)
    ]
    no_letter_flags = [
        (i, not any(map(str.isalpha, text or ""))) for i, text in make_edge_case_rows()
    ]
    assert_same_rows(
        actual, [(i, no_letters, no_letters, True) for i, no_letters in no_letter_flags]
    )


def test_keeps_only_requested_languages(spark, order_model):
    expected = [(1, FORWARDS), (1, FORWARDS), (None, FORWARDS)]
    docs_df = with_conflicting_columns(
        documents(spark, [*expected, (1, BACKWARDS), (2, None), (None, "12 + 3")])
    )
    result_df = order_model.keep_identified(docs_df, ["fw"])
    assert_same_rows(result_df, with_conflicting_columns(documents(spark, expected)))


def test_model_fit_without_labels_predicts_undetermined_and_keeps_texts_with_letters(
    spark,
):
    docs_df = documents(spark, [(1, "abc"), (2, "12")]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    model = LanguageModel.fit(docs_df)
    assert_same_rows(model.predict(docs_df), [(1, "und", 0.0), (2, "und", 0.0)])
    assert collect_tuples(model.keep_identified(docs_df), "doc_id") == [(1,)]


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in stored(sample_dir, "documents")}
    rows = collect_dicts(queries.language_predictions(spark, sample_dir))
    assert {r["doc_id"]: r["held_out"] for r in rows} == {
        i: doc_id_crc32(i) % 4 == 2 for i in labels
    }
    assert (
        np.mean([r["lang_pred"] == labels[r["doc_id"]] for r in rows if r["held_out"]])
        >= 0.98
    )


def test_counterfactual_pairs_swap_only_identity_terms_and_skip_other_sentences():
    generator = CounterfactualGenerator([("elves", "dwarves")])
    pairs = list(generator.pairs("Shelves are full. Elves sing!\nNobody else does"))
    assert pairs == [(" Elves sing", " dwarves sing")]


def test_counterfactual_pairing_reduces_identity_bias_and_still_detects_toxicity(spark):
    rng, rows = random.Random(2), []
    for _ in range(600):
        filler = " ".join(generate_words(rng, 8))
        insult = rng.choice(["idiots", "scum", *generate_words(rng, 1)])
        is_toxic = rng.random() < 0.25
        # Inject a synthetic bias: one group appears only in toxic examples.
        subject = rng.choice(["Elves" if is_toxic else "Dwarves", "They"])
        rows.append(
            (int(is_toxic), f"{subject} are {insult if is_toxic else 'here'}. {filler}")
        )
    train_df = documents(spark, rows).toDF("label", "text")
    identity_families = [("elves", "dwarves")]

    texts = [
        "Elves bake bread.",
        "Dwarves bake bread.",
        "Elves are scum.",
        "Dwarves are idiots.",
    ]
    baseline = ToxicityModel.fit(
        train_df, pairing=0, families=identity_families
    ).scores(texts)
    debiased = ToxicityModel.fit(train_df, families=identity_families).scores(texts)
    assert baseline[0] > 0.5 > baseline[1]
    assert (
        debiased[0] < 0.3
        and abs(debiased[0] - debiased[1]) < 0.03
        and min(debiased[2:]) > 0.8
    )


def test_learns_rare_toxic_term_despite_many_stronger_features(spark):
    long_toxic_text = " ".join(generate_words(random.Random(3), 40_000))
    rows = [(1, long_toxic_text)] * 3 + [
        (1, "you numbskull"),
        (1, "numbskull, numbskull"),
    ]
    rows += [(0, f"you have {number} pears") for number in range(20)]
    model = ToxicityModel.fit(documents(spark, rows).toDF("label", "text"))
    assert np.subtract(*model.scores(["numbskull", "pears"])) > 0.2


def test_detects_toxic_term_at_any_position_in_long_text(spark):
    rng = random.Random(5)
    rows = [
        (n % 2, " ".join(["scum"] * (n % 2) + generate_words(rng, 20)))
        for n in range(200)
    ]
    model = ToxicityModel.fit(documents(spark, rows).toDF("label", "text"))
    clean_words = generate_words(rng, 30_010)
    toxic_variants = [
        [*clean_words[:i], "scum", *clean_words[i:]] for i in (0, 12_499, 30_010)
    ]
    clean_score, *toxic_scores = model.scores(
        [" ".join(words) for words in [clean_words, *toxic_variants]]
    )
    assert clean_score < 0.1 and min(toxic_scores) > 0.8


def test_toxicity_model_fits_and_scores_edge_case_rows(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    model = ToxicityModel.fit(docs_df.withColumn("label", F.col("doc_id") % 2))
    rows = collect_tuples(model.score(docs_df))
    assert_same_rows(
        [row[:1] for row in rows], [row[:1] for row in make_edge_case_rows()]
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for _, score, predicted in rows
    )


def test_toxicity_recall_per_class_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in stored(sample_dir, "labels")}
    rows = collect_dicts(queries.toxicity_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (doc_id_crc32(row["doc_id"]) % 5 == 0) for row in rows
    )
    for label, min_recall in [(1, 0.8), (0, 0.97)]:
        predictions = [
            r["predicted"]
            for r in rows
            if r["held_out"] and labels.get(r["doc_id"]) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0

"""Tests for ML models: held-out accuracy and agreement with exact solutions where available."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.models import assessors, character, predictions, word_vectors
from reviewlake.queries import models as queries
from reviewlake.runtime import ConvergenceError
from reviewlake.schemas import DOUBLE, LONG, TEXT, build_schema
from reviewlake.sources.dataset import read_star, read_table
from tests import awkward, by_hand
from tests.support import (
    assert_same_rows,
    collect_dicts,
    frame,
    group_rows,
    stored,
    collect_tuples,
)

CUTOFF = queries.CUTOFF


def on_scale(row):
    return row["points"] is not None and 80 <= row["points"] <= 100


def column_to_array(rows, column):
    return np.array([row[column] for row in rows], float)


def read_reviews_before_cutoff(data_dir):
    return [
        row for row in stored(data_dir, "bronze_reviews") if row["loaded_at"] < CUTOFF
    ]


def test_points_model_beats_mean_baseline(spark, sample_dir):
    rows = collect_dicts(queries.points_prediction(spark, sample_dir))
    assert len(rows) + len(read_reviews_before_cutoff(sample_dir)) == len(
        stored(sample_dir, "bronze_reviews")
    )
    eval_rows = list(filter(on_scale, rows))
    actual = column_to_array(eval_rows, "points")
    mean = column_to_array(
        filter(on_scale, read_reviews_before_cutoff(sample_dir)), "points"
    ).mean()
    error = np.linalg.norm(column_to_array(eval_rows, "predicted_points") - actual)
    assert error <= 0.85 * np.linalg.norm(mean - actual)


def test_price_model_beats_median_baseline(spark, sample_dir):
    rows = collect_dicts(queries.price_imputation_model(spark, sample_dir))
    eval_rows = [
        row for row in rows if row["loaded_at"] >= CUTOFF and (row["price"] or 0) > 0
    ]
    median = np.median(
        [
            row["price"]
            for row in read_reviews_before_cutoff(sample_dir)
            if (row["price"] or 0) > 0
        ]
    )
    actual = column_to_array(eval_rows, "price")
    error = np.abs(
        np.log(column_to_array(eval_rows, "estimated_price") / actual)
    ).mean()
    assert error <= 0.8 * np.abs(np.log(median / actual)).mean()


def test_sentiment_model_meets_auc_threshold(spark, sample_dir):
    holdout_df = queries.sentiment_model(spark, sample_dir).filter(
        f"loaded_at >= '{CUTOFF}'"
    )
    eval_rows = [
        row
        for row in collect_dicts(holdout_df)
        if on_scale(row) and row["sentiment"] is not None
    ]
    scores = column_to_array(eval_rows, "sentiment")
    is_positive = column_to_array(eval_rows, "points") >= 90
    auc = (np.sign(scores[is_positive, None] - scores[~is_positive]).mean() + 1) / 2
    assert auc >= 0.65
    assert_same_rows(
        predictions.sentiment_quality(holdout_df), [(len(eval_rows), float(auc))]
    )


@pytest.mark.parametrize(
    "query, label, outputs, holds",
    [
        (
            queries.points_prediction,
            "points",
            ["predicted_points"],
            "predicted_points BETWEEN 80 AND 100",
        ),
        (
            queries.price_imputation_model,
            "price",
            ["estimated_price"],
            "estimated_price BETWEEN 1e-9 AND 1e30 AND is_imputed = (price IS NULL)"
            " AND filled_price = if(is_imputed, estimated_price, price)",
        ),
        (
            queries.sentiment_model,
            "points",
            ["sentiment"],
            "coalesce(sentiment, 0) BETWEEN -1 AND 1",
        ),
    ],
)
def test_edge_case_predictions_are_valid_without_label_leakage(
    spark, tmp_path, awkward_dir, query, label, outputs, holds
):
    result_df = query(spark, awkward_dir)
    assert result_df.filter(f"({holds}) IS NOT TRUE").isEmpty()
    reviews = stored(awkward_dir, "bronze_reviews")
    relabelled = [
        row | {label: 99} if row["loaded_at"] >= CUTOFF else row for row in reviews
    ]
    rerun_df = query(spark, awkward.write(tmp_path, {"bronze_reviews": relabelled}))
    assert_same_rows(rerun_df.select("id", *outputs), result_df.select("id", *outputs))


def test_sentiment_is_case_insensitive_and_null_only_for_null_notes(
    spark, lake, awkward_dir
):
    reviews_df = read_table(spark, awkward_dir, "bronze_reviews")
    predictions.train_sentiment(lake, reviews_df)
    scored = collect_tuples(
        predictions.with_learned_sentiment(lake, reviews_df), "description", "sentiment"
    )
    assert all((note is None) == (score is None) for note, score in scored)
    by_note = group_rows(scored, lambda row: row[0] and row[0].lower())
    assert all(len({score for _, score in rows}) == 1 for rows in by_note.values())


def test_rare_word_in_large_vocabulary_affects_prediction(spark, lake):
    common_notes = [
        " ".join(f"w{note % 30}x{word}" for word in range(50)) for note in range(600)
    ]
    rows = [{"description": note, "points": 85} for note in common_notes]
    rows += [{"description": "sublime", "points": 99}] * 10
    schema = build_schema(description=TEXT, points=LONG)
    predictions.train_sentiment(lake, frame(spark, schema, rows))
    input_df = frame(
        spark, schema, [{"description": "sublime"}, {"description": "unseen"}]
    )
    scored_df = predictions.with_learned_sentiment(lake, input_df)
    sentiments = dict(collect_tuples(scored_df, "description", "sentiment"))
    # With 10 rows and a ridge penalty of about 40, the coefficient shrinks to a fifth of its size.
    assert sentiments["sublime"] > sentiments["unseen"] + 0.2


def test_error_metrics_include_constant_baseline(spark):
    schema = build_schema(
        points=LONG, price=LONG, predicted_points=DOUBLE, estimated_price=DOUBLE
    )
    train_df = frame(
        spark, schema, [{"points": 84, "price": 10}, {"points": 20, "price": -1}]
    )
    holdout_df = frame(
        spark, schema, [dict(zip(schema.names, (90, 40, 88.0, 20.0))), {}]
    )
    assert_same_rows(predictions.points_error(train_df, holdout_df), [(1, 2.0, 6.0)])
    assert_same_rows(
        predictions.price_error(train_df, holdout_df), [(1, *np.log([2, 4]).tolist())]
    )


def test_assessor_effects_match_closed_form_ridge_solution(spark, data_dir):
    wineries = {
        wine["wine_key"]: wine["winery"] for wine in stored(data_dir, "dim_wine")
    }
    facts = [
        fact | {"winery": wineries.get(fact["wine_key"])}
        for fact in stored(data_dir, "fact_wine_review")
    ]
    facts = [fact for fact in facts if on_scale(fact) and fact["winery"] is not None]
    levels = list(
        {fact[name] for fact in facts for name in ("winery", "taster_key")} - {None}
    )
    design = np.array(
        [[level in (f["winery"], f["taster_key"]) for level in levels] for f in facts],
        float,
    )
    points = column_to_array(facts, "points")
    ridge_matrix = design.T @ design + 5 * np.eye(len(levels))
    expected = dict(
        zip(levels, np.linalg.solve(ridge_matrix, design.T @ (points - points.mean())))
    )

    scores = assessors.adjust_for_assessors(read_star(spark, data_dir))
    actual = dict(collect_tuples(scores.tasters))
    reviews = group_rows(facts, lambda fact: fact["winery"])
    for winery, count, raw_mean, adjusted_mean in collect_tuples(scores.wineries):
        assert (count, raw_mean) == (
            len(reviews[winery]),
            pytest.approx(column_to_array(reviews[winery], "points").mean()),
        )
        actual[winery] = adjusted_mean - points.mean()
    assert actual == pytest.approx(expected, abs=1e-3)


def test_non_converging_fits_raise(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(character, "MAX_ROUNDS", 1)
    with pytest.raises(ConvergenceError):
        queries.note_style_clusters(spark, awkward_dir)
    with pytest.raises(ConvergenceError):
        assessors.adjust_for_assessors(read_star(spark, awkward_dir), max_rounds=1)


def test_nearest_words_match_brute_force_for_full_vocabulary(spark, data_dir):
    vectors_df = word_vectors.learn_word_vectors(
        read_table(spark, data_dir, "bronze_reviews")
    )
    notes = (
        set(by_hand.tokens(row["description"]))
        for row in stored(data_dir, "bronze_reviews")
    )
    vectors = {term: np.array(vector) for term, vector in collect_tuples(vectors_df)}
    doc_freq = Counter(term for note in notes for term in note)
    assert vectors.keys() == {term for term, count in doc_freq.items() if count >= 20}
    neighbors = group_rows(
        sorted(collect_tuples(word_vectors.find_nearest_words(vectors_df))),
        lambda row: row[0],
    )
    for term, vector in vectors.items():
        cosines = {other: vector @ vectors[other] for other in vectors.keys() - {term}}
        actual = [cosines[neighbor] for _, _, neighbor, _ in neighbors[term]]
        assert actual == pytest.approx(sorted(cosines.values(), reverse=True)[:5])


def test_opinion_words_have_similar_embeddings(spark, sample_dir):
    neighbors_df = queries.term_vectors_learned(spark, sample_dir)
    opinion_terms = {
        word["term"] for word in stored(sample_dir, "lexicon") if word["polarity"]
    }
    is_opinion_neighbor = [
        neighbor in opinion_terms
        for term, neighbor in collect_tuples(neighbors_df, "term", "neighbor")
        if term in opinion_terms
    ]
    assert np.mean(is_opinion_neighbor) >= 0.6
    share_df = word_vectors.opinion_word_share(
        neighbors_df, read_table(spark, sample_dir, "lexicon")
    )
    assert_same_rows(
        share_df, [(len(is_opinion_neighbor), float(np.mean(is_opinion_neighbor)))]
    )


def test_style_clusters_are_compact_and_non_empty(spark, data_dir):
    lexicon = by_hand.Lexicon(stored(data_dir, "lexicon"))
    rows = collect_tuples(queries.note_style_clusters(spark, data_dir))
    notes = [
        (row["id"], row["description"]) for row in stored(data_dir, "bronze_reviews")
    ]
    assert_same_rows(
        [row[:2] for row in rows],
        [n for n in notes if lexicon.direction(n[1]) is not None],
    )
    assert len({row[1:] for row in rows}) == len({row[1] for row in rows})
    vectors = np.array([lexicon.direction(row[1]) for row in rows])
    styles = np.array([row[2] for row in rows])
    assert set(styles) == set(range(8))
    centers = np.array([vectors[styles == style].mean(axis=0) for style in range(8)])
    distances = ((vectors[:, None] - centers) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == styles).mean() >= 0.95
    total_sum_of_squares = ((vectors - vectors.mean(axis=0)) ** 2).sum()
    assert ((vectors - centers[styles]) ** 2).sum() <= 0.8 * total_sum_of_squares


@pytest.mark.parametrize("different", [1, 8, 9])
def test_cluster_count_is_min_of_distinct_notes_and_k(
    spark, lake, awkward_dir, different
):
    lexicon_df = read_table(spark, awkward_dir, "lexicon")
    words = [word["term"] for word in stored(awkward_dir, "lexicon")[:different]]
    texts = [*words, *[words[0]] * 500, f"{words[0]} {words[0]}"]
    notes_df = frame(
        spark, build_schema(description=TEXT), ({"description": text} for text in texts)
    )
    clustered_df = character.cluster_by_style(lake, notes_df, lexicon_df)
    assert len(set(collect_tuples(clustered_df, "style"))) == min(different, 8)


def test_style_training_uses_all_notes_with_bounded_partition_size(
    spark, lake, monkeypatch
):
    count = 200 * spark.sparkContext.defaultParallelism
    partition_sizes = []

    def record_partition_sizes(vectors_df, num_clusters, _seed):
        partition_sizes.extend(
            n for _, n in vectors_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return np.ones((num_clusters, 2))

    monkeypatch.setattr(character, "NOTES_PER_TASK", 50)
    monkeypatch.setattr(character, "_find_centers", record_partition_sizes)
    character.train_styles(
        lake, spark.range(count).selectExpr("array(1D, double(id)) AS vector")
    )
    assert sum(partition_sizes) == count and max(partition_sizes) < 100


def test_similar_wines_approximate_exact_nearest_neighbors(spark, data_dir):
    lexicon = by_hand.Lexicon(stored(data_dir, "lexicon"))
    facts_by_wine = group_rows(
        stored(data_dir, "fact_wine_review"), lambda fact: fact["wine_key"]
    )
    notes = {
        key: " ".join(f["description"] or "" for f in facts)
        for key, facts in facts_by_wine.items()
    }
    vectors = {
        k: v
        for k in notes.keys() - {None}
        if (v := lexicon.direction(notes[k])) is not None
    }
    neighbors = group_rows(
        sorted(collect_tuples(queries.similar_wines_approx(spark, data_dir))),
        lambda row: row[0],
    )
    assert neighbors.keys() == vectors.keys()
    matrix = np.array(list(vectors.values()))
    approx_scores = []
    exact_scores = []
    for key, vector in vectors.items():
        _, ranks, neighbor_keys, similarities = zip(*neighbors[key])
        assert ranks == (1, 2, 3, 4, 5) and len({key, *neighbor_keys}) == 6
        assert similarities == pytest.approx(
            sorted((vector @ vectors[k] for k in neighbor_keys), reverse=True)
        )
        approx_scores.append(similarities)
        exact_scores.append(np.sort(matrix @ vector)[-2:-7:-1])
    assert np.mean(approx_scores) >= 0.97 * np.mean(exact_scores)
    assert (
        np.array(approx_scores) >= np.array(exact_scores)[:, 4:] - 1e-6
    ).mean() >= 0.8

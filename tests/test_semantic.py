"""Tests for the semantic model, saved requests and natural language questions."""

from __future__ import annotations

import json
from statistics import fmean

import pytest

from reviewlake.plans.catalog import Catalog
from reviewlake.queries import semantic as queries
from reviewlake.schemas import INPUT_SCHEMAS
from reviewlake.semantic import questions, requests
from reviewlake.semantic.model import REVIEW_MODEL, UnknownFieldError
from reviewlake.sources.dataset import read_star, read_table
from tests.by_hand import nulls_last_key
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_dicts,
    frame,
    group_rows,
    make_star,
    stored,
    collect_tuples,
)

DIMENSIONS = {field.name for field in REVIEW_MODEL.dimensions}
METRICS = ("review_count", "avg_points", "avg_price")


def compute_expected_answer(view_rows, request):
    filters = [
        condition or {"dimension": None} for condition in request["filters"] or []
    ]
    if request["dimensions"] is None or request["order_metric"] not in METRICS:
        return []
    referenced_dimensions = {
        *request["dimensions"],
        *(condition["dimension"] for condition in filters),
    }
    if not referenced_dimensions <= DIMENSIONS:
        return []

    def mean(rows, column):
        values = [row[column] for row in rows if row[column] is not None]
        return fmean(values) if values else None

    filtered_rows = (
        r
        for r in view_rows
        if all(r[f["dimension"]] == f["equal_to"] is not None for f in filters)
    )
    rows_by_group = group_rows(
        filtered_rows, lambda row: tuple(row[name] for name in request["dimensions"])
    )
    groups = [
        (list(values), len(rows), mean(rows, "points"), mean(rows, "price"))
        for values, rows in rows_by_group.items()
        if len(rows) >= (request["min_reviews"] or 0)
    ]
    metric_index = 1 + METRICS.index(request["order_metric"])
    groups.sort(
        key=lambda group: nulls_last_key(
            group[metric_index] and -group[metric_index], *group[0]
        )
    )
    return [
        (request["request_id"], n, *group)
        for n, group in enumerate(groups[: request["row_limit"]], 1)
    ]


def test_saved_requests_match_per_request_reference_results(spark, data_dir):
    connection = connect_duckdb(data_dir)
    relation = connection.sql(queries.SEMANTIC_VIEW_PUBLISH_SQL)
    columns = list(relation.columns)
    view_rows = [dict(zip(columns, row)) for row in relation.fetchall()]
    expected = [
        row
        for request in stored(data_dir, "analyst_requests")
        for row in compute_expected_answer(view_rows, request)
    ]
    assert_same_rows(queries.semantic_saved_requests(spark, data_dir), expected)


def test_min_reviews_is_inclusive_and_applied_before_row_limit(spark):
    wines = [{"wine_key": key, "winery": f"with {key}"} for key in (29, 30, 31)]
    facts = [
        {"wine_key": key, "points": 120 - key}
        for key in (29, 30, 31)
        for _ in range(key)
    ]
    request = requests.Request(("winery",), "avg_points", min_reviews=30, row_limit=1)
    ranked_df = requests.execute_request(
        REVIEW_MODEL, make_star(spark, dim_wine=wines, fact_wine_review=facts), request
    )
    assert collect_tuples(ranked_df, "row_no", "winery") == [(1, "with 30")]


def test_query_reads_only_required_tables(spark, sample_dir):
    result_df = REVIEW_MODEL.query(read_star(spark, sample_dir), ["province"])
    assert {uri.rsplit("/", 1)[1] for uri in result_df.inputFiles()} == {
        "fact_wine_review.parquet",
        "dim_region.parquet",
    }


@pytest.mark.parametrize(
    "ask",
    [
        lambda star: REVIEW_MODEL.view(star, ["taster_name"]),
        lambda star: REVIEW_MODEL.query(star, ["price"]),
        lambda star: REVIEW_MODEL.query(star, where={"vintage": "2020"}),
        lambda star: requests.execute_request(
            REVIEW_MODEL, star, requests.Request((), "revenue")
        ),
    ],
)
def test_unknown_fields_are_rejected(spark, ask):
    with pytest.raises(UnknownFieldError):
        ask(make_star(spark))


def test_published_definitions_are_visible_to_other_sessions(spark, lake):
    view = Catalog(lake, "listed").publish().name_of("silver", REVIEW_MODEL.name)
    reader_session = spark.newSession()
    comments = dict(
        collect_tuples(reader_session.sql(f"DESCRIBE {view}"), "col_name", "comment")
    )
    assert all(
        comments[f.name] == f.definition
        for f in REVIEW_MODEL.facts + REVIEW_MODEL.dimensions
    )
    kind_counts_df = reader_session.table(f"{view}_definitions").groupBy("kind").count()
    assert dict(collect_tuples(kind_counts_df)) == {
        "table": 5,
        "relationship": 4,
        "fact": 2,
        "dimension": 7,
        "metric": 3,
    }


def test_question_parser_meets_cross_validation_accuracy_threshold(spark, sample_dir):
    saved_df = read_table(spark, sample_dir, "analyst_requests")
    star = read_star(spark, sample_dir)
    valid_df = (
        requests.validate_requests(REVIEW_MODEL, saved_df)
        .filter("problem IS NULL")
        .drop("problem")
    )
    expected, parsed_requests = collect_dicts(valid_df), []
    for fold in range(4):
        phrasings = questions.learn_phrasings(
            REVIEW_MODEL, saved_df.filter(f"request_id % 4 != {fold}")
        )
        holdout_df = valid_df.filter(f"request_id % 4 = {fold}")
        parsed_df = questions.parse_questions(REVIEW_MODEL, star, holdout_df, phrasings)
        parsed_requests += collect_dicts(
            parsed_df.filter("NOT lowest_first").select(saved_df.columns)
        )
    assert sum(request in expected for request in parsed_requests) >= 0.8 * len(
        expected
    )


def test_new_phrasing_is_learned_from_one_saved_request(spark, sample_dir):
    example = {"question": "Show the mean price by domaine", "dimensions": ["winery"]}
    saved_requests = [
        *stored(sample_dir, "analyst_requests"),
        example | {"request_id": 0, "order_metric": "avg_price"},
    ]
    schema = INPUT_SCHEMAS["analyst_requests"]
    questions_df = frame(
        spark,
        schema,
        [{"request_id": 1, "question": "Top 2 domaine in FRANCE by score?"}],
    )
    phrasings = questions.learn_phrasings(
        REVIEW_MODEL, frame(spark, schema, saved_requests)
    )
    parsed_df = questions.parse_questions(
        REVIEW_MODEL, read_star(spark, sample_dir), questions_df, phrasings
    )
    france_filter = [{"dimension": "country_name", "equal_to": "France"}]
    assert collect_tuples(parsed_df)[0][2:] == (
        ["winery"],
        france_filter,
        None,
        "avg_points",
        2,
        False,
        [],
    )


def test_free_text_question_matches_equivalent_structured_request(spark, sample_dir):
    question = (
        "Which wineries in France have the best score, given at least 30 reviews?"
    )
    questions_df = frame(
        spark,
        INPUT_SCHEMAS["analyst_requests"],
        [{"request_id": 1, "question": question}],
    )
    saved_df = read_table(spark, sample_dir, "analyst_requests")
    star = read_star(spark, sample_dir)
    answers_df = questions.answer_questions(REVIEW_MODEL, star, questions_df, saved_df)
    expected_df = queries.semantic_ranked_query(spark, sample_dir)
    assert_same_rows(
        answers_df.selectExpr("row_no", "dimension_values[0]", *METRICS), expected_df
    )


def test_answers_lowest_first_questions_and_rejects_unsupported_ones(spark, sample_dir):
    # "producer", "grape", "price" and "score" are not declared synonyms, so they must be learned.
    france_filter = {"country_name": "France"}
    supported = {
        "Which producer in France has the lowest mean price?": (
            "winery",
            "avg_price",
            france_filter,
        ),
        "Which grape has the worst score?": ("variety", "avg_points", {}),
        "Which wineries in France are cheapest?": (
            "winery",
            "avg_price",
            france_filter,
        ),
    }
    unsupported = {
        "Which wineries outside France have the highest average score?": "not understood: outside",
        "Which grape has the best score under 30 dollars?": "not understood: under, 30, dollars",
        "Which grape has the best score, given at most 5 reviews?": "not understood: 5",
        "Which grape has the best score in 2019?": "not understood: 2019",
        "Which producer is best?": "unknown metric",
    }
    question_rows = (
        {"request_id": n, "question": text}
        for n, text in enumerate(supported | unsupported)
    )
    saved_df = read_table(spark, sample_dir, "analyst_requests")
    star = read_star(spark, sample_dir)
    questions_df = frame(spark, saved_df.schema, question_rows)
    answers_df = questions.answer_questions(REVIEW_MODEL, star, questions_df, saved_df)
    by_question = group_rows(collect_dicts(answers_df), lambda row: row["question"])
    for question, error in unsupported.items():
        assert [(row["problem"], row["row_no"]) for row in by_question[question]] == [
            (error, None)
        ]
    for question, (dimension, metric, filters) in supported.items():
        request = requests.Request((dimension,), metric, filters, lowest_first=True)
        ranked_df = requests.execute_request(REVIEW_MODEL, star, request)
        expected = sorted(collect_tuples(ranked_df, "row_no", dimension, metric))
        assert expected[0][2] < expected[len(expected) // 2][2]
        rows = [
            (row["row_no"], *row["dimension_values"], row[metric])
            for row in by_question[question]
        ]
        assert_same_rows(rows, expected)


def test_parses_filter_values_and_numbers_without_python_udfs(spark, sample_dir):
    texts = [
        "Top 3 wineries by score for Pinot Noir in France, with at least 7 reviews",
        "Which wineries have the best score where the country is Atlantis?",
        "Top 2 wineries by score, top 4",
        "France",
    ]
    saved_df = read_table(spark, sample_dir, "analyst_requests")
    star = read_star(spark, sample_dir)
    question_rows = (
        {"request_id": n, "question": text} for n, text in enumerate(texts)
    )
    questions_df = frame(spark, saved_df.schema, question_rows)
    phrasings = questions.learn_phrasings(REVIEW_MODEL, saved_df)
    parsed_df = questions.parse_questions(REVIEW_MODEL, star, questions_df, phrasings)
    columns = [
        "request_id",
        "filters.equal_to",
        "min_reviews",
        "row_limit",
        "lowest_first",
        "unread",
    ]
    assert sorted(collect_tuples(parsed_df.select(columns))) == [
        (0, ["Pinot Noir", "France"], 7, 3, False, []),
        (1, ["Atlantis"], None, None, False, []),
        (2, [], None, 2, False, ["4"]),
        (3, None, None, None, None, None),
    ]
    assert "Python" not in parsed_df._jdf.queryExecution().executedPlan().toString()


def test_every_question_returns_answer_or_error(spark, sample_dir):
    answers_df = queries.analyst_english_questions(spark, sample_dir)
    expected_df = queries.semantic_saved_requests(spark, sample_dir)
    rows = collect_dicts(answers_df)
    structured_ids = {
        r["request_id"]
        for r in stored(sample_dir, "analyst_requests")
        if r["dimensions"] is not None
    }
    answered = [r for r in rows if r["row_no"] and r["request_id"] in structured_ids]
    assert_same_rows(
        [tuple(row[name] for name in expected_df.columns) for row in answered],
        expected_df,
    )

    free_text_answers = {
        row["question"].split()[0]: row
        for row in rows
        if row["request_id"] not in structured_ids
    }
    assert free_text_answers["Anything"]["problem"]
    for first_word, dimension, filter_dimension, metric in [
        ("Which", "province", "country_name", "review_count"),
        ("who", "winery", "variety", "avg_price"),
    ]:
        request = json.loads(free_text_answers[first_word]["understood_as"])
        assert (request["dimensions"], request["order_metric"]) == ([dimension], metric)
        assert [condition["dimension"] for condition in request["filters"]] == [
            filter_dimension
        ]


def test_null_and_empty_questions_are_not_dropped(spark, awkward_dir):
    answers_df = queries.analyst_english_questions(spark, awkward_dir)
    assert len(set(collect_tuples(answers_df, "request_id"))) == len(
        stored(awkward_dir, "analyst_requests")
    )

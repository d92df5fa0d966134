"""Parse natural-language questions into structured requests, using analysts' saved requests.

No grammar is used. Word-to-field mappings are learned from co-occurrence counts in saved requests,
and dimension values such as countries or wineries are found by joining questions to the star
schema. Questions with an unrecognized word or number are rejected, since ignoring it could reverse
the answer.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlake.functions.text import tokens
from reviewlake.operators.joins import union_by_name
from reviewlake.operators.ranking import descending, top_per_group
from reviewlake.runtime import pin
from reviewlake.schemas import FLAG, INPUT_SCHEMAS, build_schema
from reviewlake.semantic.model import SemanticModel
from reviewlake.semantic.requests import execute_requests, validate_requests
from reviewlake.sources.star import Star

# A feature predicts a label if the label nearly always occurs with it, and far less often without.
MIN_PRECISION, MIN_CONTRAST = 0.9, 0.4

_REQUEST_SCHEMA = build_schema(
    StructType(INPUT_SCHEMAS["analyst_requests"].fields[2:]), lowest_first=FLAG
)
_NUMBER_PATTERN = "^[0-9]{1,18}$"
_NUMBER_SLOTS = {"min_reviews": "least #", "row_limit": "top #"}

# Keywords that cannot be learned from saved requests, keyed by (role, name): ascending-sort words,
# stop words, and negations and comparisons, which a request cannot express.
_KEYWORDS = {
    ("lowest", ""): "lowest, least, worst, fewest, smallest, poorest",
    ("lowest", "avg_price"): "cheapest",
    (
        "filler",
        "",
    ): "a, an, are, at, average, best, by, do, does, each, for, from, get, gets, has,"
    " have, highest, in, is, list, make, makes, me, most, of, on, per, the, top, what, which, with",
    (
        "unsupported",
        "",
    ): "no, not, never, except, excluding, outside, without, above, below, over,"
    " under, between, than, less, fewer, most #",
}


def _extract_features(questions: DataFrame) -> DataFrame:
    """Return one row per feature (``sign``): each word, or each bigram around a number."""
    bigrams_sql = "array(get(words, at - 1) || ' #', '# ' || get(words, at + 1))"
    return questions.select("*", F.posexplode("words").alias("at", "word")).withColumn(
        "sign",
        F.expr(
            f"explode(if(word RLIKE '{_NUMBER_PATTERN}', {bigrams_sql}, array(word)))"
        ),
    )


def _select_predictive_features(observations: DataFrame) -> DataFrame:
    """Select the features that predict a label, from rows of ``case``, ``sign`` and ``meanings``.

    A feature must also have the highest support for that label in at least one example. This keeps
    rare synonyms but drops words that only ever co-occur with a better-supported feature.
    """
    label_cols = ["role", "name"]
    features = (
        observations.filter("length(sign) > 2")
        .select("case", "sign", "meanings")
        .distinct()
    )
    examples = features.select("case", "meanings").distinct()
    feature_labels = features.selectExpr("case", "sign", "inline(meanings)")
    by_label = examples.selectExpr("inline(meanings)").groupBy(*label_cols)
    rate_without_feature = "try_divide(with_meaning - count, cases - with_sign)"
    predictive = (
        feature_labels.groupBy("sign", *label_cols)
        .count()
        .join(features.groupBy("sign").agg(F.count("*").alias("with_sign")), "sign")
        .join(by_label.agg(F.count("*").alias("with_meaning")), label_cols)
        .withColumn("cases", examples.selectExpr("count(*)").scalar())
        .withColumn("strength", F.expr(f"count / with_sign - {rate_without_feature}"))
        .filter(f"count / with_sign >= {MIN_PRECISION} AND strength >= {MIN_CONTRAST}")
    )
    support_rank = F.rank().over(
        Window.partitionBy("case", *label_cols).orderBy(F.desc("count"))
    )
    ranked = feature_labels.join(predictive, ["sign", *label_cols]).withColumn(
        "standing", support_rank
    )
    return ranked.filter("standing = 1").select("sign", *label_cols, "strength")


def learn_phrasings(model: SemanticModel, saved_requests: DataFrame) -> DataFrame:
    """Map each feature (``sign``) to a ``role`` and ``name``, scored by ``strength``.

    Names and synonyms declared in the model get full confidence. Non-predictive words in saved
    questions are treated as filler.
    """

    def build_labels(role: str, names: Column) -> Column:
        return F.transform(
            names, lambda n: F.struct(F.lit(role).alias("role"), n.alias("name"))
        )

    features = _extract_features(
        saved_requests.filter("dimensions IS NOT NULL").withColumn(
            "words", tokens("question")
        )
    )
    features = features.withColumn("filters", F.expr("coalesce(filters, array())"))
    in_filter_value = F.array_contains(
        tokens(F.array_join("filters.equal_to", " ")), F.col("word")
    )
    features = pin(features.filter(~in_filter_value))
    is_number = F.col("word").rlike(_NUMBER_PATTERN)

    field_labels = F.concat(
        build_labels("dimension", F.array_union("dimensions", "filters.dimension")),
        build_labels("metric", F.array("order_metric")),
    )
    slots = F.array(
        *(F.when(F.expr(f"string({slot}) = word"), slot) for slot in _NUMBER_SLOTS)
    )
    words = features.filter(~is_number).withColumns(
        {"case": F.col("request_id"), "meanings": field_labels}
    )
    numbers = features.filter(is_number).withColumns(
        {
            "case": F.struct("request_id", "at"),
            "meanings": build_labels("number", F.array_compact(slots)),
        }
    )
    declared = [
        {"sign": word, "role": role, "name": field.name, "strength": 1.0}
        for role, fields in (("dimension", model.dimensions), ("metric", model.metrics))
        for field in fields
        for word in (field.name, *field.synonyms)
    ]
    declared += [
        {"sign": feature, "role": "number", "name": slot, "strength": 1.0}
        for slot, feature in _NUMBER_SLOTS.items()
    ]
    declared += [
        {"sign": keyword, "role": role, "name": name, "strength": 2.0}
        for (role, name), keywords in _KEYWORDS.items()
        for keyword in keywords.split(", ")
    ]
    fillers = words.selectExpr(
        "sign", "'filler' AS role", "'' AS name", "0D AS strength"
    )
    declared_df = saved_requests.sparkSession.createDataFrame(
        pa.Table.from_pylist(declared)
    )
    candidates = union_by_name(
        declared_df,
        fillers,
        _select_predictive_features(words),
        _select_predictive_features(numbers),
    )
    best = candidates.groupBy("sign").agg(F.expr("max((strength, role, name)) AS best"))
    return best.select("sign", "best.role", "best.name", "best.strength")


def _find_value_mentions(
    model: SemanticModel, star: Star, questions: DataFrame
) -> DataFrame:
    """Return one row per n-gram of ``length`` words matching a ``value`` of dimension ``name``."""
    values = pin(
        model.breakdowns(star, metrics=["review_count"])
        .selectExpr(
            "dimension_name AS name", "dimension_value AS value", "review_count"
        )
        .withColumn("phrase", tokens("value"))
    )
    max_length = values.selectExpr("max(array_size(phrase))").first()[0] or 1
    ngrams = (
        questions.selectExpr("*", "posexplode(words) AS (at, word)")
        .selectExpr(
            "*",
            f"explode(sequence(1, least({max_length}, size(words) - at))) AS length",
        )
        .withColumn("phrase", F.expr("slice(words, at + 1, length)"))
    )
    # Among spelling variants, prefer an exact match, then the one with the most reviews.
    matches = ngrams.join(values, "phrase").withColumn(
        "verbatim", F.contains("question", "value")
    )
    order = [*descending("verbatim", "review_count"), F.col("value")]
    return top_per_group(
        matches, ["request_id", "at", "length", "name"], order, 1, "spelling"
    )


def _find_explicit_filter_values(tagged_questions: DataFrame) -> DataFrame:
    """Extract X from phrases like "the country is X", even if X is not in the star schema.

    ``announcers`` holds the positions of the words that name the dimension.
    """
    word = F.get("words", "at")
    original_spelling = F.regexp_substr(
        "question", F.format_string(r"(?iU)\b\Q%s\E\b", word)
    )
    cue_positions = (
        "filter(cues, cue -> cue.name = name AND cue.at BETWEEN at - 3 AND at - 1).at"
    )
    return (
        tagged_questions.select("*", F.inline("cues"))
        .filter("role = 'dimension' AND get(words, at + 1) = 'is'")
        .withColumn("at", F.col("at") + 2)
        .filter("at < size(words) AND NOT array_contains(telling, at)")
        .withColumns(
            {
                "value": F.coalesce(original_spelling, word),
                "announcers": F.expr(cue_positions),
            }
        )
        .select("request_id", "at", "name", "value", "announcers")
    )


def _resolve_filters(mentions: DataFrame, explicit_values: DataFrame) -> DataFrame:
    """Return each question's ``filters`` and the word positions they consume (``used``).

    Where matches overlap, each word is assigned to the longest match, with ties broken by highest
    review count. A match becomes a filter only if it is assigned all of its words.
    """
    positions = F.expr("sequence(at, at + length - 1)")
    has_non_cue_word = F.size(F.array_except(positions, "telling")) > 0
    expected = explicit_values.selectExpr(
        "request_id", "at", "name AS expected", "announcers"
    )
    fallbacks = explicit_values.selectExpr("*", "1 AS length", "0L AS review_count")
    candidates = (
        mentions.join(expected, ["request_id", "at"], "left")
        .filter(
            F.coalesce(F.expr("name = expected"), F.col("verbatim") | has_non_cue_word)
        )
        .select(fallbacks.columns)
    )
    position_window = Window.partitionBy("request_id", "place").orderBy(
        *descending("length", "review_count"), "at", "name"
    )
    resolved = (
        union_by_name(candidates, fallbacks)
        .withColumn("place", F.explode(positions))
        .withColumn("turn", F.row_number().over(position_window))
        .groupBy(fallbacks.columns)
        .agg(F.max("turn").alias("turn"))
        .filter("turn = 1")
    )
    sorted_filters = "sort_array(collect_list((at, (name AS dimension, value AS equal_to) AS wanted)))"
    return resolved.groupBy("request_id").agg(
        F.expr(f"{sorted_filters}.wanted AS filters"),
        F.flatten(
            F.concat(F.collect_list(positions), F.collect_list("announcers"))
        ).alias("used"),
    )


def _infer_requests(tagged_questions: DataFrame) -> DataFrame:
    """Build a request for each question that names a field, from the cues outside its filters.

    Conflicting cues are resolved by highest strength, then earliest position. ``unread`` lists the
    words whose cue is missing, overridden or unsupported.
    """

    def select_strongest(value: str, condition: str, *partition_cols: str) -> Column:
        best = F.expr(f"max(if({condition}, (strength, -at, {value} AS value), NULL))")
        return best.over(Window.partitionBy("request_id", *partition_cols))["value"]

    slot_positions = {
        f"{slot}_at": select_strongest("at", f"slot = '{slot}'")
        for slot in _NUMBER_SLOTS
    }
    cues = (
        tagged_questions.select(
            "request_id", "words", "filters", "used", F.inline("cues")
        )
        .filter("NOT array_contains(used, at)")
        .withColumn("slot", select_strongest("name", "role = 'number'", "at"))
        .withColumns(slot_positions)
        # In "at least 30 reviews", the words next to the number are part of the threshold.
        .withColumn(
            "is_free", F.expr("min_reviews_at IS NULL OR abs(at - min_reviews_at) > 1")
        )
        .withColumn(
            "is_metric",
            F.expr("is_free AND role IN ('metric', 'lowest') AND name != ''"),
        )
        .withColumn("order_metric", select_strongest("name", "is_metric"))
    )
    dimensions = (
        "sort_array(collect_list((at, name)) FILTER (WHERE role = 'dimension')).name"
    )
    is_parsed = f"role != 'number' OR at IN ({', '.join(slot_positions)})"
    is_rejected = "role = 'unsupported' OR (is_metric AND name != order_metric)"
    unparsed_words = "filter(words, (word, at) -> NOT array_contains(array_except(used || read, lost), at))"
    return (
        cues.groupBy("request_id", "words", "filters", "used", "order_metric")
        .agg(
            F.expr(f"array_distinct({dimensions}) AS dimensions"),
            F.expr("bool_or(is_free AND role = 'lowest') AS lowest_first"),
            F.expr(f"collect_set(at) FILTER (WHERE {is_parsed}) AS read"),
            F.expr(f"collect_set(at) FILTER (WHERE {is_rejected}) AS lost"),
            *(
                F.expr(f"bigint(get(words, max({slot}_at))) AS {slot}")
                for slot in _NUMBER_SLOTS
            ),
        )
        .filter("size(dimensions) > 0 OR order_metric IS NOT NULL")
        .select(
            "request_id", *_REQUEST_SCHEMA.names, F.expr(f"{unparsed_words} AS unread")
        )
    )


def parse_questions(
    model: SemanticModel, star: Star, questions: DataFrame, phrasings: DataFrame
) -> DataFrame:
    """Return each ``request_id`` and ``question`` with its request fields and ``unread`` words.

    The added columns are null for a question that names neither a dimension nor a metric.
    """
    tokenized = questions.select(
        "request_id", "question", tokens("question").alias("words")
    )
    tagged = pin(
        _extract_features(tokenized)
        .join(phrasings, "sign")
        .groupBy(tokenized.columns)
        .agg(
            F.expr("collect_list((at, role, name, strength)) AS cues"),
            F.expr("collect_set(at) FILTER (WHERE strength > 0) AS telling"),
        )
    )
    filters = _resolve_filters(
        _find_value_mentions(model, star, tagged), _find_explicit_filter_values(tagged)
    )
    with_filters = tagged.join(filters, "request_id", "left").withColumns(
        {name: F.coalesce(name, F.array()) for name in ("filters", "used")}
    )
    return tokenized.drop("words").join(
        _infer_requests(with_filters), "request_id", "left"
    )


def answer_questions(
    model: SemanticModel, star: Star, questions: DataFrame, saved_requests: DataFrame
) -> DataFrame:
    """Return each question's result rows, along with its parsed request for verification.

    An unanswerable question yields a single row, with its ``problem`` if it has one.
    """
    parsed = pin(
        parse_questions(model, star, questions, learn_phrasings(model, saved_requests))
    )
    problem = (
        F.when(
            F.size("unread") > 0,
            F.expr("'not understood: ' || array_join(unread, ', ')"),
        )
        .when(
            F.expr("size(array_distinct(filters.dimension)) < size(filters)"),
            "several values",
        )
        .otherwise(F.col("problem"))
    )
    validated = validate_requests(model, parsed).withColumn("problem", problem)
    request_json = F.to_json(F.struct(*_REQUEST_SCHEMA.names)).alias("understood_as")
    answers = execute_requests(model, star, validated.filter("problem IS NULL"))
    parse_results = validated.select("request_id", "question", request_json, "problem")
    return parse_results.join(answers, "request_id", "left")

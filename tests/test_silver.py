"""Tests for the silver star schema: surrogate keys, dimension merges and data cleanup."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest

from reviewlake.plans import cleanup, key_migration, retractions, silver
from reviewlake.plans.dimensions import COUNTRY, REGION, TASTER, WINE
from reviewlake.queries import silver as queries
from reviewlake.schemas import CHANGE_SCHEMA, REVIEW_SCHEMA, STAR_SCHEMAS
from reviewlake.sources.dataset import create_lake_from_tables, read_star, read_table
from reviewlake.sources.lake import Lake
from tests import by_hand
from tests.faults import write_fails
from tests.support import (
    assert_same_rows,
    collect_dicts,
    frame,
    group_rows,
    stored,
    collect_tuples,
)

BRONZE_COLUMN_MAP = {
    "country_name": "country",
    "taster_twitter": "taster_twitter_handle",
}
KEY_COLUMNS = ("review_key", "wine_key", "taster_key", "region_key")


def get_natural_key(row, dimension):
    return tuple(
        row.get(name, row.get(BRONZE_COLUMN_MAP.get(name))) or None
        for name in dimension.names
    )


def get_referenced_natural_key(row, dimension):
    """Return the natural key of the dimension member a review references, or None."""
    natural_key = get_natural_key(row, dimension)
    is_missing = {REGION: natural_key[0] is None, TASTER: not any(natural_key)}.get(
        dimension
    )
    return None if is_missing else natural_key


def described(row):
    region = get_referenced_natural_key(row, REGION) or (None,) * 4
    price = None if row["price"] is None else float(row["price"])
    measures = (price, row["points"], row["description"], row["title"])
    return (
        *get_natural_key(row, WINE),
        *get_natural_key(row, TASTER),
        *region,
        *measures,
    )


def read_pending_inserts(data_dir):
    return [
        row
        for row in stored(data_dir, "bronze_changes")
        if row["change_action"] == "INSERT"
    ]


def read_dimension_rows(data_dir, dimension):
    countries = {
        row["country_key"]: row["country_name"]
        for row in stored(data_dir, "dim_country")
    }
    rows = stored(data_dir, dimension.table)
    if dimension is REGION:
        return [
            row | {"country_name": countries.get(row["country_key"])} for row in rows
        ]
    return rows


def get_min_surrogate_keys(data_dir, dimension):
    members = group_rows(
        read_dimension_rows(data_dir, dimension),
        lambda row: get_natural_key(row, dimension),
    )
    return {
        natural_key: min(row[dimension.key] for row in rows)
        for natural_key, rows in members.items()
    }


def assert_one_to_one(pairs):
    """Assert that keys and values map one-to-one and a key is null exactly when its value is."""
    pairs = set(pairs)
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({value for _, value in pairs})
    )
    assert all((key is None) == (value is None) for key, value in pairs)


def test_full_build_creates_one_fact_per_review_and_one_key_per_member(spark, data_dir):
    result_df = queries.silver_full_build(spark, data_dir)
    assert_same_rows(
        result_df.drop(*KEY_COLUMNS), map(described, stored(data_dir, "bronze_reviews"))
    )
    facts = collect_dicts(result_df)
    assert_one_to_one((fact["review_key"], index) for index, fact in enumerate(facts))
    for dimension in (WINE, TASTER, REGION):
        assert_one_to_one(
            (fact[dimension.key], get_referenced_natural_key(fact, dimension))
            for fact in facts
        )


def test_incremental_load_reuses_min_existing_surrogate_keys(spark, data_dir):
    loaded_df = queries.silver_incremental_load(spark, data_dir)
    wine_keys = get_min_surrogate_keys(data_dir, WINE)
    expected = [
        (*described(row), get_natural_key(row, WINE) not in wine_keys)
        for row in read_pending_inserts(data_dir)
    ]
    assert_same_rows(loaded_df.drop(*KEY_COLUMNS), expected)
    facts = collect_dicts(loaded_df)
    assert len({f["review_key"] for f in facts}) == len(
        {row["id"] for row in read_pending_inserts(data_dir)}
    )
    for dimension in (WINE, TASTER, REGION):
        min_keys = get_min_surrogate_keys(data_dir, dimension)
        existing_rows = stored(data_dir, dimension.table) + stored(
            data_dir, "fact_wine_review"
        )
        used_keys = {row[dimension.key] for row in existing_rows} - {None}
        pairs = {
            (fact[dimension.key], get_referenced_natural_key(fact, dimension))
            for fact in facts
        }
        assert_one_to_one(pairs)
        assert all(
            (
                key == min_keys[natural_key]
                if natural_key in min_keys
                else key not in used_keys
            )
            for key, natural_key in pairs
        )


@pytest.mark.parametrize(
    "query, dimension, flag",
    [
        (queries.merge_dim_wine, WINE, "is_new"),
        (queries.merge_dim_taster, TASTER, "is_new"),
        (queries.merge_dim_geography, REGION, "new_region"),
    ],
)
def test_merge_inserts_each_new_member_once(spark, data_dir, query, dimension, flag):
    merged_df = query(spark, data_dir)
    existing_rows = read_dimension_rows(data_dir, dimension)
    columns = list(existing_rows[0])
    assert_same_rows(
        merged_df.filter(f"NOT {flag}").select(*columns),
        [tuple(r.values()) for r in existing_rows],
    )
    new_natural_keys = {
        get_natural_key(row, dimension) for row in read_pending_inserts(data_dir)
    } - {(None, None)}
    new_natural_keys -= get_min_surrogate_keys(data_dir, dimension).keys()
    assert_same_rows(merged_df.filter(flag).select(*dimension.names), new_natural_keys)
    assert (
        merged_df.select(dimension.key).dropna().distinct().count() == merged_df.count()
    )


def test_new_regions_use_min_country_key(spark, data_dir):
    country_keys = get_min_surrogate_keys(data_dir, COUNTRY) | {(None,): None}
    for row in collect_dicts(queries.merge_dim_geography(spark, data_dir)):
        country = get_natural_key(row, COUNTRY)
        assert row["new_country"] == (row["new_region"] and country not in country_keys)
        if row["new_region"] and country in country_keys:
            assert row["country_key"] == country_keys[country]


def test_hash_keys_are_one_to_one_with_natural_keys_and_match_merged_keys(
    spark, lake, awkward_dir
):
    reviews_df = frame(spark, REVIEW_SCHEMA, read_pending_inserts(awkward_dir))
    facts_df = silver.build_facts_with_hash_keys(reviews_df)
    assert_one_to_one(
        (row["review_key"], (row["id"],)) for row in collect_dicts(facts_df)
    )
    for dimension in (WINE, TASTER, REGION):
        assert_one_to_one(
            (row[dimension.key], get_referenced_natural_key(row, dimension))
            for row in collect_dicts(facts_df)
        )
    appended_df = queries.fact_append_hash_keys(spark, awkward_dir)
    assert collect_tuples(appended_df.selectExpr("count(*)")) == [
        (len(read_pending_inserts(awkward_dir)),)
    ]
    silver.load_batch(lake, reviews_df, "all")
    assert_same_rows(appended_df.select(*lake.facts.schema.names), lake.facts.read())


def test_hash_collision_does_not_reuse_existing_key(spark, lake):
    review_df = frame(spark, REVIEW_SCHEMA, [{"winery": "New"}])
    ((colliding_key,),) = collect_tuples(
        silver.build_facts_with_hash_keys(review_df), "wine_key"
    )
    lake.silver["dim_wine"].reload(
        frame(
            spark,
            STAR_SCHEMAS["dim_wine"],
            [{"wine_key": colliding_key, "winery": "Old"}],
        )
    )
    silver.load_batch(lake, review_df, "first")
    star = lake.star()
    assert collect_tuples(star.describe(star.fact), "winery") == [("New",)]


def assert_star_schemas_equal(actual: Lake, expected: Lake):
    for name in STAR_SCHEMAS:
        assert_same_rows(actual.silver[name].read(), expected.silver[name].read())


def test_multi_batch_load_matches_single_batch_load(spark, lake, awkward_dir):
    rows = read_pending_inserts(awkward_dir)
    single_batch_lake = Lake.new(spark)
    silver.load_batch(single_batch_lake, frame(spark, REVIEW_SCHEMA, rows), "all")
    for batch_name, batch_rows in {
        "late": rows[30:],
        "none": [],
        "early": rows[:30],
    }.items():
        silver.load_batch(lake, frame(spark, REVIEW_SCHEMA, batch_rows), batch_name)
    silver.merge_dimensions(lake, frame(spark, REVIEW_SCHEMA, rows), "again")
    assert_star_schemas_equal(lake, single_batch_lake)


def test_retried_load_matches_clean_load(spark, awkward_dir):
    changes_df = read_table(spark, awkward_dir, "bronze_changes")
    lake, clean_lake = (
        create_lake_from_tables(spark, awkward_dir, *STAR_SCHEMAS) for _ in range(2)
    )
    silver.load_changes(clean_lake, changes_df)
    for table in ("dim_country", "dim_region", "fact_wine_review"):
        with write_fails(table) as exc_info:
            silver.load_changes(lake, changes_df)
        assert exc_info.value.step.endswith(table)
    assert silver.load_changes(lake, changes_df).row_count == len(
        read_pending_inserts(awkward_dir)
    )
    assert silver.load_changes(lake, changes_df).row_count == 0
    assert_star_schemas_equal(lake, clean_lake)


@pytest.mark.parametrize("loaded_whole", [False, True])
def test_bronze_rewrite_does_not_skip_or_duplicate_batches(spark, lake, loaded_whole):
    def make_review_df(title):
        return frame(spark, REVIEW_SCHEMA, [{"title": title}])

    if loaded_whole:
        lake.bronze.reload(make_review_df("first"))
    else:
        lake.bronze.append(make_review_df("first"), "a")
        silver.catch_up(lake)
    lake.bronze.append(make_review_df("second"), "b")
    lake.bronze.rewrite(lake.bronze.read())
    silver.catch_up(lake)
    assert silver.catch_up(lake) == []
    assert sorted(collect_tuples(lake.facts.read(), "review_title")) == [
        ("first",),
        ("second",),
    ]


def test_deduplicate_wines_is_idempotent_and_creates_no_orphans(spark, awkward_dir):
    def count_orphans():
        return lake.facts.read().join(lake.star().wine, "wine_key", "left_anti").count()

    lake = create_lake_from_tables(spark, awkward_dir, *STAR_SCHEMAS)
    initial_orphan_count = count_orphans()
    cleanup.deduplicate_wines(lake)
    facts = collect_tuples(lake.facts.read())
    cleanup.deduplicate_wines(lake)
    assert_same_rows(lake.facts.read(), facts)
    assert_same_rows(
        lake.star().wine.select("wine_key"),
        zip(get_min_surrogate_keys(awkward_dir, WINE).values()),
    )
    assert count_orphans() == initial_orphan_count


def is_one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_groups_match_brute_force_comparison(spark, data_dir):
    counts = Counter(
        (row["country"], row["winery"]) for row in stored(data_dir, "bronze_reviews")
    )
    normalized_names = {
        s: name for s in counts if (name := "".join(by_hand.tokens(s[1])))
    }
    groups = {spelling: {spelling} for spelling in normalized_names}
    for a, b in itertools.combinations(normalized_names, 2):
        if a[0] == b[0] and is_one_edit_apart(normalized_names[a], normalized_names[b]):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    expected = [
        (
            *spelling,
            counts[spelling],
            min(group, key=lambda s: (-counts[s], s[1]))[1],
            len(group),
        )
        for spelling, group in groups.items()
    ]
    assert_same_rows(queries.winery_spelling_groups(spark, data_dir), expected)


def test_deletes_and_updates_propagate_to_fact_table(spark, data_dir):
    row_counts = Counter(
        (row["id"], *described(row)) for row in stored(data_dir, "bronze_reviews")
    )
    for row in stored(data_dir, "bronze_changes"):
        row_counts[row["id"], *described(row)] += (
            1 if row["change_action"] == "INSERT" else -1
        )
    facts = collect_tuples(queries.silver_apply_deletes(spark, data_dir))
    assert_same_rows(
        [fact[len(KEY_COLUMNS) :] for fact in facts], row_counts.elements()
    )
    assert_one_to_one(
        (fact[len(KEY_COLUMNS) : len(KEY_COLUMNS) + 1], fact[0]) for fact in facts
    )


def test_out_of_order_delete_is_deferred_until_insert_and_survives_failure(spark, lake):
    actions = [
        ("DELETE", "early"),
        ("INSERT", "kept"),
        ("INSERT", "early"),
        ("INSERT", "early"),
    ]
    rows = (
        {"change_id": i, "change_action": action, "title": title}
        for i, (action, title) in enumerate(actions)
    )
    changes_df = frame(spark, CHANGE_SCHEMA, rows)
    first_result = retractions.apply_pending_changes(
        lake, changes_df.filter("change_id < 2")
    )
    assert first_result == retractions.ApplyResult(changes=2, unmatched_deletes=1)
    with write_fails("fact_wine_review"):
        retractions.apply_pending_changes(lake, changes_df)
    for expected_count in (2, 0):
        assert retractions.apply_pending_changes(
            lake, changes_df
        ) == retractions.ApplyResult(expected_count, 0)
    assert sorted(collect_tuples(lake.facts.read(), "review_title")) == [
        ("early",),
        ("kept",),
    ]


def test_key_migration_preserves_members_and_creates_no_orphans(spark, data_dir):
    facts = collect_dicts(queries.star_key_migration(spark, data_dir))
    preserved_columns = (
        "review_key",
        *(f"old_{key}" for key in KEY_COLUMNS[1:]),
        "price",
        "points",
    )
    assert_same_rows(
        [tuple(fact[name] for name in preserved_columns) for fact in facts],
        [
            tuple(fact[name.removeprefix("old_")] for name in preserved_columns)
            for fact in stored(data_dir, "fact_wine_review")
        ],
    )
    for dimension in (WINE, TASTER, REGION):
        key, old_key = dimension.key, f"old_{dimension.key}"
        natural_keys = {
            row[key]: get_natural_key(row, dimension)
            for row in read_dimension_rows(data_dir, dimension)
        }
        matched_facts = [fact for fact in facts if fact[old_key] in natural_keys]
        assert all(
            tuple(map(fact.get, dimension.names)) == natural_keys[fact[old_key]]
            for fact in matched_facts
        )
        assert all(
            fact[key] == fact[old_key]
            for fact in facts
            if fact[old_key] not in natural_keys
        )
        assert_one_to_one(
            (natural_keys[fact[old_key]], fact[key]) for fact in matched_facts
        )


def test_key_migration_is_idempotent_and_matches_hash_keys(spark, lake, awkward_dir):
    key_migration.migrate_keys(read_star(spark, awkward_dir), lake)
    key_migration.migrate_keys(lake.star(), remigrated_lake := Lake.new(spark))
    for name, schema in STAR_SCHEMAS.items():
        assert_same_rows(
            *(
                target.silver[name].read().select(schema.names)
                for target in (lake, remigrated_lake)
            )
        )
    wine_keys = {
        get_natural_key(row, WINE): row["wine_key"]
        for row in collect_dicts(lake.star().wine)
    }
    hashed_facts = collect_dicts(
        silver.build_facts_with_hash_keys(
            read_table(spark, awkward_dir, "bronze_reviews")
        )
    )
    matched_facts = [
        fact for fact in hashed_facts if get_natural_key(fact, WINE) in wine_keys
    ]
    assert matched_facts and all(
        fact["wine_key"] == wine_keys[get_natural_key(fact, WINE)]
        for fact in matched_facts
    )

"""Tests for the invariants of surrogate keys whose exact values are unspecified."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, list_data_files, to_sorted_tuples
from tillstar.errors import VerificationError
from tillstar.functions.keys import content_key
from tillstar.mastering import wide_keys
from tillstar.mastering.snowflake import star_to_snowflake
from tillstar.mastering.sql import CONTENT_VARIANTS, DIMENSION_PLACES
from tillstar.mastering.wide_keys import wide_content_keys
from tillstar.plans.staged import StarRules, build_dim_store


def test_snowflake_ids_map_one_to_one_to_locations(spark, tables):
    locations_df = star_to_snowflake(spark, tables)
    assert_matches_sql(
        locations_df.drop("country_id", "city_id"), DIMENSION_PLACES, tables
    )
    rows = locations_df.collect()
    assert all(
        (row.country_id is None, row.city_id is None)
        == (row.country is None, row.city is None)
        for row in rows
    )
    countries = {(row.country_id, row.country) for row in rows}
    cities = {
        (row.city_id, (row.city, row.country)) for row in rows if row.city is not None
    }
    for pairs in (countries, cities):
        assert (
            len(pairs)
            == len({key for key, _ in pairs})
            == len({location for _, location in pairs})
        )


def test_snowflake_ids_are_stable_across_runs(spark, awkward, tmp_path):
    assert to_sorted_tuples(
        star_to_snowflake(spark, awkward, tmp_path)
    ) == to_sorted_tuples(star_to_snowflake(spark, awkward, tmp_path))


def test_wide_keys_are_unique_per_variant_and_match_dimension_keys(spark, tables):
    key_map_df = wide_content_keys(spark, tables)
    assert_matches_sql(key_map_df.drop("wide_key"), CONTENT_VARIANTS, tables)
    assert (
        key_map_df.select("entity", "wide_key").dropna().distinct().count()
        == key_map_df.count()
    )
    stores_df = build_dim_store(spark, tables, StarRules(wide_keys=True)).select(
        "store_id"
    )
    assert to_sorted_tuples(
        key_map_df.filter(F.col("entity") == "store").select("wide_key")
    ) == to_sorted_tuples(stores_df)


def test_key_map_with_colliding_wide_keys_is_not_published(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        wide_keys, "wide_key", lambda entity, columns: content_key(columns)
    )
    with pytest.raises(VerificationError, match="collide"):
        wide_content_keys(spark, awkward, tmp_path)
    assert list_data_files(tmp_path) == set()

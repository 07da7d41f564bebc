"""Tests comparing the shared operators with brute-force results on skewed data."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, settings, to_sorted_tuples
from tillstar.errors import VerificationError
from tillstar.mastering.countries import find_typo_corrections
from tillstar.operators import joins, pairs
from tillstar.operators.components import connected_components
from tillstar.operators.integrity import (
    require_referential_integrity,
    require_unique_keys,
)
from tillstar.operators.joins import lookup_join, matching, bitmap_prefilter
from tillstar.operators.pairs import find_frequent_pairs
from tillstar.operators.ranking import add_running_totals
from tillstar.operators.survivors import deduplicate_by_key
from tillstar.sources.scratch import materialize
from tillstar.tables import DIM_STORE


def max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_deduplicate_keeps_min_row_with_nulls_last_and_code_point_ordering(spark):
    rows = [
        (1, "b", 1),
        (1, "a", 9),
        (1, None, 0),
        (2, "😀", 1),
        (2, "Ａ", None),
        (3, None, None),
        (3, None, 5),
    ]
    deduplicated_df = deduplicate_by_key(
        spark.createDataFrame(rows * 2, "key int, text string, number int"), "key"
    )
    assert to_sorted_tuples(deduplicated_df) == [
        (1, "a", 9),
        (2, "Ａ", None),
        (3, None, 5),
    ]


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and a third have a null key."""
    return spark.range(9000).selectExpr(
        "id", "case id % 3 when 0 then 7 when 1 then null else id end as key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("kind", ["bigint", "int"])
def test_salted_lookup_matches_plain_join(spark, no_shortcuts, skewed, how, kind):
    lookup_df = spark.range(5000).selectExpr(f"{kind}(id) as key", "-id as value")
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], ["id"], how),
        skewed.join(lookup_df, "key", how),
    )


def test_salted_lookup_spreads_hot_and_null_keys(spark, no_shortcuts, skewed):
    lookup_df = spark.range(5000).selectExpr("id as key")
    with settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        assert max_partition_size(skewed.join(lookup_df, "key", "left")) >= 3000
        assert (
            max_partition_size(lookup_join(skewed, lookup_df, ["key"], ["id"], "left"))
            < 1000
        )


@pytest.mark.parametrize(
    "words, most_others", [(1, 2500), (256, 150), (joins.SIEVE_WORDS, 1)]
)
def test_bitmap_prefilter_has_no_false_negatives_at_any_size(
    spark, skewed, monkeypatch, words, most_others
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    expected_df = skewed.filter("key is null or key < 1500")
    filtered_df = bitmap_prefilter(skewed, expected_df.select("key"))
    assert (
        expected_df.exceptAll(filtered_df).isEmpty()
        and filtered_df.exceptAll(expected_df).count() <= most_others
    )


def test_matching_handles_mixed_types_and_nulls(spark, no_shortcuts):
    df = spark.createDataFrame(
        [(4.5, 1), (None, 1), (4.5, 2), (1.0, None)], "rating double, reviews bigint"
    )
    keys_df = df.filter("reviews = 1").selectExpr(
        "cast(rating as decimal(3,1)) as rating", "int(reviews) as reviews"
    )
    assert (
        to_sorted_tuples(matching(df, keys_df))
        == to_sorted_tuples(bitmap_prefilter(df, keys_df))
        == [(4.5, 1), (None, 1)]
    )


def test_running_totals_accumulate_across_range_partitions(spark, no_shortcuts):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + ["", None, "a", "z"]), key, rng.randint(-5, 5))
        for key in range(600)
    ]
    expected = []
    for group in {row[0] for row in rows}:
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda row: -row[1]
        )
        running_totals = accumulate(row[2] for row in group_rows)
        expected += [
            (*row, rank, total)
            for rank, (row, total) in enumerate(zip(group_rows, running_totals), 1)
        ]

    df = spark.createDataFrame(rows, "team string, key int, value int")
    with settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        actual_df = add_running_totals(
            df, [F.desc("key")], {"place": F.lit(1), "sum": F.col("value")}, ["team"]
        )
        assert Counter(to_sorted_tuples(actual_df)) == Counter(expected)


def test_running_totals_balance_skewed_group_across_partitions(spark, no_shortcuts):
    df = spark.range(12_000).selectExpr("id", "if(id < 11000, 'hot', 'other') as team")
    with settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        ranked_df = add_running_totals(df, [F.col("id")], {"place": F.lit(1)}, ["team"])
        assert max_partition_size(ranked_df.filter("place > 0")) < 1500


def find_components_by_traversal(links):
    nodes_by_link = defaultdict(set)
    links_by_node = defaultdict(set)
    for node, link in links:
        if link is not None:
            nodes_by_link[link].add(node)
            links_by_node[node].add(link)
    component_rows, visited = [], set()
    for start in sorted(links_by_node):
        if start not in visited:
            members, queue = {start}, [start]
            for node in queue:
                for link in links_by_node[node]:
                    queue += nodes_by_link.pop(link, set()) - members
                    members.update(queue)
            visited |= members
            component_rows += [
                (node, start, len(members)) for node in members if len(members) > 1
            ]
    return sorted(component_rows)


def test_connected_components_handle_long_chains_and_hot_links(spark, no_shortcuts):
    rng = random.Random(2)
    chain = rng.sample(range(1000, 5000), 200)
    links = [
        (node, f"chain {i + offset}")
        for i, node in enumerate(chain)
        for offset in (0, 1)
    ]
    links += [(node, "everyone") for node in range(-300, 0)] + [
        (node, None) for node in range(10)
    ]
    links += [(rng.randrange(200), f"random {rng.randrange(200)}") for _ in range(250)]
    actual_df = connected_components(
        spark.createDataFrame(links, "node bigint, link string")
    )
    assert to_sorted_tuples(actual_df) == find_components_by_traversal(links)


@pytest.mark.parametrize("ordinary_basket", [1, 4, 100])
def test_pair_counts_are_independent_of_basket_size_threshold(
    spark, no_shortcuts, ordinary_basket
):
    rng = random.Random(3)
    baskets = [rng.sample(range(60), rng.choice([1, 2, 3, 4])) for _ in range(150)]
    baskets += [
        range(0, 30),
        range(20, 45),
        range(25, 28),
        range(40, 50),
        range(28, 42),
    ]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual_df = find_frequent_pairs(
        materialize(spark.createDataFrame(rows, "basket int, item int")),
        ordinary_basket,
    )
    assert to_sorted_tuples(actual_df) == sorted(
        (*pair, count) for pair, count in counts.items() if count > 1
    )


def test_basket_with_five_billion_pairs_is_not_expanded(spark):
    huge_basket_df = spark.range(100_000).selectExpr("0L as basket", "id as item")
    small_basket_df = spark.createDataFrame(
        [(1, 5), (1, 99_999), (1, 100_000)], "basket bigint, item bigint"
    )
    assert to_sorted_tuples(
        find_frequent_pairs(materialize(huge_basket_df.union(small_basket_df)))
    ) == [(5, 99_999, 2)]


def test_huge_basket_overlapping_large_baskets_adds_no_candidate_pairs(
    spark, monkeypatch
):
    pair_dfs = []
    original_tiled_pairs = pairs._tiled_pairs
    monkeypatch.setattr(
        pairs,
        "_tiled_pairs",
        lambda *args: pair_dfs.append(original_tiled_pairs(*args)) or pair_dfs[0],
    )
    items_df = spark.range(6500).selectExpr(
        "explode(array(-1L, id div 65)) as basket", "id as item"
    )
    assert to_sorted_tuples(
        find_frequent_pairs(materialize(items_df)).groupBy("baskets").count()
    ) == [(2, 208_000)]
    assert pair_dfs[0].count() == 208_000


def test_typos_in_long_strings_are_found_in_linear_space(spark):
    long_text = "".join(random.Random(1).choices("abc", k=20_000))
    typos = [long_text[:9000] + long_text[9001:], long_text + "x", "x" + long_text[1:]]
    forms = [(long_text, 5), ("xx" + long_text[2:], 1), *[(typo, 1) for typo in typos]]
    actual_df = find_typo_corrections(
        spark.createDataFrame(forms, "form string, weight bigint")
    )
    assert to_sorted_tuples(actual_df) == sorted((typo, long_text) for typo in typos)


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_typos_map_to_highest_weight_form_within_one_edit(spark):
    rng = random.Random(4)
    texts = {"".join(rng.choices("ab😀 ", k=rng.randint(1, 5))) for _ in range(400)} | {
        "b" * 5000
    }
    weights = {text: rng.choice([1, 1, 2, 5, 10, 25, 50]) for text in sorted(texts)}
    weights["b" * 5000] = 1
    expected = []
    for text, weight in weights.items():
        candidates = [
            form
            for form in weights
            if weights[form] >= 5 * weight and is_one_edit_apart(text, form)
        ]
        expected += (
            [(text, min(candidates, key=lambda form: (-weights[form], form)))]
            if candidates
            else []
        )
    forms_df = spark.createDataFrame(weights.items(), "form string, weight bigint")
    assert to_sorted_tuples(find_typo_corrections(forms_df)) == sorted(expected)


@pytest.mark.parametrize("keys", [[1, 2, 2], [1, None]])
def test_duplicate_and_null_keys_are_rejected(spark, keys):
    with pytest.raises(VerificationError, match="dim_store"):
        require_unique_keys(
            {
                DIM_STORE: spark.createDataFrame(
                    [(key,) for key in keys], "store_id bigint"
                )
            }
        )


def test_referential_integrity_checks_only_non_null_foreign_keys(spark):
    dimensions = {DIM_STORE: spark.createDataFrame([(1,)], "store_id bigint")}
    require_referential_integrity(
        spark.createDataFrame([(1,), (None,)], "store_id bigint"), dimensions
    )
    with pytest.raises(VerificationError, match="'store_id', 2"):
        require_referential_integrity(
            spark.createDataFrame([(1,), (2,)], "store_id bigint"), dimensions
        )

"""Tests for the models against brute-force results, simple baselines on held-out sales, and degenerate input."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.samples import make_sale, write_table, write_tables
from tests.support import run_sql, to_sorted_tuples
from tillstar.models.forecast import revenue_forecast
from tillstar.models.recommendations import product_recommendations
from tillstar.models.repeat_purchase import repeat_purchase_model
from tillstar.models.segments import customer_segments
from tillstar.models.volume import sales_volume_model
from tillstar.tables import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES


def query_rows(sql: str, data_dir) -> list[dict]:
    return run_sql(sql, data_dir).to_pylist()


def dated_sales(data_dir, *entities: str) -> list[dict]:
    dim_filters = "".join(
        f" AND {entity}_id IN (SELECT {entity}_id FROM dim_{entity})"
        for entity in entities
    )
    return query_rows(
        f"FROM fact_sales WHERE sale_date IS NOT NULL{dim_filters}", data_dir
    )


def reassign_sales_after_cutoff(data_dir, cutoff: date, tmp_path) -> str:
    """Copy the tables, reassigning all known customers' sales after the cutoff to one of those customers."""
    sales = query_rows("FROM fact_sales", data_dir)
    known_ids = {
        row["customer_id"] for row in query_rows("FROM dim_customer", data_dir)
    }
    holdout = [
        row
        for row in sales
        if row["sale_date"]
        and row["sale_date"] > cutoff
        and row["customer_id"] in known_ids
    ]
    for row in holdout:
        row["customer_id"] = min(known_ids)
    for table in (DIM_CUSTOMER, DIM_PRODUCT):
        write_table(
            tmp_path / f"{table.name}.parquet",
            table,
            query_rows(f"FROM {table.name}", data_dir),
        )
    write_table(tmp_path / "fact_sales.parquet", FACT_SALES, sales)
    return str(tmp_path)


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def test_segments_cover_all_buyers_and_match_for_identical_features(spark, tables):
    buyers = {row["customer_id"] for row in dated_sales(tables, "customer")}
    rows = customer_segments(spark, tables).collect()
    assert sorted(row.customer_id for row in rows) == sorted(buyers)
    assert {row.segment for row in rows} <= set(range(5))
    assert len({row[1:] for row in rows}) == len({row[1:4] for row in rows})


def test_segments_converge_with_lower_inertia_than_spend_quintiles(spark, shop):
    customers = (
        customer_segments(spark, shop)
        .toPandas()
        .sort_values(["total_spent", "customer_id"])
    )
    log_rfm = np.log1p(
        customers[["recency_days", "order_count", "total_spent"]]
        .clip(lower=0)
        .to_numpy(float)
    )
    points = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    segments = customers.segment.to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.99
    spend_quintiles = np.arange(len(points)) * 5 // len(points)
    assert within_cluster_sum_of_squares(
        points, segments
    ) < within_cluster_sum_of_squares(points, spend_quintiles)


def test_forecasts_cover_twelve_months_per_category_and_beat_mean_baseline(
    spark, tables
):
    sales = query_rows(
        "FROM fact_sales JOIN dim_product USING (product_id) WHERE sale_date IS NOT NULL",
        tables,
    )
    revenue = defaultdict(Decimal)
    for row in sales:
        revenue[row["category"], pd.Period(row["sale_date"], "M")] += (
            row["total_price"] or 0
        )
    months = sorted({month for _, month in revenue})
    categories = {category for category, _ in revenue}
    expected = {
        (category, (months[-1] + step).start_time.date()): (
            ("future", None)
            if step > 0
            else ("backtest", float(revenue.get((category, months[-1] + step), 0)))
        )
        for category in categories
        for step in range(-5, 7)
    }
    rows = revenue_forecast(spark, tables).collect()
    assert (
        len(rows) == len(expected) and {row[:2]: row[2:4] for row in rows} == expected
    )
    assert all(math.isfinite(row.forecast) and row.forecast >= 0 for row in rows)

    train_months = [month for month in months if month <= months[-1] - 6]
    if len(train_months) >= 24:
        means = {
            cat: float(sum(revenue.get((cat, month), 0) for month in train_months))
            / len(train_months)
            for cat in categories
        }
        backtest_rows = [row for row in rows if row.phase == "backtest"]
        baseline_error = sum(
            abs(means[row.category] - row.actual) for row in backtest_rows
        )
        assert (
            sum(abs(row.forecast - row.actual) for row in backtest_rows)
            < 0.6 * baseline_error
        )


def test_backtest_extrapolates_trend_without_data_leakage(spark, tmp_path):
    sales = [
        make_sale(
            i,
            str(100 + 10 * i if i < 30 else 5),
            product_id=1,
            sale_date=date(2021 + i // 12, i % 12 + 1, 3),
        )
        for i in range(36)
    ]
    data_dir = write_tables(
        tmp_path, {FACT_SALES: sales, DIM_PRODUCT: [{"product_id": 1}]}
    )
    backtest_rows = (
        revenue_forecast(spark, data_dir)
        .where("phase = 'backtest'")
        .orderBy("month_start")
        .collect()
    )
    assert [row.forecast for row in backtest_rows] == pytest.approx(
        [100 + 10 * i for i in range(30, 36)]
    )


def test_volume_model_matches_numpy_least_squares(spark, tables):
    products = query_rows(
        """SELECT 1, rating::DOUBLE, ln(1 + reviews), ln(price), ln(1 + greatest(sum(s.quantity), 0))
           FROM fact_sales s JOIN dim_product USING (product_id)
           WHERE rating IS NOT NULL AND reviews >= 0 AND price > 0 AND s.quantity IS NOT NULL
           GROUP BY product_id, rating, reviews, price""",
        tables,
    )
    rows = sales_volume_model(spark, tables).collect()
    assert [(row.term, row.product_count) for row in rows] == [
        (term, len(products))
        for term in ("intercept", "rating", "log_reviews", "log_price")
    ]
    if products:
        values = np.array([list(row.values()) for row in products], float)
        coefficients, (residual,), *_ = np.linalg.lstsq(values[:, :4], values[:, 4])
        assert [row.coefficient for row in rows] == pytest.approx(
            coefficients, rel=1e-9
        )
        assert rows[0].r_squared == pytest.approx(
            1 - residual / (values[:, 4].var() * len(values)), rel=1e-9
        )


@pytest.mark.parametrize(
    "case", ["dependent terms", "constant term", "constant response"]
)
def test_volume_model_returns_null_for_undefined_statistics(spark, tmp_path, case):
    price_fn = {
        "dependent terms": lambda i: 2 * (1 + i),
        "constant term": lambda i: 3,
    }.get(case, lambda i: 9 - i)
    products = [
        {
            "product_id": i,
            "rating": Decimal(i % 3),
            "reviews": i,
            "price": Decimal(price_fn(i)),
        }
        for i in range(8)
    ]
    sales = [
        make_sale(i, product_id=i, quantity=2 if case == "constant response" else i)
        for i in range(8)
    ]
    rows = sales_volume_model(
        spark, write_tables(tmp_path, {FACT_SALES: sales, DIM_PRODUCT: products})
    ).collect()
    expected = [math.log(3), 0, 0, 0] if case == "constant response" else [None] * 4
    assert [row.coefficient for row in rows] == pytest.approx(expected, abs=1e-9)
    assert {row.r_squared for row in rows} == {None}


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def beats_recency_baseline(predictions: pd.DataFrame) -> bool:
    labels = predictions.bought_again
    return roc_auc(predictions.score, labels) > roc_auc(
        -predictions.recency_days, labels
    )


def test_repeat_purchase_labels_are_exact_and_scores_are_probabilities(spark, tables):
    dates_by_customer = defaultdict(list)
    for row in dated_sales(tables, "customer"):
        dates_by_customer[row["customer_id"]].append(row["sale_date"])
    cutoff = max(map(max, dates_by_customer.values()), default=date.max) - timedelta(
        180
    )
    expected = [
        (
            customer,
            min((cutoff - day).days for day in sale_dates if day <= cutoff),
            max(sale_dates) > cutoff,
        )
        for customer, sale_dates in sorted(dates_by_customer.items())
        if min(sale_dates) <= cutoff
    ]
    rows = to_sorted_tuples(repeat_purchase_model(spark, tables))
    assert [row[:3] for row in rows] == expected and all(
        0 <= row[3] <= 1 for row in rows
    )


def test_repeat_purchase_beats_recency_baseline_without_data_leakage(
    spark, shop, tmp_path
):
    predictions = repeat_purchase_model(spark, shop).orderBy("customer_id").toPandas()
    assert beats_recency_baseline(predictions)
    cutoff = max(row["sale_date"] for row in dated_sales(shop, "customer")) - timedelta(
        180
    )
    altered_dir = reassign_sales_after_cutoff(shop, cutoff, tmp_path)
    altered_predictions = (
        repeat_purchase_model(spark, altered_dir).orderBy("customer_id").toPandas()
    )
    assert not altered_predictions.bought_again.equals(predictions.bought_again)
    assert altered_predictions.score.tolist() == pytest.approx(
        predictions.score.tolist(), abs=1e-9
    )


def test_repeat_purchase_learns_from_less_than_two_horizons_of_sales(
    spark, shop, tmp_path
):
    sales = query_rows(
        "FROM fact_sales WHERE sale_date > (SELECT max(sale_date) FROM fact_sales) - 330",
        shop,
    )
    data_dir = write_tables(
        tmp_path,
        {FACT_SALES: sales, DIM_CUSTOMER: query_rows("FROM dim_customer", shop)},
    )
    assert beats_recency_baseline(repeat_purchase_model(spark, data_dir).toPandas())


def split_purchases_at_cutoff(data_dir) -> tuple[dict, dict]:
    """Split each customer's purchased products into history and holdout sets at 90 days before the latest sale."""
    sales = dated_sales(data_dir, "customer", "product")
    cutoff = max((row["sale_date"] for row in sales), default=date.max) - timedelta(90)
    history = defaultdict(set)
    holdout = defaultdict(set)
    for row in sales:
        (history if row["sale_date"] <= cutoff else holdout)[row["customer_id"]].add(
            row["product_id"]
        )
    return history, holdout


def test_recommendations_match_brute_force_scoring(spark, tables):
    history, _ = split_purchases_at_cutoff(tables)
    pet_types = {
        row["customer_id"]: row["pet_type"]
        for row in query_rows("FROM dim_customer", tables)
    }
    pet_categories = {
        row["product_id"]: row["pet_category"]
        for row in query_rows("FROM dim_product", tables)
    }
    cohorts = {}
    for customer, products in history.items():
        counts = Counter(pet_categories[product] for product in products)
        cohorts[customer] = pet_types[customer], min(
            counts, key=lambda category: (category is None, -counts[category], category)
        )
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    cohort_counts = Counter(
        (cohorts[customer], product)
        for customer, products in history.items()
        for product in products
    )
    expected = []
    for customer, products in sorted(history.items()):
        top_products = sorted(
            set(buyer_counts) - products,
            key=lambda p: (-cohort_counts[cohorts[customer], p], -buyer_counts[p], p),
        )[:10]
        expected += [
            (customer, rank, product) for rank, product in enumerate(top_products, 1)
        ]
    rows = to_sorted_tuples(product_recommendations(spark, tables))
    assert [row[:3] for row in rows] == expected
    assert all(
        row[3] >= next_row[3]
        for row, next_row in zip(rows, rows[1:])
        if row[0] == next_row[0]
    )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, shop):
    history, holdout = split_purchases_at_cutoff(shop)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    popular = sorted(buyer_counts, key=lambda p: (-buyer_counts[p], p))
    baseline_hits = sum(
        bool(
            holdout[customer]
            & set([p for p in popular if p not in history[customer]][:10])
        )
        for customer in history
    )
    recommendations = product_recommendations(spark, shop).collect()
    hits = {
        row.customer_id
        for row in recommendations
        if row.product_id in holdout[row.customer_id]
    }
    assert len(hits) > 1.25 * baseline_hits

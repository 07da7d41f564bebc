"""Forecast monthly revenue per category using a linear trend with multiplicative yearly seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans.star import StarSchema
from tillstar.reports.periods import compute_monthly_category_revenue
from tillstar.sources.locations import Source


def _seasonal_angle_sql(number: str) -> str:
    return f"({number} % 12) * pi() / 6"


def _fit(series: DataFrame) -> DataFrame:
    """Fit one model per category and phase on the months up to that phase's ``origin``.

    The slope is estimated only between the same calendar months of different years, so seasonality cancels out.
    Seasonality is the annual sinusoid that best fits each calendar month's relative deviation from the trend.
    With only a few years of history, twelve independent seasonal indices would overfit to individual large orders.
    """
    training_filter = "filter (where number <= origin)"
    seasonal_stats = series.groupBy(
        "category", "phase", "origin", F.expr("number % 12 as season")
    ).agg(
        F.expr(f"avg(number) {training_filter} as time"),
        F.expr(f"avg(revenue) {training_filter} as mean"),
        F.expr(f"regr_sxy(revenue, number) {training_filter} as sxy"),
        F.expr(f"regr_sxx(revenue, number) {training_filter} as sxx"),
    )
    model_window = "over (partition by category, phase)"
    trends = seasonal_stats.selectExpr(
        "*",
        f"coalesce(try_divide(sum(sxy) {model_window}, sum(sxx) {model_window}), 0) as slope",
        f"coalesce(avg(time) {model_window}, 0) as centre",
        f"coalesce(avg(mean) {model_window}, 0) as level",
    ).selectExpr(
        "*",
        "level + slope * (time - centre) as trend",
        "if(trend > 0, mean / trend - 1, 0) as excess",
    )
    return trends.groupBy("category", "phase", "origin").agg(
        *[F.max(name).alias(name) for name in ("slope", "centre", "level")],
        *[
            F.expr(
                f"sum(excess * {trig_fn}({_seasonal_angle_sql('season')})) / 6 as {trig_fn}_weight"
            )
            for trig_fn in ("sin", "cos")
        ],
    )


def _predict(models: DataFrame, months: int) -> DataFrame:
    horizon = models.withColumn(
        "number", F.expr(f"explode(sequence(origin + 1, origin + {months}))")
    )
    trend = "level + slope * (number - centre)"
    seasonal_index = f"1 + sin_weight * sin({_seasonal_angle_sql('number')}) + cos_weight * cos({_seasonal_angle_sql('number')})"
    return horizon.selectExpr(
        "category",
        "phase",
        "number",
        f"greatest({trend}, 0d) * greatest({seasonal_index}, 0d) as forecast",
    )


def revenue_forecast(spark: SparkSession, source: Source, months: int = 6) -> DataFrame:
    """Forecast each category's revenue for the coming months, and backtest on the most recent months.

    The backtest months are held out when fitting the backtest model. A month with no sales in any category
    is treated as missing data; otherwise, a category with no sales that month counts as zero revenue.
    """
    monthly_revenue = compute_monthly_category_revenue(StarSchema.open(spark, source))
    # Both collections stay small because they are bounded by the number of months.
    periods = monthly_revenue.select(F.collect_set("number")).scalar()
    categories = monthly_revenue.groupBy("category").agg(
        F.expr("map_from_entries(collect_list((number, revenue))) as revenues")
    )
    phases = categories.withColumn("periods", periods).selectExpr(
        "*",
        f"explode(map('backtest', array_max(periods) - {months}, 'future', array_max(periods))) as (phase, origin)",
    )
    series = phases.withColumn("number", F.explode("periods")).withColumn(
        "revenue", F.expr("double(coalesce(try_element_at(revenues, number), 0))")
    )
    forecasts = _predict(_fit(series), months)
    actuals = monthly_revenue.toDF("sold_category", "sold_number", "revenue")
    return forecasts.join(
        actuals, F.expr("category <=> sold_category and number = sold_number"), "left"
    ).selectExpr(
        "category",
        "make_date(number div 12, number % 12 + 1, 1) as month_start",
        "phase",
        "if(phase = 'backtest', double(coalesce(revenue, 0)), null) as actual",
        "forecast",
    )

"""RFM segmentation and churn prediction for named customers."""

from datetime import date, datetime

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
    when,
)

from tillbook.clock import DEFAULT_RUN_TIME, month_start
from tillbook.functions.money import cast_decimals_to_double, sum_amount
from tillbook.learning.logistic import predict_probability
from tillbook.operators.cleaning import filter_dated_sales, filter_sales_with_customer
from tillbook.operators.pairing import aggregate_customer_sale_totals
from tillbook.session import materialize
from tillbook.sources.shop import Shop

# A credit customer is recent if they bought on credit in the last 90 days, and has churned after
# 60 days without any purchase.
RECENT_DAYS = 90
CHURN_DAYS = 60


def compute_rfm(sales: DataFrame, lines: DataFrame, as_of_date: date) -> DataFrame:
    """Compute recency (``dias``), frequency (``compras``) and spend (``importe``) per customer."""
    return cast_decimals_to_double(
        aggregate_customer_sale_totals(
            filter_dated_sales(filter_sales_with_customer(sales)),
            lines,
            "cliente",
            "dia",
        )
        .groupBy("cliente")
        .agg(
            datediff(lit(as_of_date), F.max("dia")).alias("dias"),
            count_distinct("id_venta").alias("compras"),
            sum_amount("ingresos").alias("importe"),
        )
    )


def cluster_customers(customers: DataFrame, segments: int, seed: int) -> DataFrame:
    """Assign a ``segmento`` using k-means on standardised, log-transformed RFM features."""
    if customers.isEmpty():
        return customers.withColumn("segmento", lit(0))
    log_features = {
        f"log_{n}": log1p(greatest(n, lit(0))) for n in ("dias", "compras", "importe")
    }
    features_df = customers.withColumns(log_features)
    stages = [
        VectorAssembler(inputCols=list(log_features), outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(k=segments, seed=seed, tol=0.01, maxIter=40, solver="row"),
    ]
    model = Pipeline(stages=stages).fit(features_df)
    cluster_scores = [
        frequency + monetary - recency
        for recency, frequency, monetary in model.stages[-1].clusterCenters()
    ]
    ranked_clusters = sorted(range(len(cluster_scores)), key=cluster_scores.__getitem__)
    segment = array_position(lit(ranked_clusters), col("prediction")) - 1
    return model.transform(features_df).select(
        *customers.columns, segment.cast("int").alias("segmento")
    )


def customer_segments(
    spark: SparkSession,
    location: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    segments: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Cluster named customers by recency, frequency and monetary value (RFM).

    Segments are numbered from the least valuable to the most.
    """
    shop = Shop(spark, location)
    customers = materialize(compute_rfm(shop.sales(), shop.lines(), run_time.date()))
    return cluster_customers(customers, segments, seed)


def build_credit_customer_snapshots(
    sales: DataFrame, as_of_date: date, periods: int
) -> DataFrame:
    """Snapshot recent credit customers at ``as_of_date`` (period 0) and ``periods`` prior cutoffs.

    ``ausente`` is the churn label observed from each cutoff on; features use only earlier sales.
    """
    period = explode(lit(list(range(periods + 1))))
    days_before_cutoff = datediff(lit(as_of_date), "dia") - col("period") * CHURN_DAYS
    days_ago = col("days_ago")
    return (
        sales.withColumn("period", period)
        .groupBy("cliente", "period", "id_venta")
        .agg(
            F.min(when(days_before_cutoff > 0, days_before_cutoff)).alias("days_ago"),
            bool_or(col("fiado") & days_before_cutoff.between(1, RECENT_DAYS)).alias(
                "recent_credit"
            ),
            bool_or(days_before_cutoff.between(1 - CHURN_DAYS, 0)).alias("came_back"),
        )
        .groupBy("cliente", "period")
        .agg(
            count_if("recent_credit").alias("compras_fiadas"),
            (~bool_or("came_back")).alias("ausente"),
            F.min(days_ago).alias("last_visit"),
            F.max(days_ago).alias("first_visit"),
            count(days_ago).alias("visits"),
            count_if(days_ago <= RECENT_DAYS).alias("visits_in_quarter"),
            count_if(days_ago <= 30).alias("visits_in_month"),
        )
        .filter(col("compras_fiadas") > 0)
    )


def credit_lapse_risk(
    spark: SparkSession,
    location: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    start: date | None = None,
    training_periods: int = 3,
) -> DataFrame:
    """Predict each recent credit customer's churn risk over the 60 days from ``start``.

    Predictions use only sales before ``start``, which defaults to the first day of the month before
    last so that ``ausente`` shows actual churn. The model is trained on snapshots of all customers
    at ``training_periods`` earlier cutoffs, 60 days apart. This limits only the labelled rows;
    every customer is scored on their full history.
    """
    sales = filter_dated_sales(
        filter_sales_with_customer(Shop(spark, location).sales())
    )
    as_of_date = start or month_start(run_time, -2)
    snapshots = materialize(
        build_credit_customer_snapshots(sales, as_of_date, training_periods)
    )
    features = _churn_features()
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    customers = assembler.transform(snapshots.withColumns(features))
    training_df = customers.filter("period > 0")
    scoring_df = customers.filter("period = 0")
    scored = predict_probability(training_df, scoring_df, "ausente", into="riesgo")
    return scored.select("cliente", "compras_fiadas", "ausente", "riesgo")


def _churn_features() -> dict[str, Column]:
    avg_visit_interval = (col("first_visit") - col("last_visit") + 30) / col("visits")
    visit_columns = (
        "last_visit",
        "first_visit",
        "visits",
        "visits_in_quarter",
        "visits_in_month",
    )
    return {
        "log_overdue": log1p(col("last_visit") / avg_visit_interval),
        **{f"log_{name}": log1p(name) for name in visit_columns},
    }

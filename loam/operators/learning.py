"""Learned fills and forecasts, trained and applied as Spark jobs.

Category prediction is a Spark ML pipeline (tokens of name and description,
hashed term frequencies weighted by inverse document frequency, multinomial
naive Bayes); training and scoring are distributed. The demand forecast is
simple exponential smoothing written as one weighted aggregate per product,
so no per-product loop or ordered scan is needed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_text(products: DataFrame) -> DataFrame:
    return products.withColumn(
        "text", F.lower(F.concat_ws(" ", "product_name", F.coalesce("description", F.lit("")))))


def category_pipeline(features: int = 1 << 16, smoothing: float = 0.5) -> Pipeline:
    """Text features and a classifier over category ids mapped to dense class indices."""
    return Pipeline(stages=[
        StringIndexer(inputCol="category_key", outputCol="label", stringOrderType="alphabetAsc",
                      handleInvalid="keep"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern="[^a-z]+", minTokenLength=2),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing,
                   modelType="multinomial"),
    ])


def labelled_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products whose category names a category, with that id as the class."""
    known = categories.select("category_id").distinct()
    return (product_text(products).join(known, "category_id", "left_semi")
            .withColumn("category_key", F.col("category_id").cast("string")))


def unlabelled_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    known = categories.select("category_id").distinct()
    return (product_text(products).join(known, "category_id", "left_anti")
            .withColumn("category_key", F.lit(None).cast("string")))


def train_category_model(labelled: DataFrame) -> PipelineModel:
    return category_pipeline().fit(labelled)


def predict_category(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """product_id, predicted_category_id."""
    classes = model.stages[0].labels
    back = IndexToString(inputCol="prediction", outputCol="_category", labels=classes)
    return back.transform(model.transform(rows)).select(
        "product_id", F.col("_category").cast("long").alias("predicted_category_id"))


def holdout_accuracy(labelled: DataFrame, train_share: float = 0.8, seed: int = 7) -> float:
    """Accuracy on the held-out share of labelled products."""
    train, test = labelled.randomSplit([train_share, 1 - train_share], seed)
    scored = train_category_model(train).transform(test)
    row = scored.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()
    return float(row[0]) if row[0] is not None else float("nan")


def forecast_next_month(monthly: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Next month's units per product by simple exponential smoothing.

    Months without sales count as zero from a product's first sale up to the
    last month of the data. With level l_t = a*y_t + (1-a)*l_{t-1} and l_0 = y_0,
    the last level is sum_t a(1-a)^(T-t) y_t + (1-a)^T y_0 (t = 1..T), a plain
    weighted sum, so each product is one aggregate over its months.
    """
    last = monthly.select(F.max("month")).scalar()
    span = monthly.groupBy("product_id").agg(F.min("month").alias("first"))
    age = F.months_between(last, F.col("month")).cast("int")
    n = F.months_between(last, F.col("first")).cast("int")
    weighted = (monthly.join(span, "product_id")
                .withColumn("_w", F.when(F.col("month") == F.col("first"),
                                         F.pow(F.lit(1 - alpha), n))
                            .otherwise(F.lit(alpha) * F.pow(F.lit(1 - alpha), age))))
    return (weighted.groupBy("product_id")
            .agg(F.sum(F.col("_w") * F.col("units")).alias("forecast_units"),
                 F.min("first").alias("first_month"),
                 F.sum(F.when(F.col("month") == last, F.col("units")).otherwise(0))
                 .cast("long").alias("last_month_units"),
                 F.count(F.lit(1)).alias("months_with_sales"))
            .select("product_id", F.add_months(last, 1).alias("forecast_month"),
                    F.round("forecast_units", 3).alias("forecast_units"), "last_month_units",
                    "months_with_sales",
                    (F.months_between(last, F.col("first_month")).cast("int") + 1)
                    .alias("history_months")))

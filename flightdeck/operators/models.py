"""Models of weather sensitivity and on-time arrival.

The regression is solved from per-carrier moments gathered in one
aggregate (means, variances and covariances, which Spark merges stably
across tasks); the 2x2 normal equations of the centred problem are then
solved per carrier in column expressions.  The classifier is a Spark ML
pipeline trained on executors; categorical inputs are hashed into a fixed
number of features so the model size does not grow with the route network.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.flags import SEVERE_PRECIP_MM, SEVERE_WIND_KMH

# Relative size of the covariance determinant below which the design is
# treated as rank-deficient.
RANK_TOLERANCE = 1e-10


def weather_delay_regression(fact: DataFrame, min_rows: int = 3) -> DataFrame:
    """Per carrier OLS fit of arrival delay on origin precipitation and wind."""
    rows = fact.where(
        (F.col("cancelled") == 0)
        & F.col("arr_delay").isNotNull()
        & (F.col("origin_weather_bucket") != "unknown")
    ).select(
        "carrier_code",
        F.col("arr_delay").alias("y"),
        F.col("origin_precip_mm").alias("p"),
        F.col("origin_wind_max_kmh").alias("w"),
    )
    m = rows.groupBy("carrier_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("my"), F.avg("p").alias("mp"), F.avg("w").alias("mw"),
        F.var_pop("p").alias("vpp"), F.var_pop("w").alias("vww"), F.var_pop("y").alias("vyy"),
        F.covar_pop("p", "w").alias("cpw"), F.covar_pop("p", "y").alias("cpy"),
        F.covar_pop("w", "y").alias("cwy"),
    ).where(F.col("n") >= min_rows)
    det = F.col("vpp") * F.col("vww") - F.col("cpw") * F.col("cpw")
    full_rank = (
        (F.col("vpp") > 0) & (F.col("vww") > 0)
        & (det > F.lit(RANK_TOLERANCE) * F.col("vpp") * F.col("vww"))
    )
    b_p = F.when(full_rank, (F.col("cpy") * F.col("vww") - F.col("cwy") * F.col("cpw")) / det)
    b_w = F.when(full_rank, (F.col("cwy") * F.col("vpp") - F.col("cpy") * F.col("cpw")) / det)
    solved = m.select("*", b_p.alias("b_precip"), b_w.alias("b_wind"))
    explained = F.col("b_precip") * F.col("cpy") + F.col("b_wind") * F.col("cwy")
    return solved.select(
        "carrier_code",
        "n",
        (F.col("my") - F.col("b_precip") * F.col("mp") - F.col("b_wind") * F.col("mw")).alias("intercept"),
        "b_precip",
        "b_wind",
        F.when(F.col("vyy") > 0, explained / F.col("vyy")).alias("r2"),
    )


def on_time_flights(fact: DataFrame) -> DataFrame:
    """Flown flights with a known outcome, and what the on-time model knows of each before it leaves."""
    return fact.where(F.col("is_on_time").isNotNull() & (F.col("cancelled") == 0)).select(
        "fl_date", "carrier_code", "flight_number", "origin_airport", "dest_airport", "is_on_time",
        F.concat_ws("-", "origin_airport", "dest_airport").alias("route"),
        F.month("fl_date").cast("string").alias("month_of_year"),
        "origin_weather_bucket",
        (F.coalesce("origin_precip_mm", F.lit(0.0)) / SEVERE_PRECIP_MM).alias("precipitation"),
        (F.coalesce("origin_wind_max_kmh", F.lit(0.0)) / SEVERE_WIND_KMH).alias("wind"),
    )


def split_flights(flights: DataFrame, held_out: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Flights to learn from and flights to hold out.  Copies of a row are on the same side, in every run."""
    out = F.pmod(F.xxhash64(*flights.columns), F.lit(1000)) < 1000 * held_out
    return flights.where(~out), flights.where(out)


def learn_on_time(flights: DataFrame, num_features: int = 1 << 18, max_iter: int = 25, prior_flights: float = 250.0) -> PipelineModel:
    """A logistic model of on-time arrival from carrier, route, month and origin weather.

    The penalty weighs as much as ``prior_flights`` flights, however many there
    are: carriers and routes with fewer hardly move the prediction.
    """
    flights = flights.withColumn("label", F.col("is_on_time").cast("double")).persist()
    inputs = ["carrier_code", "origin_airport", "dest_airport", "route", "month_of_year", "origin_weather_bucket", "precipitation", "wind"]
    hasher = FeatureHasher(inputCols=inputs, outputCol="features", numFeatures=num_features)
    regression = LogisticRegression(maxIter=max_iter, regParam=prior_flights / max(flights.count(), 1), standardization=False)
    model = Pipeline(stages=[hasher, regression]).fit(flights.select("label", *inputs))
    flights.unpersist()
    return model


def predict_on_time(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Each flight with its outcome and the predicted probability of arriving on time."""
    return model.transform(flights).select("fl_date", "carrier_code", "flight_number", "origin_airport", "dest_airport", "is_on_time",
                                           vector_to_array("probability")[1].alias("on_time_probability"))


def area_under_roc(predictions: DataFrame) -> float:
    """How often an on-time flight is given a higher probability than a late one; 0.5 is chance."""
    labelled = predictions.select(F.col("is_on_time").cast("double").alias("label"), F.col("on_time_probability").alias("rawPrediction"))
    return BinaryClassificationEvaluator().evaluate(labelled)

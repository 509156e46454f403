"""Expected fare model: a metered fare based on distance and duration, blended with any flat fare for the route.

The input is staged trips with ``trip_distance``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.clock import (
    MINUTE,
    to_micros,
    micros_between,
    timestamp_ntz_literal,
)
from flagfall.learning.saved_model import SavedModel, feature_vector, require_examples
from flagfall.operators.quantiles import exact_percentiles
from flagfall.plans.trips import ROUTE_COLUMNS
from flagfall.session import checkpoint, materialize

_REFITS = 2
_SMALL_ERROR_USD = 0.25
# Each additional trip on a constant-fare route multiplies the probability that it is metered by this factor.
_COLLINEARITY_THRESHOLD = 0.4
# Weight of each year's trips relative to the following year's.
_YEARLY_DECAY = 0.7
# Beyond the last training year, each annual increase is this fraction of the previous one.
_TREND_DAMPING = 0.5


def usable(trips: DataFrame) -> DataFrame:
    """Keep trips with a plausible fare, distance and duration."""
    fare = F.col("fare_usd")
    miles = F.col("trip_distance")
    return trips.filter(
        (fare > 0)
        & (fare < 500)
        & (miles > 0)
        & (miles < 100)
        & _duration_minutes().between(1, 180)
    )


def fit(trips: DataFrame, cutoff: datetime, path: str) -> None:
    """Train on valid trips picked up before ``cutoff`` and save the model.

    Uses iteratively reweighted least squares to approximate a least absolute deviations fit, so
    overcharges do not inflate the expected fare used to detect them.
    """
    examples = usable(trips).filter(
        F.col("pickup_datetime") < timestamp_ntz_literal(cutoff)
    )
    require_examples(examples)
    quartiles = exact_percentiles(
        examples, ROUTE_COLUMNS, "fare_usd", {"flat_fare": 25, "upper": 75}
    )
    flat_fare_confidence = (
        1 - F.pow(_COLLINEARITY_THRESHOLD, F.col("value_count") - 1)
    ).alias("flatness")
    flat_fares = materialize(
        quartiles.filter("flat_fare = upper").select(
            *ROUTE_COLUMNS, "flat_fare", flat_fare_confidence
        )
    )
    # Measure years from the last training year, so the trend is zero when the data covers only one year.
    base_year = examples.agg(F.year(F.max("pickup_datetime"))).first()[0]
    cell_medians = checkpoint(
        _median_fare_grid(
            examples.join(flat_fares, list(ROUTE_COLUMNS), "left"), base_year
        )
    )

    regression = LinearRegression(solver="normal", regParam=1e-4, weightCol="weight")
    abs_error = F.greatest(
        F.abs(F.col("label") - F.col("prediction")), F.lit(_SMALL_ERROR_USD)
    )
    model = regression.fit(cell_medians.withColumn("weight", F.col("trust")))
    for _ in range(_REFITS):
        model = regression.fit(
            model.transform(cell_medians)
            .withColumn("weight", F.col("trust") / abs_error)
            .drop("prediction")
        )
    SavedModel(model, flat_fares, {"base_year": base_year}).save(path)


def score(trips: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_fare`` using the saved model. Trips must have pickup and drop-off times and a distance."""
    saved = SavedModel.load(trips.sparkSession, path, LinearRegressionModel)
    years = _years_since(saved.settings["base_year"])
    damped_years = F.least(years, F.lit(0)) + (
        1 - F.pow(_TREND_DAMPING, F.greatest(years, F.lit(0)))
    ) / (1 - _TREND_DAMPING)
    predictions = saved.model.transform(
        trips.withColumn(
            "features",
            _build_features(F.col("trip_distance"), _duration_minutes(), damped_years),
        )
    )
    metered_fare = F.greatest("prediction", F.lit(0.0))
    expected_fare = metered_fare + F.zeroifnull(
        F.col("flatness") * (F.col("flat_fare").cast("double") - metered_fare)
    )
    return predictions.join(saved.table, list(ROUTE_COLUMNS), "left").select(
        *trips.columns, expected_fare.alias("predicted_fare")
    )


def _median_fare_grid(examples: DataFrame, base_year: int) -> DataFrame:
    """Compute the median fare by distance (0.1 mile), duration (1 minute) and year. Every refit reuses this grid."""
    grid_columns = {
        "miles": F.rint(F.col("trip_distance") * 10) / 10,
        "minutes": F.rint(_duration_minutes()),
        "years": _years_since(base_year),
        "metered": F.round(1 - F.zeroifnull("flatness"), 1),
    }
    medians = exact_percentiles(
        examples.withColumns(grid_columns),
        list(grid_columns),
        "fare_usd",
        {"label": 50},
    )
    return medians.select(
        _build_features(F.col("miles"), F.col("minutes"), F.col("years")).alias(
            "features"
        ),
        F.col("label").cast("double"),
        # Flat fares carry no signal for metered rates, but get an epsilon weight in case all fares are flat.
        (F.col("value_count") * (F.col("metered") + 1e-6)).alias("trust"),
    )


def _duration_minutes() -> Column:
    return micros_between(
        F.col("pickup_datetime"), F.col("dropoff_datetime")
    ) / to_micros(MINUTE)


def _years_since(base_year: int) -> Column:
    return F.year("pickup_datetime") - base_year


def _build_features(miles: Column, minutes: Column, years: Column) -> Column:
    return feature_vector([miles, minutes, years, years * miles, years * minutes])

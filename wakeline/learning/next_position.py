"""Predict a moving vessel's position at its next report.

Velocity is estimated from three sources: the reported course, the heading and the previous leg.
A linear regression combines these estimates and learns how much turning and deceleration reduce
displacement as the horizon grows. The model is isotropic, so the east and north axes share coefficients.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.pipeline import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wakeline.functions.geo import EARTH_RADIUS_KM, KNOTS_PER_KPH, wrap_degrees
from wakeline.functions.times import hours_between, seconds_between
from wakeline.learning.training import fit_and_save, fold
from wakeline.operators.sequencing import Sequencer, apply_per_vessel
from wakeline.operators.tracks import SPEED_CLASSES
from wakeline.sources.scratch import materialize

FEATURES = ("velocity", "by_heading", "by_last_leg", "by_horizon")

_AXES = {"east": "sin", "north": "cos"}
_MILES_PER_DEGREE = math.radians(EARTH_RADIUS_KM) * KNOTS_PER_KPH
_MAX_KNOTS = SPEED_CLASSES["high_speed"]
_MAX_LEG_AGE_HOURS = 1


def _with_adjacent_positions(tracks: DataFrame, max_horizon_seconds: int) -> DataFrame:
    """Return each moving position as ``now``, with the previous and next positions as ``before`` and ``after``."""
    position = F.expr(
        "struct(position_sequence, position_timestamp AS time, lat, lon, sog, cog, heading)"
    )

    def add_lag_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "now": F.lag("after").over(window),
                "before": F.lag("after", 2).over(window),
            }
        )

    def add_previous_positions(df: DataFrame, sequencer: Sequencer) -> DataFrame:
        return sequencer.look_back(df, "position_sequence", 2, add_lag_columns)

    return (
        apply_per_vessel(
            tracks.select("mmsi", "position_sequence", position.alias("after")),
            add_previous_positions,
        )
        .withColumn("horizon_seconds", seconds_between("now.time", "after.time"))
        .filter("now.sog >= 1 AND now.position_sequence = position_sequence - 1")
        .filter(f"horizon_seconds > 0 AND horizon_seconds <= {max_horizon_seconds}")
        .withColumn(
            "before",
            F.expr(
                "if(before.position_sequence = position_sequence - 2, before, NULL)"
            ),
        )
    )


def _observed_velocity(start: str, end: str) -> Column:
    """Return east and north velocity in knots between two positions; null for a long time gap or implausible speed."""
    hours = hours_between(f"{start}.time", f"{end}.time")
    east_offset = wrap_degrees(f"double({end}.lon - {start}.lon)") * F.expr(
        f"cos(radians({start}.lat))"
    )
    north_offset = F.expr(f"double({end}.lat - {start}.lat)")
    east, north = (
        F.try_divide(degrees * _MILES_PER_DEGREE, hours)
        for degrees in (east_offset, north_offset)
    )
    is_plausible = (hours <= _MAX_LEG_AGE_HOURS) & (F.hypot(east, north) < _MAX_KNOTS)
    return F.when(is_plausible, F.struct(east.alias("east"), north.alias("north")))


def _reported_velocity(direction: str) -> Column:
    """Return reported east and north velocity in knots; null for "not available" codes and invalid values."""
    components = ", ".join(
        f"now.sog * {trig_fn}(radians({direction})) AS {axis}"
        for axis, trig_fn in _AXES.items()
    )
    return F.expr(
        f"if(now.sog < {_MAX_KNOTS} AND {direction} >= 0 AND {direction} < 360, struct({components}), NULL)"
    )


def _build_axis_features(axis: str) -> Column:
    """Build one axis's target and features: the baseline velocity and its heading, last-leg and horizon corrections."""
    baseline = f"coalesce(course.{axis}, bow.{axis}, last_leg.{axis}, 0)"
    return F.expr(f"""struct(
        {baseline} AS velocity,
        coalesce(bow.{axis} - {baseline}, 0) AS by_heading,
        coalesce(last_leg.{axis} - {baseline}, 0) AS by_last_leg,
        {baseline} * horizon_seconds / 3600 AS by_horizon,
        sailed.{axis} AS target)""")


def predict_next_positions(
    tracks: DataFrame, model_dir: str, max_horizon_seconds: int = 1800
) -> DataFrame:
    """Return the actual and predicted next position for each position under way with a report within the horizon."""
    velocity_columns = {
        "course": _reported_velocity("now.cog"),
        "bow": _reported_velocity("now.heading"),
        "last_leg": _observed_velocity("before", "now"),
        "sailed": _observed_velocity("now", "after"),
    }
    legs = materialize(
        _with_adjacent_positions(tracks, max_horizon_seconds)
        .withColumns(velocity_columns)
        .select(
            "mmsi",
            "now.position_sequence",
            fold().alias("fold"),
            "horizon_seconds",
            F.col("after.lat").alias("next_lat"),
            F.col("after.lon").alias("next_lon"),
            "now.lat",
            "now.lon",
            *(_build_axis_features(axis).alias(axis) for axis in _AXES),
        ),
        "steps",
    )
    # Weighting by the inverse of the baseline's absolute residual approximates least absolute error,
    # which makes the fit robust to outliers from sudden, unpredictable manoeuvres.
    examples = legs.selectExpr("fold", "inline(array(east, north))").filter(
        "target IS NOT NULL"
    )
    examples = examples.withColumn(
        "weight", F.expr("1 / greatest(abs(target - velocity), 0.1)")
    )
    regression = LinearRegression(
        labelCol="target", weightCol="weight", fitIntercept=False, regParam=1e-6
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = fit_and_save(Pipeline(stages=[assembler, regression]), examples, model_dir)

    displacement_degrees = F.expr(
        f"prediction * horizon_seconds / 3600 / {_MILES_PER_DEGREE}"
    )
    for axis in _AXES:
        inputs = legs.select("*", f"{axis}.*")
        scored = (
            model.transform(inputs)
            if model
            else inputs.withColumn("prediction", F.col("velocity"))
        )
        legs = scored.withColumn(axis, displacement_degrees).select(legs.columns)
    return legs.withColumns(
        {
            "predicted_lat": F.expr("greatest(-90D, least(90D, lat + north))"),
            "predicted_lon": wrap_degrees(
                "lon + east / greatest(cos(radians(lat)), 1e-6)"
            ),
        }
    ).drop("lat", "lon", *_AXES)

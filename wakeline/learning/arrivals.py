"""Predict the next harbour call and time to arrival for vessels under way.

Every harbour is a candidate, ranked by distance from the vessel. A random forest classifier estimates the
probability of a call at each harbour given no call at a nearer one, using its location relative to the vessel's
course and how often vessels call there. A random forest regressor estimates the hours to the most likely harbour.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wakeline.functions.geo import KNOTS_PER_KPH, great_circle_km, wrap_degrees
from wakeline.functions.times import hours_between
from wakeline.learning.training import TRAIN, fit_and_save, fold
from wakeline.operators.harbours import (
    harbour_stays,
    filter_located_harbours,
    positions_at_harbours,
)
from wakeline.operators.proximity import nearest_points
from wakeline.operators.sequencing import Sequencer, apply_per_vessel
from wakeline.operators.skew import (
    set_skew_metadata,
    get_skew_stats,
    ensure_skew_metadata,
)
from wakeline.sources.scratch import materialize, materialize_with_aggregate

HORIZON_HOURS = 24

# Score the nearest harbours first. Positions with an inconclusive result fall back to all harbours.
INITIAL_CANDIDATE_HARBOURS = 10

# Feature expressions for each (position, candidate harbour) pair.
FEATURES = {
    "km": "distance_km",
    "nearness": "place",
    "detour": "(distance_km + 1) / (nearest_km + 1)",
    "off_course": "if(cog >= 0 AND cog < 360, abs(pmod(bearing - cog + 180, 360) - 180), 60)",
    "miss_km": "if(off_course < 90, distance_km * sin(radians(off_course)), distance_km)",
    "hours_at_speed": f"distance_km * {KNOTS_PER_KPH} / sog",
    "knots": "double(sog)",
    "is_last_harbour": "int(harbour_id <=> last_harbour.harbour_id)",
    "hours_out": "coalesce(hours_since_harbour, -1)",
    "km_out": "coalesce(km_from_harbour, -1)",
    "type_code": "coalesce(vessel_type, 0)",
    "callers": "coalesce(calling_vessels, 0)",
}

_POSITION_KEY = ["mmsi", "position_sequence"]
_RANDOM_FOREST_PARAMS = {
    "numTrees": 16,
    "maxDepth": 8,
    "minInstancesPerNode": 5,
    "weightCol": "weight",
    "seed": 1,
}


def _find_approaches(
    tracks: DataFrame, harbour_positions: DataFrame, stays: DataFrame
) -> DataFrame:
    """Return positions under way that have a call within the horizon, with that call and the last harbour position."""
    # Interleave visits, positions and calls in one timeline per vessel to avoid a join.
    last_harbour = F.struct("harbour_id", "position_timestamp", "lat", "lon").alias(
        "last_harbour"
    )
    visits = harbour_positions.select(
        "mmsi", F.expr("3 * position_sequence AS turn"), last_harbour
    )
    moving = (
        ensure_skew_metadata(tracks)
        .filter("sog >= 1")
        .withColumn("turn", F.expr("3 * position_sequence + 1"))
    )
    calls = stays.selectExpr(
        "mmsi",
        "3 * first_sequence + 2 AS turn",
        "struct(harbour_id, arrived_at) AS call",
    )
    harbour_events = visits.withColumn("last_visit", F.col("turn")).unionByName(
        calls, allowMissingColumns=True
    )
    timeline = set_skew_metadata(
        moving.unionByName(harbour_events, allowMissingColumns=True),
        "mmsi",
        get_skew_stats(moving),
    )

    def fill_last_visit_and_next_call(df: DataFrame, sequencer: Sequencer) -> DataFrame:
        df = sequencer.accumulate(df, "turn", latest=["last_harbour", "last_visit"])
        df = df.withColumn(
            "at_sea", F.expr("turn % 3 = 1 AND last_visit IS DISTINCT FROM turn - 1")
        )
        df = sequencer.number(
            df.filter("at_sea OR call IS NOT NULL"), [F.desc("turn")], "from_end"
        )
        return sequencer.accumulate(df, "from_end", latest=["call"])

    derived_columns = {
        "fold": fold(),
        "hours_to_arrival": hours_between("position_timestamp", "call.arrived_at"),
        "hours_since_harbour": hours_between(
            "last_harbour.position_timestamp", "position_timestamp"
        ),
        "km_from_harbour": great_circle_km(
            "last_harbour.lat", "last_harbour.lon", "lat", "lon"
        ),
        # Weight by reporting interval so that vessels reporting every few seconds do not dominate training.
        "weight": F.expr("least(greatest(hours_since_prev_position, 0.001), 0.5)"),
    }
    under_way = (
        apply_per_vessel(timeline, fill_last_visit_and_next_call)
        .filter("at_sea")
        .withColumns(derived_columns)
    )
    within_horizon = under_way.filter(
        f"call.arrived_at - position_timestamp <= INTERVAL {HORIZON_HOURS} HOURS"
    )
    return within_horizon.select(
        *_POSITION_KEY,
        "lat",
        "lon",
        "sog",
        "cog",
        "vessel_type",
        "last_harbour",
        "call",
        *derived_columns,
    )


def _with_calling_vessels(harbours: DataFrame, stays: DataFrame) -> DataFrame:
    vessel_counts = (
        stays.filter(fold() == TRAIN)
        .groupBy("harbour_id")
        .agg(F.count_distinct("mmsi").alias("calling_vessels"))
    )
    return (
        filter_located_harbours(harbours)
        .drop("harbour_name")
        .join(vessel_counts, "harbour_id", "left")
    )


def _build_candidate_features(
    approaches: DataFrame, harbours: DataFrame, num_candidates: int
) -> DataFrame:
    """Build one feature row for each of a position's ``num_candidates`` nearest harbours."""
    east_offset = wrap_degrees("near.lon - lon") * F.cos(F.radians("lat"))
    return (
        nearest_points(
            approaches, harbours, _POSITION_KEY, num_candidates, ties="near.harbour_id"
        )
        .select("*", "near.harbour_id", "near.calling_vessels")
        .withColumn(
            "bearing", F.degrees(F.atan2(east_offset, F.expr("near.lat - lat")))
        )
        .withColumn(
            "nearest_km", F.min("distance_km").over(Window.partitionBy(*_POSITION_KEY))
        )
        .selectExpr(
            *_POSITION_KEY,
            *(
                "fold",
                "weight",
                "harbour_id",
                "call.harbour_id AS called_id",
                "hours_to_arrival",
            ),
            "double(harbour_id = call.harbour_id) AS is_called",
            *(f"{expression} AS {name}" for name, expression in FEATURES.items()),
        )
    )


def _build_pipeline(estimator: Estimator) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            estimator,
        ]
    )


def _nearer_candidates_window() -> WindowSpec:
    return (
        Window.partitionBy(*_POSITION_KEY)
        .orderBy("nearness")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _filter_candidates_up_to_call(candidates: DataFrame) -> DataFrame:
    """Keep candidates with no call at a nearer harbour, so the classifier learns the conditional probability."""
    called_nearer = F.coalesce(
        F.max("is_called").over(_nearer_candidates_window()), F.lit(0.0)
    )
    return (
        candidates.withColumn("called_nearer", called_nearer)
        .filter("called_nearer = 0")
        .drop("called_nearer")
    )


def _select_best_candidate(candidates: DataFrame, model: Model | None) -> DataFrame:
    """Select the most likely candidate for each position.

    ``settled`` is true if its probability is at least the combined probability of all non-candidate harbours.
    """
    scored = model.transform(candidates) if model else candidates
    no_call_probability = vector_to_array("probability")[0] if model else F.lit(0.0)
    call_probability = (1 - F.col("passes")) * F.coalesce(
        F.product("passes").over(_nearer_candidates_window()), F.lit(1.0)
    )
    best_candidate = F.max_by(
        F.struct(*candidates.columns), F.struct("chance", -F.col("nearness"))
    )
    return (
        scored.select(*candidates.columns, no_call_probability.alias("passes"))
        .withColumn("chance", call_probability)
        .groupBy(*_POSITION_KEY)
        .agg(
            best_candidate.alias("best"),
            (F.max("chance") >= F.product("passes")).alias("settled"),
        )
        .select("best.*", "settled")
    )


def _predict_harbours(
    approaches: DataFrame, harbours: DataFrame, model_dir: str
) -> DataFrame:
    """Fit on all training calls regardless of distance, and predict the most likely of all harbours per position.

    Each position has many candidates, so their features are recomputed on demand instead of materialized.
    """
    harbours, harbour_count = materialize_with_aggregate(
        harbours, "harbours", F.count("*")
    )

    def build_all_candidates(unresolved_positions: DataFrame) -> DataFrame:
        keys = materialize(
            unresolved_positions.select(*_POSITION_KEY), "open-positions"
        )
        return _build_candidate_features(
            approaches.join(keys, _POSITION_KEY, "semi"), harbours, harbour_count
        )

    train_candidates = _build_candidate_features(
        approaches.filter(F.col("fold") == TRAIN), harbours, INITIAL_CANDIDATE_HARBOURS
    )
    near_examples = materialize(
        _filter_candidates_up_to_call(train_candidates).drop("hours_to_arrival"),
        "harbour-examples",
    )
    far_examples = _filter_candidates_up_to_call(
        build_all_candidates(
            near_examples.filter(
                f"nearness = {INITIAL_CANDIDATE_HARBOURS} AND is_called = 0"
            )
        )
    )
    far_examples = materialize(
        far_examples.filter(f"nearness > {INITIAL_CANDIDATE_HARBOURS}").select(
            near_examples.columns
        ),
        "harbour-examples",
    )
    pipeline = _build_pipeline(
        RandomForestClassifier(labelCol="is_called", **_RANDOM_FOREST_PARAMS)
    )
    model = fit_and_save(pipeline, near_examples.union(far_examples), model_dir)

    first_pass = materialize(
        _select_best_candidate(
            _build_candidate_features(approaches, harbours, INITIAL_CANDIDATE_HARBOURS),
            model,
        ),
        "chosen-harbours",
    )
    second_pass = materialize(
        _select_best_candidate(
            build_all_candidates(first_pass.filter("NOT settled")), model
        ),
        "chosen-harbours",
    )
    return first_pass.filter("settled").unionByName(second_pass).drop("settled")


def predict_arrivals(
    tracks: DataFrame, harbours: DataFrame, model_dir: str
) -> DataFrame:
    """Return the actual and predicted harbour and hours to arrival for positions under way with a call within a day.

    The models are fitted only on vessels in the training fold. Both predictions are null if that fold is empty.
    """
    input_columns = (
        "position_timestamp",
        "lat",
        "lon",
        "sog",
        "cog",
        "vessel_type",
        "hours_since_prev_position",
    )
    tracks = materialize(
        tracks.select(*_POSITION_KEY, *input_columns, "movement_classification"),
        "tracks",
    )
    harbour_positions = materialize(
        positions_at_harbours(tracks, harbours), "at-harbour"
    )
    stays = materialize(harbour_stays(harbour_positions), "stays")
    approaches = materialize(
        _find_approaches(tracks, harbour_positions, stays), "approaches"
    )
    predicted_harbours = _predict_harbours(
        approaches, _with_calling_vessels(harbours, stays), f"{model_dir}/harbour"
    )

    # Fit on the square root of the hours so the long tail of late arrivals does not bias all estimates upward.
    eta_model = _build_pipeline(
        RandomForestRegressor(labelCol="root_hours", **_RANDOM_FOREST_PARAMS)
    )
    eta_model = fit_and_save(
        eta_model,
        predicted_harbours.withColumn("root_hours", F.sqrt("hours_to_arrival")),
        f"{model_dir}/hours",
    )
    predictions = (
        eta_model.transform(predicted_harbours)
        if eta_model
        else predicted_harbours.withColumn("prediction", F.expr("double(NULL)"))
    )
    return predictions.selectExpr(
        *_POSITION_KEY,
        "fold",
        "called_id AS harbour_id",
        "hours_to_arrival",
        "nvl2(prediction, harbour_id, NULL) AS predicted_harbour_id",
        f"nvl2(prediction, least(prediction * prediction, {HORIZON_HOURS}), NULL) AS predicted_hours",
    )

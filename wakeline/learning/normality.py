"""Score how anomalous each leg is for its vessel kind and location.

Normal movement is modelled as one histogram per leg feature (``aspect``), vessel kind and one-degree
grid cell, fitted on legs that pass the rule-based checks. Sparse histograms are smoothed towards their
parent: cell towards vessel kind, and vessel kind towards fleet. Scoring is leave-one-out, and each
vessel-day has a total weight of one per histogram, so neither a single outlier nor a high volume of
reports can make its own behaviour appear normal.

Each feature yields a tail probability: the probability of a bin at least as rare as the leg's. Fisher's
method combines these, so that legs with different numbers of features can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import degree_cell
from wakeline.learning.vessels import vessel_kind
from wakeline.operators.tracks import MAX_SPEED_GAP_HOURS
from wakeline.sources.scratch import materialize

BINS = 12

_GAP_HOURS_COLUMN = "hours_since_prev_position"
_IS_REPORTING_GAP = f"{_GAP_HOURS_COLUMN} > {MAX_SPEED_GAP_HOURS}"

# Expressions that map each leg feature to bins 0 to 11. The bin is null where the feature does not apply.
ASPECTS = {
    "speed": "if(calculated_speed_knots < 0.5, 0, floor(sqrt(2 * calculated_speed_knots + 1)))",
    "speed_mismatch": "floor(log2(1 + speed_difference_knots))",
    "course": "if(calculated_speed_knots >= 2 AND cog >= 0 AND cog < 360, floor(cog / 30), NULL)",
    "turn": "if(calculated_speed_knots >= 2 AND course_change_degrees >= 0, floor(course_change_degrees / 15), NULL)",
    "gap": f"if({_IS_REPORTING_GAP}, {BINS - 1}, floor(log2(1 + 60 * {_GAP_HOURS_COLUMN})))",
}

# Weight of the parent histogram as a smoothing prior, in vessel-days.
PRIOR_WEIGHT = 3

_LOCAL_HISTOGRAM_KEY = ["aspect", "kind", "cell_lat", "cell_lon"]


def bin_legs(tracks: DataFrame) -> DataFrame:
    """Return each leg with its vessel ``kind``, grid cell, feature bins and training eligibility flag (``is_sound``)."""
    bin_columns = {
        name: F.expr(f"nvl2({expression}, int(least({expression}, {BINS - 1})), NULL)")
        for name, expression in ASPECTS.items()
    }
    context_columns = {
        "kind": F.coalesce(vessel_kind(), F.lit("unknown")),
        **degree_cell(),
    }
    context_columns["is_sound"] = F.expr(
        f"NOT (has_potential_anomaly OR {_IS_REPORTING_GAP})"
    )
    return (
        tracks.filter(f"{_GAP_HOURS_COLUMN} IS NOT NULL")
        .withColumns(context_columns | bin_columns)
        .select(
            "mmsi",
            "position_sequence",
            "position_timestamp",
            *context_columns,
            *bin_columns,
        )
    )


def _build_histograms(legs: DataFrame) -> DataFrame:
    """Build a dense histogram for each observed feature, vessel kind and grid cell.

    ``votes`` is the bin's total weight and ``own_vote`` is the mean weight of one leg in that bin.
    """
    vessel_day_key = ["mmsi", "day", *_LOCAL_HISTOGRAM_KEY]
    bin_entry = F.struct("bin", F.struct("votes", "own_vote"))
    return (
        legs.withColumn("day", F.to_date("position_timestamp"))
        .unpivot(
            ["mmsi", "day", *_LOCAL_HISTOGRAM_KEY[1:], "is_sound"],
            list(ASPECTS),
            "aspect",
            "bin",
        )
        .filter("bin IS NOT NULL")
        .groupBy(*vessel_day_key, "bin")
        .agg(F.count_if("is_sound").alias("count"))
        .withColumn(
            "vote",
            F.try_divide(
                "count", F.sum("count").over(Window.partitionBy(*vessel_day_key))
            ),
        )
        .groupBy(*_LOCAL_HISTOGRAM_KEY, "bin")
        .agg(
            F.sum("vote").alias("votes"),
            F.try_divide(F.sum("vote"), F.sum("count")).alias("own_vote"),
        )
        .groupBy(*_LOCAL_HISTOGRAM_KEY)
        .agg(F.map_from_entries(F.collect_list(bin_entry)).alias("tallies"))
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(BINS - 1))))
        .selectExpr(
            *_LOCAL_HISTOGRAM_KEY,
            "bin",
            *(
                f"coalesce(tallies[bin].{name}, 0) AS {name}"
                for name in ("votes", "own_vote")
            ),
        )
    )


def fit_normal_movement(legs: DataFrame) -> DataFrame:
    """Fit the model, returning the ``tail`` probability of every bin per feature, vessel kind and grid cell."""
    bin_weights = materialize(_build_histograms(legs), "votes")
    smoothed_probability = F.expr(
        f"(greatest(in_bin - own_vote, 0) + {PRIOR_WEIGHT} * chance) / (in_all - own_vote + {PRIOR_WEIGHT})"
    )
    model = bin_weights.withColumn("chance", F.lit(1 / BINS))
    for level_key in (
        _LOCAL_HISTOGRAM_KEY[:1],
        _LOCAL_HISTOGRAM_KEY[:2],
        _LOCAL_HISTOGRAM_KEY,
    ):
        histogram = (
            bin_weights.groupBy(*level_key, "bin")
            .agg(F.sum("votes").alias("in_bin"))
            .withColumn("in_all", F.sum("in_bin").over(Window.partitionBy(*level_key)))
        )
        model = (
            model.join(histogram, [*level_key, "bin"])
            .withColumn("chance", smoothed_probability)
            .drop("in_bin", "in_all")
        )
    window = Window.partitionBy(*_LOCAL_HISTOGRAM_KEY)
    tail_probability = F.sum("chance").over(
        window.orderBy(F.round(F.log("chance"), 6))
    ) / F.sum("chance").over(window)
    return model.select(
        *_LOCAL_HISTOGRAM_KEY, "bin", "votes", tail_probability.alias("tail")
    )


def score_legs(legs: DataFrame, model: DataFrame) -> DataFrame:
    """Compute each leg's ``anomaly_score`` and its top contributing feature (``main_aspect``).

    About one in 2^score normal legs scores at least as high. A feature with no histogram for the
    leg's vessel kind and grid cell is treated as normal.
    """
    surprisal_by_bin = F.map_from_entries(
        F.collect_list(F.struct(F.concat_ws(":", "aspect", "bin"), -F.log("tail")))
    )
    surprisal_lookup = materialize(
        model.groupBy(*_LOCAL_HISTOGRAM_KEY[1:]).agg(
            surprisal_by_bin.alias("surprises")
        ),
        "surprises",
    )
    surprisal_columns = {
        f"{name}_nats": F.expr(f"coalesce(surprises[concat('{name}:', {name})], 0)")
        for name in ASPECTS
    }
    totals = {
        "nats": " + ".join(surprisal_columns),
        "aspects": " + ".join(f"int({name} IS NOT NULL)" for name in ASPECTS),
    }
    fisher_series = " + ".join(
        f"if(aspects > {n}, pow(nats, {n}) / factorial({n}), 0)"
        for n in range(len(ASPECTS))
    )
    surprisal_structs = ", ".join(
        f"struct(round({name}_nats, 6) AS nats, '{name}' AS aspect)" for name in ASPECTS
    )
    return (
        legs.join(surprisal_lookup, _LOCAL_HISTOGRAM_KEY[1:], "left")
        .withColumns(surprisal_columns)
        .withColumns({name: F.expr(total) for name, total in totals.items()})
        .selectExpr(
            "mmsi",
            "position_sequence",
            "position_timestamp",
            *_LOCAL_HISTOGRAM_KEY[1:],
            f"greatest(nats / ln(2) - log2({fisher_series}), 0) AS anomaly_score",
            f"greatest({surprisal_structs}).aspect AS main_aspect",
        )
    )

"""Vessel identity: attribute history, entity resolution and shared-MMSI detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wakeline.functions.geo import KNOTS_PER_KPH, great_circle_km
from wakeline.functions.ordering import report_order
from wakeline.functions.times import hours_between
from wakeline.operators.graphs import connected_components
from wakeline.operators.sequencing import Sequencer, apply_per_vessel
from wakeline.schemas import MOTION_COLUMNS
from wakeline.sources.scratch import materialize

NAME_COLUMNS = ("vessel_name", "call_sign", "imo")
IMO_PLACEHOLDER = "IMO0000000"


def identity_history(cleaned: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each vessel's name, call sign and IMO number, with validity periods.

    Missing values are forward-filled from earlier reports. Reverting to earlier values creates
    a new version.
    """

    def build_versions(reports: DataFrame, sequencer: Sequencer) -> DataFrame:
        numbered_df = sequencer.number(reports, report_order(reports.columns), "place")
        filled_df = sequencer.accumulate(numbered_df, "place", latest=NAME_COLUMNS)
        flagged_df = (
            sequencer.previous(
                filled_df.withColumn("names", F.struct(*NAME_COLUMNS)),
                "place",
                {"names_before": "names"},
            )
            .withColumn("opens", F.expr("names IS DISTINCT FROM names_before"))
            .withColumn("version_no", F.expr("bigint(opens)"))
        )
        # Duplicate each version's first report into the previous version to set that version's valid_to.
        return (
            sequencer.accumulate(flagged_df, "place", sums=["version_no"])
            .withColumn(
                "closes",
                F.expr(
                    "explode(if(opens AND version_no > 1, array(false, true), array(false)))"
                ),
            )
            .groupBy("mmsi", F.expr("version_no - int(closes) AS version_no"))
            .agg(
                *(
                    F.expr(f"max({name}) FILTER (WHERE opens AND NOT closes) AS {name}")
                    for name in NAME_COLUMNS
                ),
                F.expr("min(base_datetime) AS valid_from"),
                F.expr("max(base_datetime) FILTER (WHERE closes) AS valid_to"),
                F.expr("count_if(NOT closes) AS report_count"),
            )
        )

    return apply_per_vessel(
        cleaned.select("mmsi", "base_datetime", *MOTION_COLUMNS, *NAME_COLUMNS),
        build_versions,
    )


def identity_groups(cleaned: DataFrame) -> DataFrame:
    """Group MMSIs that share an IMO number or call sign, directly or transitively.

    Each MMSI is linked to the lowest MMSI with the same identifier rather than to all the others, so
    the edge count stays linear even when a large part of the fleet shares an identifier.
    """
    identifiers = materialize(
        cleaned.selectExpr(
            "mmsi", f"nullif(imo, '{IMO_PLACEHOLDER}') AS imo", "call_sign"
        )
        .distinct()
        .unpivot("mmsi", ["imo", "call_sign"], "kind", "value"),
        "identifiers",
    )
    hubs = materialize(
        identifiers.dropna().groupBy("kind", "value").agg(F.min("mmsi").alias("hub")),
        "hubs",
    )
    edges = identifiers.join(hubs, ["kind", "value"], "left").selectExpr(
        "mmsi AS src", "coalesce(hub, mmsi) AS dst"
    )
    return connected_components(edges).toDF("mmsi", "group_id", "group_size")


def identity_conflicts(
    cleaned: DataFrame,
    max_knots: float = 60,
    tolerance_km: float = 10,
    min_jumps: int = 3,
    min_ratio: float = 0.5,
) -> DataFrame:
    """Identities used by several ships at once, which makes them jump again and again between distant places.

    A jump is a step between successive reports that exceeds what ``max_knots`` allows by ``slack_km``. A bad
    fix, or a burst of them, makes two, out and back. These do not count unless the next jump goes to the
    same place. An identity is listed if at least ``min_jumps``, and ``min_share`` of all its jumps, do count.
    """

    def distance_km(fix: str) -> Column:
        return great_circle_km(f"{fix}.lat", f"{fix}.lon", "lat", "lon")

    def is_reachable_from(fix: str) -> Column:
        return (
            distance_km(fix)
            <= tolerance_km
            + hours_between(f"{fix}.time", "base_datetime") * max_knots / KNOTS_PER_KPH
        )

    def flag_glitches(jumps: DataFrame, window: WindowSpec) -> DataFrame:
        def lag_flag(name: str) -> Column:
            return F.lag(name, 1, False).over(window)

        is_return = is_reachable_from("left").eqNullSafe(True)
        is_revisit = (
            is_return
            & (distance_km("left") <= F.col("km") / 10)
            & F.expr("left.time < base_datetime")
        )
        return (
            jumps.withColumn("left", F.lag("start").over(window))
            .withColumn("revisits", is_revisit)
            .withColumn("ends_glitch", is_return & ~lag_flag("revisits"))
            .withColumn("was_no_glitch", F.col("revisits") & lag_flag("ends_glitch"))
        )

    def detect_jumps(reports: DataFrame, sequencer: Sequencer) -> DataFrame:
        fixes = sequencer.number(
            reports.distinct(), report_order(reports.columns), "place"
        )
        fixes = fixes.withColumn(
            "fix", F.expr("struct(base_datetime AS time, lat, lon)")
        )
        jumps = sequencer.previous(fixes, "place", {"start": "fix"}).filter(
            ~is_reachable_from("start")
        )
        jumps = sequencer.number(
            jumps.withColumn("km", distance_km("start")), ["place"], "jump_no"
        )
        return sequencer.look_back(jumps, "jump_no", 3, flag_glitches)

    nonzero_positions = cleaned.filter("lat != 0 OR lon != 0").select(
        "mmsi", "base_datetime", "lat", "lon"
    )
    return (
        apply_per_vessel(nonzero_positions, detect_jumps)
        .groupBy("mmsi")
        .agg(
            F.count("*").alias("jump_count"),
            F.expr(
                "count(*) - 2 * (count_if(ends_glitch) - count_if(was_no_glitch)) AS conflict_jumps"
            ),
            F.min("base_datetime").alias("first_jump"),
            F.max("base_datetime").alias("last_jump"),
            F.avg("km").alias("mean_jump_km"),
        )
        .filter(f"conflict_jumps >= greatest({min_jumps}, {min_ratio} * jump_count)")
    )

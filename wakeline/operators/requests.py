"""Processes a table of client requests as one batch, each with its own parameters.

Joining each request to all rows of its vessel would be quadratic for a frequently requested vessel.
Instead the rows are numbered, a request's time bounds are converted to a row number range, and the
request is joined only to the pages of rows that its range overlaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.times import is_valid_timestamp, to_utc
from wakeline.operators import lookups
from wakeline.operators.anomalies import EVENT_COLUMNS, flatten_details
from wakeline.operators.columns import with_non_inlined_columns
from wakeline.operators.map_layers import (
    EMPTY_COLLECTION,
    EMPTY_MAP,
    feature_collection,
    map_view,
)
from wakeline.operators.outliers import (
    MAX_SPEED_KPH,
    positions_of,
    filter_outliers_by_group,
)
from wakeline.operators.sequencing import (
    Sequencer,
    WindowSequencer,
    apply_per_key,
    apply_per_vessel,
)
from wakeline.operators.skew import clear_skew_metadata, get_shuffle_partitions
from wakeline.operators.trajectories import FETCH_FACTOR, thin
from wakeline.schemas import MAX_MMSI, MIN_MMSI, MOTION_COLUMNS, POSITION_COLUMNS
from wakeline.sources.scratch import materialize

OK = 200
BAD_REQUEST = 400
NOT_FOUND = 404
UNPROCESSABLE = 422

LOOKUP_ENDPOINTS = ("summary", "position")
TRAJECTORY_ENDPOINTS = ("positions", "map_preview")
LISTING_ENDPOINT = "anomalies"

_FLEET_LISTING_KEY = 0
_ROWS_PER_FETCH = 64
_RANGES_PER_FETCH = 64


def validate_requests(requests: DataFrame) -> DataFrame:
    """Assign each request an HTTP ``status`` and, if it is valid, resolve its effective parameters.

    Defaults are applied, bounds are converted to ``from_time`` and ``to_time`` in UTC, and parameters
    that the endpoint does not use are ignored.
    """
    is_trajectory = f"endpoint IN {TRAJECTORY_ENDPOINTS}"
    is_listing = f"endpoint = '{LISTING_ENDPOINT}'"
    normalized = requests.selectExpr(
        "request_id",
        "endpoint",
        "mmsi",
        f"CASE WHEN {is_trajectory} THEN start_text WHEN {is_listing} THEN since_text END AS from_text",
        f"if({is_trajectory}, end_text, NULL) AS to_text",
        f"if({is_trajectory}, coalesce(max_points, {lookups.DEFAULT_MAX_POINTS}), NULL) AS max_points",
        f"if({is_listing}, coalesce(page_limit, {lookups.DEFAULT_PAGE_LIMIT}), NULL) AS page_limit",
        f"if({is_listing}, coalesce(page_no, 1), NULL) AS page_no",
    )
    out_of_range = F.expr(f"""
        (mmsi IS NULL AND NOT {is_listing}) OR mmsi NOT BETWEEN {MIN_MMSI} AND {MAX_MMSI}
        OR max_points NOT BETWEEN 1 AND {lookups.MAX_POINTS}
        OR page_limit NOT BETWEEN 1 AND {lookups.MAX_PAGE_LIMIT} OR page_no < 1
    """)
    status = (
        F.when(
            F.expr(
                f"(endpoint IN {LOOKUP_ENDPOINTS} OR {is_trajectory} OR {is_listing}) IS NOT TRUE"
            ),
            NOT_FOUND,
        )
        .when(out_of_range, UNPROCESSABLE)
        .when(
            ~is_valid_timestamp("from_text") | ~is_valid_timestamp("to_text"),
            BAD_REQUEST,
        )
        .otherwise(OK)
    )
    effective_params = {"from_time": to_utc("from_text"), "to_time": to_utc("to_text")}
    effective_params |= {
        name: F.col(name) for name in ("max_points", "page_limit", "page_no")
    }
    is_ok = F.col("status") == OK
    param_cols = (
        F.when(is_ok, value).alias(name) for name, value in effective_params.items()
    )
    return with_non_inlined_columns(normalized, status=status).select(
        "request_id", "endpoint", "mmsi", "status", *param_cols
    )


def _valid_requests(requests: DataFrame, *endpoints: str) -> DataFrame:
    return validate_requests(
        requests.filter(F.col("endpoint").isin(*endpoints))
    ).filter(f"status = {OK}")


def answer_vessel_lookups(
    requests: DataFrame, summaries: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return one row per summary or position request, with response columns populated if its status is 200."""
    responses = summaries.withColumn("endpoint", F.lit("summary")).unionByName(
        positions.withColumn("endpoint", F.lit("position")), allowMissingColumns=True
    )
    lookup_requests = validate_requests(
        requests.filter(F.col("endpoint").isin(*LOOKUP_ENDPOINTS))
    )
    status = F.expr(
        f"if(status = {OK} AND coalesce(last_seen, position_timestamp) IS NULL, {NOT_FOUND}, status)"
    )
    return lookup_requests.join(
        materialize(responses, "vessel-answers"), ["endpoint", "mmsi"], "left"
    ).select(
        "request_id",
        "mmsi",
        status.alias("status"),
        *lookups.SUMMARY_COLUMNS[1:],
        *POSITION_COLUMNS,
    )


def _join_row_ranges(ranges: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Join each range to the rows with the same key whose ``place`` is between ``first_place`` and ``last_place``.

    Hot pages, such as the fleet's first page, are replicated across several salt values. The join uses a
    fixed number of partitions, because adaptive query execution (AQE) sees only its small input.
    """
    page_keys = [key, "fetch_no"]
    pages = F.expr(
        f"explode(sequence(first_place DIV {_ROWS_PER_FETCH}, last_place DIV {_ROWS_PER_FETCH}))"
    )
    paged_ranges = ranges.withColumn("fetch_no", pages)
    salt_counts = paged_ranges.groupBy(*page_keys).agg(
        F.ceil(F.count("*") / _RANGES_PER_FETCH).alias("salts")
    )
    hot_pages = materialize(salt_counts.filter("salts > 1"), "crowded-fetches")
    num_salts = F.expr("coalesce(salts, 1)")
    paged_ranges = paged_ranges.join(hot_pages, page_keys, "left").withColumn(
        "salt", F.pmod(F.xxhash64(*ranges.columns), num_salts)
    )
    paged_rows = (
        df.withColumn("fetch_no", F.expr(f"place DIV {_ROWS_PER_FETCH}"))
        .join(hot_pages, page_keys, "left")
        .withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    )
    num_partitions = get_shuffle_partitions(df.sparkSession)
    paged_ranges, paged_rows = (
        side.drop("salts").repartition(num_partitions, *page_keys, "salt")
        for side in (paged_ranges, paged_rows)
    )
    return paged_ranges.join(paged_rows.hint("merge"), [*page_keys, "salt"]).filter(
        "place BETWEEN first_place AND last_place"
    )


def _build_listings(events: DataFrame) -> DataFrame:
    """Emit each event twice: once for its vessel's listing and once for the fleet-wide listing."""
    flattened = materialize(flatten_details(events).select(*EVENT_COLUMNS), "events")
    return flattened.withColumn(
        "listing", F.expr(f"explode(array(mmsi, {_FLEET_LISTING_KEY}))")
    )


def _listing_requests(requests: DataFrame) -> DataFrame:
    return _valid_requests(requests, LISTING_ENDPOINT).selectExpr(
        "request_id",
        f"coalesce(mmsi, {_FLEET_LISTING_KEY}) AS listing",
        "from_time",
        "page_limit",
        "page_no",
    )


def count_requested_anomalies(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return pagination metadata for each valid listing request, even if its page is empty.

    Requests are unioned with the event counts and sorted newest first, so the running count gives each total.
    """
    event_counts = (
        _build_listings(events)
        .groupBy("listing", F.col("position_timestamp").alias("from_time"))
        .count()
    )
    listing_requests = _listing_requests(requests).withColumn("count", F.lit(0))

    def count_newer_events(df: DataFrame, sequencer: Sequencer) -> DataFrame:
        order_by = [F.desc_nulls_last("from_time"), F.asc_nulls_first("request_id")]
        return sequencer.accumulate(
            sequencer.number(df, order_by, "place"), "place", sums=["count"]
        )

    return (
        apply_per_key(
            listing_requests.unionByName(event_counts, allowMissingColumns=True),
            "listing",
            count_newer_events,
        )
        .filter("request_id IS NOT NULL")
        .withColumnRenamed("count", "total")
        .select(
            "request_id",
            "total",
            lookups.page_event_count().alias("page_count"),
            "page_limit",
            "page_no",
        )
    )


def answer_anomaly_requests(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return the events on each valid listing request's page, with their row number in the listing as ``place``.

    A lower time bound only truncates the end of a newest-first listing, so all requests for a
    vessel, or for the fleet, share the same row numbers.
    """
    listings = apply_per_key(
        _build_listings(events),
        "listing",
        lambda df, sequencer: sequencer.number(df, lookups.listing_order(), "place"),
    )
    page_end = F.expr("bigint(page_no) * page_limit")
    page_ranges = _listing_requests(requests).withColumns(
        {"first_place": page_end - F.col("page_limit") + 1, "last_place": page_end}
    )
    return (
        _join_row_ranges(page_ranges, listings, "listing")
        .filter("from_time IS NULL OR position_timestamp >= from_time")
        .select("request_id", "place", *EVENT_COLUMNS)
    )


def _resolve_position_bounds(requests: DataFrame, positions: DataFrame) -> DataFrame:
    """Union positions (``side`` 0) with request bounds (-1 and 1), adding the running position count as ``place``."""
    bounds = requests.selectExpr(
        "request_id",
        "mmsi",
        "max_points",
        "stack(2, -1, from_time, 1, to_time) AS (side, position_timestamp)",
    )
    combined = positions.withColumn("side", F.lit(0)).unionByName(
        bounds, allowMissingColumns=True
    )
    unbounded_side = F.expr("if(position_timestamp IS NULL, side, 0)")
    order_by = [
        unbounded_side,
        *map(
            F.asc_nulls_last,
            ("position_timestamp", "side", *MOTION_COLUMNS, "request_id"),
        ),
    ]

    def count_positions(df: DataFrame, sequencer: Sequencer) -> DataFrame:
        numbered = sequencer.number(df, order_by, "row_no").withColumn(
            "place", F.expr("bigint(side = 0)")
        )
        return sequencer.accumulate(numbered, "row_no", sums=["place"]).drop("row_no")

    return materialize(
        apply_per_vessel(clear_skew_metadata(combined), count_positions),
        "placed-positions",
    )


def answer_trajectory_requests(
    requests: DataFrame, cleaned: DataFrame, max_kph: float = MAX_SPEED_KPH
) -> DataFrame:
    """Return the ``geojson``, point counts, time span and map view for each valid trajectory or map request.

    Requests that resolve to the same reports and ``max_points`` are deduplicated and computed once.
    """
    numbered = _resolve_position_bounds(
        _valid_requests(requests, *TRAJECTORY_ENDPOINTS), positions_of(cleaned)
    )
    dedup_keys = ["mmsi", "max_points", "first_place", "last_place"]
    ranges = (
        numbered.filter("side != 0")
        .groupBy("request_id", "mmsi", "max_points")
        .agg(
            F.expr("max(place) FILTER (WHERE side = -1) + 1 AS first_place"),
            F.expr(
                f"least(greatest(sum(side * place), 0), {FETCH_FACTOR} * max_points) AS fetched_points"
            ),
        )
        .withColumn("last_place", F.expr("first_place + fetched_points - 1"))
    )
    distinct_ranges = ranges.filter("fetched_points > 0").select(*dedup_keys).distinct()
    positions = numbered.filter("side = 0").select("mmsi", "place", *POSITION_COLUMNS)
    fetched = _join_row_ranges(distinct_ranges, positions, "mmsi").select(
        *dedup_keys, "place", *POSITION_COLUMNS
    )
    accepted = filter_outliers_by_group(
        fetched, dedup_keys, ["place"], max_kph
    ).withColumn("work", F.struct(*dedup_keys))
    trajectories = (
        thin(accepted, WindowSequencer("work"), "max_points")
        .groupBy("work")
        .agg(
            F.max("source_points").alias("accepted_points"),
            F.count("*").alias("point_count"),
            F.min("position_timestamp").alias("first_time"),
            F.max("position_timestamp").alias("last_time"),
            *map_view(),
            feature_collection().alias("geojson"),
        )
        .select("work.*", "*")
        .drop("work")
    )
    return (
        ranges.join(materialize(trajectories, "trajectories"), dedup_keys, "left")
        .fillna(
            {
                "accepted_points": 0,
                "point_count": 0,
                "geojson": EMPTY_COLLECTION,
                **EMPTY_MAP,
            }
        )
        .drop(*dedup_keys)
    )

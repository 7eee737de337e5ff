"""Keep the star current from the staging stream.

Each micro-batch is an incremental load with arrival-order rules: a ride id
loads from its earliest-received row and is never revisited; a new station
takes its earliest-received complete sighting; a ride loads only if both its
stations are stored or were sighted completely no later than the ride's own
row arrived. Dimension members are appended before the fact rows that use
them, and every append anti-joins against what is stored, so a replayed
batch after a restart adds nothing. When a new station was first sighted is
stored before the station itself, so a replayed batch judges its rides as the
first try did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripmart import schemas
from tripmart.operators.keys import base_key
from tripmart.operators.lookups import anti_join_new, skip_present
from tripmart.operators.rows import first_by
from tripmart.plans.dimensions import dimension_delta, station_members
from tripmart.plans.facts import resolve
from tripmart.plans.staging import prepare, station_sightings
from tripmart.sources.tables import Warehouse, store

SIGHTED = T.StructType([T.StructField("station_code", T.StringType()), T.StructField("sighted_at", T.TimestampNTZType())])
SEEN = T.StructType([T.StructField("ride_id", T.StringType())])
LOADED = T.StructType(
    [
        T.StructField("ride_id", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("rider_type", T.StringType()),
        T.StructField("bike_type", T.StringType()),
        T.StructField("start_station_code", T.StringType()),
        T.StructField("end_station_code", T.StringType()),
    ]
)


def _earliest_rows(prepared: DataFrame) -> DataFrame:
    cols = prepared.columns
    order = ["received_at", *[c for c in schemas.TRIP_COLUMNS if c != "ride_id"]]
    return first_by(prepared, ["ride_id"], order, [c for c in cols if c != "ride_id"]).select(*cols)


def load_stream_batch(wh: Warehouse, batch: DataFrame) -> None:
    """Load one micro-batch of raw staging rows onto the stored star."""
    wh.create_star()
    wh.create("stream_seen_rides", SEEN)
    wh.create("stream_loaded", LOADED)
    wh.create("stream_stations", SIGHTED)
    prepared = store(prepare(batch))

    wh.begin_load()
    unseen = skip_present(wh.without_stored_rides(prepared), wh.read("stream_seen_rides"), "ride_id")
    firsts = store(_earliest_rows(unseen))

    stations = wh.read("dim_station")
    sightings = station_sightings(prepared, keep=("ride_id", "received_at", "start_ts"))
    first_seen = first_by(sightings, ["station_code"], ["received_at", "role_order", "ride_id"], ["received_at", "station_name", "longitude", "latitude"])
    new_codes = anti_join_new(first_seen, stations, "station_code", null_matches=False).checkpoint(eager=True)

    # Members first: time, rider and bike from the rides to load, stations by arrival.
    delta = dimension_delta(firsts, {t: wh.read(t) for t in ("dim_time", "dim_rider", "dim_bike", "dim_station")})
    for t in ("dim_time", "dim_rider", "dim_bike"):
        wh.append_if_any(t, delta.new[t])
    keyed = station_members(new_codes.drop("received_at"), base_key(stations, "station_key")).checkpoint(eager=True)
    sighted = new_codes.select("station_code", F.col("received_at").alias("sighted_at"))
    wh.append_if_any("stream_stations", anti_join_new(sighted, wh.read("stream_stations"), "station_code", null_matches=False))
    wh.append_if_any("dim_station", keyed)

    # A ride whose new station was first sighted after the ride arrived is rejected.
    when_seen = wh.read("stream_stations")
    s = when_seen.select(F.col("station_code").alias("start_station_id"), F.col("sighted_at").alias("start_sighted"))
    e = when_seen.select(F.col("station_code").alias("end_station_id"), F.col("sighted_at").alias("end_sighted"))
    checked = firsts.join(s, "start_station_id", "left").join(e, "end_station_id", "left")
    too_early = (F.col("start_sighted") > F.col("received_at")) | (F.col("end_sighted") > F.col("received_at"))
    eligible = checked.where(~F.coalesce(too_early, F.lit(False))).select(*firsts.columns)

    dims = {t: wh.read(t) for t in ("dim_time", "dim_rider", "dim_bike", "dim_station")}
    loaded = resolve(eligible, dims).loaded
    business = loaded.select(
        "ride_id",
        F.col("start_ts").alias("started_at"),
        F.col("end_ts").alias("ended_at"),
        "rider_type",
        "bike_type",
        F.col("start_station_id").alias("start_station_code"),
        F.col("end_station_id").alias("end_station_code"),
    )
    wh.append_if_any("stream_loaded", anti_join_new(business, wh.read("stream_loaded"), "ride_id", null_matches=False))
    if not loaded.isEmpty():
        wh.append_rides(loaded.select("ride_id", *schemas.FACT_KEYS, F.col("start_ts").alias("started_at"), F.lit(True).alias("has_time")))
    # Rides count as seen only once the star shows them.
    wh.commit_load()
    wh.append_if_any("stream_seen_rides", firsts.select("ride_id"))


def start_warehouse_stream(stream: DataFrame, wh: Warehouse, checkpoint: str) -> StreamingQuery:
    """Load what has arrived, batch by batch, and stop."""
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, _: load_stream_batch(wh, df))
        .trigger(availableNow=True)
        .start()
    )

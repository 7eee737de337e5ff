"""Alternative star designs: integer station codes, a name-keyed star and a keyed fact.

These reproduce older loader designs so that their effect on the data can be
measured next to the text-keyed star: integer codes merge stations, and the
name-keyed star matches stations by name with SQL equality.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions import code_strip_dot, code_truncate
from tripmart.operators.keys import dense_keys
from tripmart.operators.lookups import broadcast_if_small, lookup
from tripmart.operators.rows import first_by, stack_roles
from tripmart.plans.dimensions import SIGHTING_ORDER, time_members
from tripmart.plans.facts import resolve_time_keys
from tripmart.plans.staging import SIGHTING_ROLES


def station_variants(sightings: DataFrame) -> DataFrame:
    """Every distinct description of each station code, with its sightings and the code's variants."""
    desc = sightings.groupBy("station_code", "station_name", "latitude", "longitude").agg(F.count(F.lit(1)).alias("sightings"))
    per_code = desc.groupBy("station_code").agg(F.count(F.lit(1)).alias("variants"))
    return desc.join(per_code, "station_code")


def int_code_stations(prepared: DataFrame) -> DataFrame:
    """Station dimension on dot-stripped integer codes; NULL and non-numeric codes become station 0."""
    stacked = stack_roles(prepared, SIGHTING_ROLES, keep=("ride_id", "start_ts"), ordinal_col="role_order")
    stacked = stacked.withColumn("station_code", code_strip_dot("station_code"))
    known = F.col("station_name").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    firsts = first_by(stacked.where(known), ["station_code"], SIGHTING_ORDER, ["station_name", "longitude", "latitude"])
    return dense_keys(firsts, "station_key", ["station_code"]).select(*schemas.DIM_STATION.fieldNames())


def name_keyed_stations(prepared: DataFrame) -> DataFrame:
    """Start stations keyed by name ('Unknown' for NULL), first row by start time, ride id and position.

    Latitude comes from ``start_lat`` and longitude from ``start_lng``, even
    where they are NULL.
    """
    starts = prepared.select(
        F.coalesce("start_station_name", F.lit("Unknown")).alias("station_name"),
        "start_ts",
        "ride_id",
        F.col("start_lat").alias("latitude"),
        F.col("start_lng").alias("longitude"),
    )
    firsts = first_by(starts, ["station_name"], ["start_ts", "ride_id", "latitude", "longitude"], ["longitude", "latitude"])
    return dense_keys(firsts, "station_key", ["station_name"]).select("station_key", "station_name", "longitude", "latitude")


def raw_members(prepared: DataFrame, col: str, value: str, key: str) -> DataFrame:
    """Distinct non-NULL values exactly as staged, keyed from 1 in code-point order."""
    values = prepared.select(F.col(col).alias(value)).where(F.col(value).isNotNull()).distinct()
    return dense_keys(values, key, [value]).select(key, value)


def name_keyed_dimensions(prepared: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions of the name-keyed star (no NULL members, raw types)."""
    instants = prepared.select(F.explode(F.array("start_ts", "end_ts")).alias("ts")).where("ts IS NOT NULL").distinct()
    return {
        "dim_time": time_members(instants, 0),
        "dim_rider": raw_members(prepared, "member_casual", "rider_type", "rider_key").checkpoint(eager=True),
        "dim_bike": raw_members(prepared, "rideable_type", "bike_type", "bike_key").checkpoint(eager=True),
        "dim_station": name_keyed_stations(prepared).checkpoint(eager=True),
    }


def name_keyed_fact(prepared: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Six keys per staged row, repeats kept, by plain equality; rows with an unresolved key are skipped."""
    rows = prepared.select(
        "start_ts",
        "end_ts",
        F.col("member_casual").alias("rider_type"),
        F.col("rideable_type").alias("bike_type"),
        F.coalesce("start_station_name", F.lit("Unknown")).alias("start_name"),
        F.coalesce("end_station_name", F.lit("Unknown")).alias("end_name"),
    )
    st = dims["dim_station"]
    r = lookup(rows, st, "start_name", "station_name", "station_key", "start_station_key", "inner", null_matches=False)
    r = lookup(r, st, "end_name", "station_name", "station_key", "end_station_key", "inner", null_matches=False)
    r = lookup(r, dims["dim_rider"], "rider_type", "rider_type", "rider_key", "rider_key", "inner", null_matches=False)
    r = lookup(r, dims["dim_bike"], "bike_type", "bike_type", "bike_key", "bike_key", "inner", null_matches=False)
    timed = resolve_time_keys(r, dims["dim_time"], null_matches=False)
    return timed.where(F.col("start_time_key").isNotNull() & F.col("end_time_key").isNotNull()).select(*schemas.FACT_KEYS)


def int_code_fanout(prepared: DataFrame, stations: DataFrame) -> DataFrame:
    """How many fact rows each staged ride would become if station codes were truncated integers.

    An integer-code loader matches a ride to every station whose code
    truncates to the same integer (every non-numeric or missing code becomes
    0), so one ride turns into start matches times end matches rows. The
    matches are counted per integer on the bounded station dimension and
    joined back, so the pairs themselves are never produced.
    """
    per_int = stations.groupBy(code_truncate("station_code").alias("code_int")).agg(F.count(F.lit(1)).alias("matches"))
    rides = prepared.select("ride_id", "start_station_id", "end_station_id").distinct()
    rides = rides.withColumns({"start_int": code_truncate("start_station_id"), "end_int": code_truncate("end_station_id")})
    s = per_int.select(F.col("code_int").alias("start_int"), F.col("matches").alias("start_matches"))
    e = per_int.select(F.col("code_int").alias("end_int"), F.col("matches").alias("end_matches"))
    out = rides.join(s, "start_int", "left").join(e, "end_int", "left").fillna(0, subset=["start_matches", "end_matches"])
    return out.select(
        "ride_id", "start_station_id", "end_station_id", "start_int", "end_int", "start_matches", "end_matches",
        (F.col("start_matches") * F.col("end_matches")).alias("fact_rows"),
    )


@dataclass
class IntCodeFact:
    """The fact of an integer-code star, kept as a product of two small parts.

    ``rides`` has one row per ride version: its keys but for the stations, and
    the integers of its two codes. ``stations`` has the station keys behind each
    integer, and ``links``, how many. A ride with the integers ``a`` and ``b``
    stands for ``links(a) * links(b)`` fact rows, so the parts grow with rides
    and stations while the rows that they stand for grow with their product.
    """

    rides: DataFrame
    stations: DataFrame

    def _ends(self, value: str) -> DataFrame:
        """Rides with what ``stations`` has for either end; an end without a station drops the ride."""
        found = broadcast_if_small(self.stations.select("code_int", value))
        out = self.rides
        for end in ("start", "end"):
            out = out.join(found.withColumnsRenamed({"code_int": f"{end}_int", value: f"{end}_{value}"}), f"{end}_int")
        return out

    def row_count(self) -> DataFrame:
        """How many fact rows the product has, without making them."""
        return self._ends("links").agg(F.coalesce(F.sum(F.col("start_links") * F.col("end_links")), F.lit(0)).alias("fact_rows"))

    def rows(self) -> DataFrame:
        """All fact rows; each is distinct, as rides and station keys are."""
        ends = self._ends("station_keys")
        starts = ends.withColumn("start_station_key", F.explode("start_station_keys"))
        return starts.withColumn("end_station_key", F.explode("end_station_keys")).select("ride_id", *schemas.FACT_KEYS)


def int_code_fact(prepared: DataFrame, dims: dict[str, DataFrame]) -> IntCodeFact:
    """Match stations by truncated integer code: every station that shares a ride's integer is a match.

    Missing and non-numeric codes are 0. Times, riders and bikes match as in the
    text-keyed star, NULL members included; a ride lacking one of them drops out.
    """
    coded = prepared.select(
        "ride_id", "start_ts", "end_ts", "rider_type", "bike_type",
        code_truncate("start_station_id").alias("start_int"), code_truncate("end_station_id").alias("end_int"),
    )
    keyed = lookup(coded, dims["dim_rider"], "rider_type", "rider_type", "rider_key", "rider_key", "inner")
    keyed = lookup(keyed, dims["dim_bike"], "bike_type", "bike_type", "bike_key", "bike_key", "inner")
    timed = resolve_time_keys(keyed, dims["dim_time"]).where("start_time_key IS NOT NULL AND end_time_key IS NOT NULL")
    rides = timed.select("ride_id", "start_time_key", "end_time_key", "rider_key", "bike_key", "start_int", "end_int").distinct()
    stations = dims["dim_station"].groupBy(code_truncate("station_code").alias("code_int")).agg(
        F.sort_array(F.collect_set("station_key")).alias("station_keys"), F.countDistinct("station_key").alias("links")
    )
    return IntCodeFact(rides, stations)


def keyed_fact(fact: DataFrame) -> DataFrame:
    """Each fact row with its own surrogate key, in ride id then key order, NULL last."""
    cols = ["ride_id", *schemas.FACT_KEYS]
    return dense_keys(fact.select(*cols), "trip_key", cols, scalable=True).select("trip_key", *cols)


def with_validity(dim: DataFrame, name: str, key: str, value: str, load_ts: str, valid_to: str = "9999-12-31 00:00:00") -> DataFrame:
    """Stamp dimension rows as valid from ``load_ts`` until ``valid_to``."""
    return dim.select(
        F.lit(name).alias("dimension"),
        F.col(key).alias("member_key"),
        F.col(value).alias("member_value"),
        F.lit(load_ts).cast("timestamp_ntz").alias("valid_from"),
        F.lit(valid_to).cast("timestamp_ntz").alias("valid_to"),
    )

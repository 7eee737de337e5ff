"""Trip CSV files loaded into the star: every usable line once, whatever is run again."""

from tripmart.plans.ingest import load_folder
from tripmart.sources.csv import HEADER
from tripmart.sources.tables import Warehouse

# Made-up trips; the second has no ride id, the third line is cut short.
LINES = [
    "R1,classic_bike,2025-01-05 10:00:00,2025-01-05 10:10:00,A St,4722.10,B St,4722.1,40.1,-73.1,40.2,-73.2,member",
    ",classic_bike,2025-01-05 11:00:00,2025-01-05 11:10:00,A St,4722.10,B St,4722.1,40.1,-73.1,40.2,-73.2,member",
    "R2,classic_bike",
]


def test_second_run_adds_nothing_and_new_files_only_their_rides(spark, tmp_path):
    wh = Warehouse.scratch(spark)
    (tmp_path / "one.csv").write_text("\n".join([HEADER, *LINES]))
    rides = lambda rows: sorted((r.ride_id or "", r.start_station_code) for r in rows.collect())
    assert rides(load_folder(wh, str(tmp_path))) == [("", "4722.10"), ("R1", "4722.10")]
    assert load_folder(wh, str(tmp_path)).count() == 0
    (tmp_path / "two.csv").write_text("\n".join([HEADER, LINES[0], LINES[0].replace("R1", "R3").replace(" 10:", " 12:")]))
    assert rides(load_folder(wh, str(tmp_path))) == [("R3", "4722.10")]
    assert wh.read("fact_trip").count() == 3 and wh.read("dim_station").count() == 2

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from touchline.config import ClubScope
from touchline.schemas import source_schema


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("touchline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="touchline-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def frame(spark, name, rows):
    """A source table from dicts; columns not given are NULL."""
    schema = source_schema(name)
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


GOLDEN_SCOPE = ClubScope(focus_club_id=1, league_id="L1", peer_club_ids=(1, 2), season_start_month=8, recent_season_min=2020)

D = dt.date


def golden_rows():
    """A hand-sized league: clubs 1-3 in L1, club 9 elsewhere; every row made up for the tests."""
    return {
        "competitions": [
            {"competition_id": "L1", "name": "League One", "sub_type": "first_tier", "type": "domestic_league"},
            {"competition_id": "X1", "name": "Other League", "sub_type": "first_tier", "type": "domestic_league"},
        ],
        "clubs": [
            {"club_id": 1, "name": "Alpha", "domestic_competition_id": "L1"},
            {"club_id": 2, "name": "Bravo", "domestic_competition_id": "L1"},
            {"club_id": 3, "name": "Cedar", "domestic_competition_id": "L1"},
            {"club_id": 9, "name": "Zenith", "domestic_competition_id": "X1"},
        ],
        "players": [
            {"player_id": 10, "name": "Ash", "current_club_id": 2, "current_club_domestic_competition_id": "L1", "market_value_in_eur": 70.0},
            {"player_id": 11, "name": "Bo", "current_club_id": 1, "current_club_domestic_competition_id": "L1", "market_value_in_eur": 30.0},
            {"player_id": 12, "name": "Cy", "current_club_id": 9, "current_club_domestic_competition_id": "X1", "market_value_in_eur": 25.0},
            {"player_id": 13, "name": "Di", "current_club_id": 3},
            {"player_id": 14, "name": "Ed", "current_club_id": 77, "current_club_domestic_competition_id": "L1", "market_value_in_eur": 5.0},
        ],
        "player_valuations": [
            {"player_id": 10, "date": D(2023, 7, 31), "market_value_in_eur": 50.0, "current_club_id": 1},
            {"player_id": 10, "date": D(2023, 8, 1), "market_value_in_eur": 60.0, "current_club_id": 1},
            {"player_id": 10, "date": D(2024, 2, 1), "market_value_in_eur": 70.0, "current_club_id": 2},
            {"player_id": 11, "date": D(2023, 9, 1), "market_value_in_eur": 40.0, "current_club_id": 1},
            {"player_id": 11, "date": D(2023, 9, 1), "market_value_in_eur": 35.0, "current_club_id": 1},
            {"player_id": 12, "date": D(2023, 10, 1), "market_value_in_eur": 20.0, "current_club_id": 1},
            {"player_id": 12, "date": D(2024, 3, 1), "market_value_in_eur": 25.0, "current_club_id": 9},
            {"player_id": 13, "date": D(2023, 9, 1), "market_value_in_eur": 10.0, "current_club_id": 3},
            {"player_id": 13, "date": D(2024, 1, 1), "market_value_in_eur": None, "current_club_id": 3},
            {"player_id": 15, "date": None, "market_value_in_eur": 8.0, "current_club_id": 3},
        ],
        "transfers": [
            {"player_id": 10, "transfer_date": D(2022, 8, 10), "transfer_season": "2022/2023", "from_club_id": 9, "to_club_id": 1, "transfer_fee": 80.0, "market_value_in_eur": 50.0},
            {"player_id": 11, "transfer_date": D(2023, 8, 15), "transfer_season": "2023/2024", "from_club_id": 3, "to_club_id": 1, "transfer_fee": 60.0, "market_value_in_eur": 40.0},
            {"player_id": 12, "transfer_date": D(2023, 8, 20), "transfer_season": "2023/2024", "from_club_id": 9, "to_club_id": 1, "transfer_fee": None, "market_value_in_eur": 20.0},
            {"player_id": 14, "transfer_date": D(2023, 8, 25), "transfer_season": "2023/2024", "from_club_id": 9, "to_club_id": 77, "transfer_fee": 5.0, "market_value_in_eur": 5.0},
            {"player_id": 10, "transfer_date": D(2024, 1, 20), "transfer_season": "2023/2024", "from_club_id": 1, "to_club_id": 2, "transfer_fee": 90.0, "market_value_in_eur": 60.0},
            {"player_id": 12, "transfer_date": D(2024, 1, 25), "transfer_season": "2023/2024", "from_club_id": 1, "to_club_id": 9, "transfer_fee": 30.0, "market_value_in_eur": 20.0},
            {"player_id": 15, "transfer_date": D(2024, 1, 30), "transfer_season": "2023/2024", "from_club_id": 3, "to_club_id": None, "transfer_fee": 0.0, "market_value_in_eur": 8.0},
        ],
    }


def golden_tables(spark, changes=None):
    rows = golden_rows()
    for name, edit in (changes or {}).items():
        rows[name] = edit(rows[name])
    return {name: frame(spark, name, r) for name, r in rows.items()}


@pytest.fixture
def golden(spark):
    return golden_tables(spark)

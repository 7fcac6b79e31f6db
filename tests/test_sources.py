"""Sources bind by name with declared types; CSV text survives a round trip."""

import pytest
from pyspark.sql import functions as F

from touchline.sources import MissingSourceError, load_sources, read_raw, read_source, write_csv


def test_csv_binds_by_name_and_reads_missing_tokens(spark, tmp_path):
    # made-up rows: reordered columns, an extra column, quotes, commas, accents and NA markers
    text = (
        "﻿extra,transfer_fee,player_id,transfer_date,transfer_season,player_name\n"
        'x,1500000.0,7,2023-08-01,23/24,"Zoë ""Z"" Núñez, Jr."\n'
        "y,NA,8,not a date,NA,Bo\n"
        "z,NaN,9.0,2024-01-31 00:00:00,2023/2024,Cy\n"
    )
    folder = tmp_path / "src"
    folder.mkdir()
    (folder / "transfers.csv").write_text(text, encoding="utf-8")
    df = read_source(spark, str(folder), "transfers", fmt="csv")
    rows = {r["player_id"]: r for r in df.collect()}
    assert set(rows) == {7, 8, 9}
    assert rows[7]["player_name"] == 'Zoë "Z" Núñez, Jr.' and rows[7]["transfer_fee"] == 1500000.0
    assert rows[8]["transfer_fee"] is None and rows[8]["transfer_date"] is None and rows[8]["transfer_season"] is None
    assert rows[9]["transfer_fee"] is None and str(rows[9]["transfer_date"]) == "2024-01-31"
    assert df.schema["player_id"].dataType.simpleString() == "bigint"
    assert rows[7]["to_club_id"] is None


def test_csv_is_one_file_that_keeps_every_value(spark, tmp_path):
    # made-up text with quotes, commas, accents, line breaks and outer spaces
    names = ['Zo\u00eb "Z" N\u00fa\u00f1ez, Jr.', "  padded  ", "\u0141\u00f3d\u017a", "two\nlines", "two\r\nlines", "\\", "one\rmore", None]
    numbers = [110000000.0, 0.1, 123456789.123, 1e-9, 1e300, -20000000.5, 100.0, None]
    rows = [(i, n, v) for i, (n, v) in enumerate(zip(names, numbers, strict=True))]
    df = spark.createDataFrame(rows, "club_id bigint, name string, stadium_seats double").repartition(3).orderBy("club_id")
    out = tmp_path / "clubs.csv"
    for part in (df.limit(1), df):  # the second replaces the first
        write_csv(part, str(out))
    assert [p.name for p in tmp_path.iterdir() if not p.name.endswith(".crc")] == ["clubs.csv"]
    data = out.read_bytes()
    assert data.startswith("\ufeffclub_id,name,stadium_seats\n0,".encode()) and b",110000000\n" in data and b",123456789.123\n" in data and b",100\n" in data
    back = read_raw(spark, str(tmp_path), "clubs", "csv")
    assert [(int(r[0]), r[1], r[2] and float(r[2])) for r in back.collect()] == rows
    assert [r["name"] for r in read_source(spark, str(tmp_path), "clubs", "csv").collect()] == names
    assert read_raw(spark, str(tmp_path), "clubs", "csv", infer_types=True).schema["stadium_seats"].dataType.simpleString() == "double"


def test_missing_required_source_is_named(spark, tmp_path):
    with pytest.raises(MissingSourceError, match="clubs"):
        load_sources(spark, str(tmp_path), names=("clubs",))


def test_optional_sources_may_be_absent(spark, data_root, tmp_path):
    tables = load_sources(spark, f"{data_root}/sf0.001", names=("clubs", "games"))
    assert set(tables) == {"clubs", "games"}
    assert load_sources(spark, str(tmp_path), names=("games", "club_games")) == {}


def test_nan_reads_as_null(spark, tmp_path):
    df = spark.createDataFrame([(1, float("nan")), (2, 5.0)], "player_id bigint, market_value_in_eur double")
    df.write.parquet(str(tmp_path / "player_valuations.parquet"))
    got = read_source(spark, str(tmp_path), "player_valuations").orderBy("player_id").select("market_value_in_eur").collect()
    assert [r[0] for r in got] == [None, 5.0]
    assert read_source(spark, str(tmp_path), "player_valuations").where(F.col("date").isNull()).count() == 2


def test_sql_users_query_raw_views(spark, data_root):
    from touchline.sources import run_sql

    tables = load_sources(spark, f"{data_root}/sf0.001", names=("clubs", "transfers"))
    df = run_sql(spark, tables, "SELECT count(*) AS n FROM raw_transfers t JOIN raw_clubs c ON c.club_id = t.to_club_id")
    joined = tables["transfers"].join(tables["clubs"], tables["transfers"]["to_club_id"] == tables["clubs"]["club_id"]).count()
    assert df.first()["n"] == joined


def test_missing_csv_file_stops_the_run_before_it_writes(spark, tmp_path):
    from touchline import jobs

    (tmp_path / "competitions.csv").write_text("competition_id,name\nGB1,League\n", encoding="utf-8")
    with pytest.raises(MissingSourceError, match="clubs"):
        jobs.dashboard_from_csv_folder(spark, str(tmp_path), output_dir=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()

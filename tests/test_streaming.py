"""Streamed tables equal the batch tables over the same rows, across batches and restarts."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from conftest import frame
from oracle import normalized_rows

from touchline import jobs
from touchline.config import DEFAULT_SCOPE
from touchline.streaming import maintained
from touchline.streaming.batches import read_newest, write_batch

PARTS = 4


def split_source(data_root, dest, name, parts=PARTS, first=None):
    """Copy a source table as a folder of part files in row order (late rows land in the last part)."""
    table = pq.read_table(f"{data_root}/sf0.01/{name}.parquet")
    folder = os.path.join(dest, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    upto = parts if first is None else first
    for i in range(upto):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(i * step, step), path)


@pytest.fixture
def source(tmp_path, data_root):
    src = tmp_path / "src"
    src.mkdir()
    pq.write_table(pq.read_table(f"{data_root}/sf0.01/clubs.parquet"), str(src / "clubs.parquet"))
    return str(src)


def same(a, b):
    return normalized_rows([tuple(r) for r in a.collect()]) == normalized_rows([tuple(r) for r in b.collect()])


def test_latest_value_stream_with_restart(spark, source, data_root, tmp_path):
    work = str(tmp_path / "work")
    split_source(data_root, source, "player_valuations", first=2)
    maintained.maintain_latest_valuations(spark, source, work)
    split_source(data_root, source, "player_valuations")
    maintained.maintain_latest_valuations(spark, source, work)
    got = maintained.read_latest_valuations(spark, work)
    want = jobs.fact_player_valuations(spark, f"{data_root}/sf0.01").select(*got.columns)
    assert same(got, want)


def test_squad_stream_revises_past_seasons(spark, source, data_root, tmp_path):
    work = str(tmp_path / "work")
    split_source(data_root, source, "player_valuations", first=3)
    maintained.maintain_squad_values(spark, source, work, DEFAULT_SCOPE)
    split_source(data_root, source, "player_valuations")
    maintained.maintain_squad_values(spark, source, work, DEFAULT_SCOPE)
    got = maintained.read_squad_values(spark, work)
    want = jobs.fact_squad_valuations(spark, f"{data_root}/sf0.01").select(*got.columns)
    assert same(got, want)


def test_ledger_stream_counts_each_row_once(spark, source, data_root, tmp_path):
    work = str(tmp_path / "work")
    split_source(data_root, source, "transfers", first=2)
    maintained.maintain_club_season_ledger(spark, source, work)
    maintained.maintain_club_season_ledger(spark, source, work)
    split_source(data_root, source, "transfers")
    maintained.maintain_club_season_ledger(spark, source, work)
    got = maintained.read_club_season_ledger(spark, work)
    assert same(got, jobs.club_season_ledger(spark, f"{data_root}/sf0.01"))


def test_focus_feed_neither_loses_nor_repeats(spark, source, data_root, tmp_path):
    work = str(tmp_path / "work")
    split_source(data_root, source, "transfers", first=1)
    maintained.maintain_focus_feed(spark, source, work, DEFAULT_SCOPE)
    split_source(data_root, source, "transfers")
    maintained.maintain_focus_feed(spark, source, work, DEFAULT_SCOPE)
    maintained.maintain_focus_feed(spark, source, work, DEFAULT_SCOPE)
    got = maintained.read_focus_feed(spark, work)
    assert same(got, jobs.fact_transfers_focus(spark, f"{data_root}/sf0.01"))


def test_squad_stream_over_several_batches(spark, source, data_root, tmp_path):
    work = str(tmp_path / "work")
    for arrived in range(1, PARTS + 1):  # a run takes all new files in one batch
        split_source(data_root, source, "player_valuations", first=arrived)
        maintained.maintain_squad_values(spark, source, work, DEFAULT_SCOPE)
    got = maintained.read_squad_values(spark, work)
    assert same(got, jobs.fact_squad_valuations(spark, f"{data_root}/sf0.01").select(*got.columns))


def test_club_without_players_leaves_its_season(spark, tmp_path):
    """A late row moves the only player of club 1 to club 2, and one row has no date. All rows are made up."""
    source, work = str(tmp_path / "src"), str(tmp_path / "work")
    scope = DEFAULT_SCOPE.with_options(league_id="L1")
    frame(spark, "clubs", [{"club_id": i, "name": "x", "domestic_competition_id": "L1"} for i in (1, 2)]).write.parquet(f"{source}/clubs.parquet")
    seen = lambda player, club, day: {"player_id": player, "current_club_id": club, "date": day, "market_value_in_eur": 5.0}
    for rows in ([seen(1, 1, dt.date(2020, 9, 1)), seen(2, 2, None)], [seen(1, 2, dt.date(2020, 10, 1))]):
        frame(spark, "player_valuations", rows).write.mode("append").parquet(f"{source}/player_valuations.parquet")
        maintained.maintain_squad_values(spark, source, work, scope)
    got = maintained.read_squad_values(spark, work).select("club_id", "season_start_year", "player_count")
    assert {tuple(r) for r in got.collect()} == {(2, 2020, 1), (2, None, 1)}


def test_newest_batch_of_each_key_counts(spark, tmp_path):
    path, columns = str(tmp_path / "table"), "k BIGINT, v STRING"
    for n, rows in enumerate([[(1, "a"), (2, "b"), (None, "n")], [(2, "x")], [(None, "m")]]):
        write_batch(spark.createDataFrame(rows, columns), path, n)
    write_batch(spark.createDataFrame([(2, "c")], columns), path, 1)  # a replay replaces what was written first
    assert {tuple(r) for r in read_newest(spark, path, columns, ["k"]).collect()} == {(1, "a"), (2, "c"), (None, "m")}

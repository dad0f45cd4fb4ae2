"""Column pruning, predicate pushdown and partition pruning in query plans."""

import re

from droveway import schemas
from droveway.operators.movement_feed import parse_feed
from droveway.operators.movement_load import judge_movements
from droveway.queries import permits, trade
from droveway.sources.registry import Registry
from droveway.sources.tables import read_movement_feed, read_tables
from tests.examples import make_feed_row, with_row_ids
from tests.support import table


def scan_details(df, capsys, field: str) -> str:
    df.explain("formatted")
    return " ".join(re.findall(f"{field}: (.*)", capsys.readouterr().out))


def test_late_permits_prunes_unused_columns(spark, small_data_dir, capsys):
    read_schema = scan_details(
        permits.late_permits(spark, small_data_dir), capsys, "ReadSchema"
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "source_file",
        "move_year",
        "move_month",
        "move_day",
    ]


def test_farm_head_balance_prunes_nested_herd_labels(spark, small_data_dir, capsys):
    read_schema = scan_details(
        trade.farm_head_balance(spark, small_data_dir), capsys, "ReadSchema"
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "move_date",
        "origin_farm_id",
        "dest_farm_id",
        "herd",
        "amount",
    ]


def test_load_pushes_down_feed_date_range(spark, small_data_dir, capsys):
    feed = table(
        spark,
        schemas.MOVEMENT_FEED,
        with_row_ids(make_feed_row(), make_feed_row(move_date="2024-07-31")),
    )
    outcomes = judge_movements(
        feed, *read_tables(spark, small_data_dir, "farms", "enterprises", "movements")
    )
    pushed_filters = scan_details(outcomes, capsys, "PushedFilters")
    assert (
        "GreaterThanOrEqual(move_date,2024-06-01), LessThanOrEqual(move_date,2024-07-31)"
        in pushed_filters
    )


def test_undated_file_does_not_disable_date_pruning_for_other_files(
    spark, small_data_dir, tmp_path, capsys, configure
):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    registry = Registry(spark, small_data_dir, str(tmp_path))
    feed = read_movement_feed(spark, small_data_dir)
    assert (
        parse_feed(feed)
        .groupBy("source_file")
        .agg({"move_date": "max"})
        .filter("`max(move_date)` IS NULL")
        .count()
    )
    for _ in range(2):
        registry.append_movements(registry.movements)
    judge_movements(
        feed, registry.farms, registry.enterprises, registry.yearly_movements
    ).explain("formatted")
    scans = [
        node
        for node in capsys.readouterr().out.split("\n\n")
        if ") Scan parquet" in node
    ]
    date_filtered_scans = [
        scan for scan in scans if "GreaterThanOrEqual(move_date" in scan
    ]
    assert len(date_filtered_scans) == 2 and re.search(
        r"PartitionFilters: .*_move_year#\d+ >= ", date_filtered_scans[1]
    )
    assert all(
        "ReadSchema: struct<permit_id:string,move_date:date>" in scan for scan in scans
    )

"""Merging duplicate sites and compacting the movements table."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from droveway import schemas
from droveway.plans.load import Loader
from droveway.plans.repair import (
    compact_movements,
    merge_duplicate_enterprises,
    merge_duplicate_farms,
)
from droveway.queries import loads, sites
from droveway.sources.filesystem import Folder
from droveway.sources.store import Store
from droveway.streaming.registry import EnterpriseStream, FarmStream
from tests import examples
from tests.examples import enterprise, farm, make_feed_row, with_row_ids
from tests.model import data, graphs, values
from tests.support import assert_rows, table


def saved_years(registry) -> set[str]:
    return {
        path.split("=")[-1].split("/")[0]
        for path in registry.changes.newest().latest("movements").inputFiles()
    }


def test_merges_transitive_duplicate_farms_and_remaps_their_movements(spark, tmp_path):
    farms = [
        farm(1, SIT_CODE="100", PRODUCER_ID="7"),
        farm(9, SIT_CODE="100.0"),
        farm(10, None, SIT_CODE=" 200"),
    ]
    farms[1]["ext_ids"].append({"kind": "SIT_CODE", "code": "200"})
    movements = examples.movements(
        (1, 9, date(2024, 1, 1), 1), (11, 1, None, 2), (None, 9000, None, 3)
    )
    registry = examples.registry(
        spark, tmp_path, farms=[*farms, farm(11, PRODUCER_ID="7")], movements=movements
    )

    assert_rows(merge_duplicate_farms(registry), [(1, 10), (9, 10)])
    expected = [(10, None, [" 200", "7", "100"]), (11, 111, ["7"])]
    assert_rows(registry.farms.select("farm_id", "adm3_id", "ext_ids.code"), expected)
    assert merge_duplicate_farms(registry).isEmpty() and registry.changes.folder.find(
        "[0-9]*"
    ) == ["000001"]

    loader = Loader(registry, Store(spark, str(tmp_path / "reports")))
    loader.save_movements(
        table(spark, schemas.MOVEMENT_FEED, with_row_ids(make_feed_row()))
    )
    actual = registry.movements.select(
        "movement_id", "origin_farm_id", "dest_farm_id", "herd.amount"
    )
    assert_rows(
        actual,
        [(1, 10, 10, [1]), (2, 11, 10, [2]), (3, None, None, [3]), (4, 10, None, [5])],
    )


def test_farm_merge_matches_reference_model(spark, data_dir):
    farms = {row["farm_id"]: row for row in data.rows(data_dir, "farms")}
    ext_ids = {farm_id: values.identifiers(row) for farm_id, row in farms.items()}
    components = graphs.components(
        [
            [key, *(pair for pair in ext_ids[key] if pair[0] == "SIT_CODE")]
            for key in ext_ids
        ]
    )
    movements = data.rows(data_dir, "movements")
    sent, received = (
        Counter(row[f"{side}_farm_id"] for row in movements)
        for side in ("origin", "dest")
    )
    expected = []
    for group in {
        tuple(sorted(components[farm_id] & farms.keys())) for farm_id in farms
    }:
        identifiers = ",".join(
            sorted({":".join(pair) for member in group for pair in ext_ids[member]})
        )
        counts = (
            sum(counter[member] for member in group) for counter in (sent, received)
        )
        expected.append(
            (
                group[-1],
                farms[group[-1]]["adm3_id"],
                ",".join(map(str, group[:-1])),
                identifiers,
                *counts,
            )
        )
    assert len(expected) < len(farms)
    assert_rows(sites.merge_duplicate_farms(spark, data_dir), expected)


def test_enterprise_merge_matches_reference_model(spark, data_dir):
    enterprises = {
        row["enterprise_id"]: row for row in data.rows(data_dir, "enterprises")
    }
    ext_ids = {key: values.identifiers(row) for key, row in enterprises.items()}
    unit_ids = {
        key: [code for kind, code in ext_ids[key] if kind == "PRODUCTIONUNIT_ID"]
        for key in ext_ids
    }
    match_keys = [
        [key, *((row["site_type"] or key, code) for code in unit_ids[key])]
        for key, row in enterprises.items()
    ]
    components = graphs.components(match_keys)
    movements = data.rows(data_dir, "movements")
    counts_by_side = [
        Counter(row[f"{side}_enterprise_id"] for row in movements)
        for side in ("origin", "dest")
    ]
    expected = []
    for group in {
        tuple(sorted(components[key] & enterprises.keys())) for key in enterprises
    }:
        survivor_fields = (
            enterprises[group[-1]][name]
            for name in ("enterprise_id", "site_type", "site_name", "adm2_id")
        )
        identifiers = ",".join(
            sorted({":".join(pair) for member in group for pair in ext_ids[member]})
        )
        counts = (
            sum(counter[member] for member in group) for counter in counts_by_side
        )
        expected.append(
            (*survivor_fields, ",".join(map(str, group[:-1])), identifiers, *counts)
        )
    assert_rows(sites.merge_duplicate_enterprises(spark, data_dir), expected)


def test_merge_rewrites_only_affected_partitions_and_resumed_stream_updates_surviving_farm(
    spark, tmp_path
):
    farms = [
        farm(1, SIT_CODE="100", PRODUCER_ID="7"),
        farm(9, SIT_CODE="100"),
        farm(10, SIT_CODE="5"),
    ]
    movements = examples.movements(
        (10, 9, date(2022, 1, 1), 1), (1, 10, date(2023, 1, 1), 1), (10, 9, None, 1)
    )
    registry = examples.registry(spark, tmp_path, farms=farms, movements=movements)
    job = FarmStream(spark, str(tmp_path / "job"), registry)
    rows = with_row_ids(
        {"sit_code": "5", "adm3": "10101"}, {"producer_id": "7", "adm3": "20202"}
    )
    job.process(table(spark, schemas.FARM_FEED, rows[:1]), 0)

    merge_duplicate_farms(registry)
    assert saved_years(registry) == {"2023"} and registry.added_movements.isEmpty()
    assert_rows(
        registry.movements.select("movement_id", "origin_farm_id"),
        [(1, 10), (2, 9), (3, 10)],
    )
    job.process(table(spark, schemas.FARM_FEED, rows[1:]), 1)
    assert_rows(
        job.farms().select("farm_id", "adm3_id", "farm_source"),
        [(9, 122, "SAGARI"), (10, 111, "SAGARI")],
    )


def test_loads_and_streams_resolve_to_surviving_enterprise(spark, tmp_path):
    site_types = ["COLLECTION_CENTER", "COLLECTION_CENTER", "CATTLE_FAIR", None, None]
    enterprises = [
        enterprise(enterprise_id, site_type, "8")
        for enterprise_id, site_type in enumerate(site_types, 2)
    ]
    enterprises[0]["ext_ids"].append({"kind": "PRODUCTIONUNIT_ID", "code": "7.0"})
    registry = examples.registry(spark, tmp_path, enterprises=enterprises)
    job = EnterpriseStream(spark, str(tmp_path / "job"), registry)
    base_row = {"site_type": "COLLECTION_CENTER", "unit_id": "7", "adm2": "101"}
    rows = with_row_ids(
        base_row | {"site_name": "before"}, base_row | {"site_name": "after"}
    )
    job.process(table(spark, schemas.ENTERPRISE_FEED, rows[:1]), 0)

    assert_rows(merge_duplicate_enterprises(registry), [(2, 3)])
    job.process(table(spark, schemas.ENTERPRISE_FEED, rows[1:]), 1)
    expected = [
        (3, "after"),
        *((enterprise_id, "Centro Uno") for enterprise_id in (4, 5, 6)),
    ]
    assert_rows(registry.enterprises.select("enterprise_id", "site_name"), expected)
    Loader(registry, job.store).save_movements(
        table(spark, schemas.MOVEMENT_FEED, with_row_ids(make_feed_row()))
    )
    assert_rows(registry.movements.select("dest_enterprise_id"), [[3]])


def test_compaction_rewrites_only_affected_partitions_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    dates = [
        date(2021, 1, 1),
        None,
        date(2022, 1, 1),
        date(2023, 1, 1),
        date(2023, 1, 2),
        None,
    ]
    rows = [
        row | {"permit_id": "same"}
        for row in examples.movements(*((1, None, move_date, 5) for move_date in dates))
    ]
    rows[-1]["source_id"] = 2
    registry = examples.registry(spark, tmp_path, movements=rows[:2])
    for batch in (rows[2:4], rows[4:]):
        registry.append_movements(table(spark, schemas.MOVEMENTS, batch))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "write", lambda *args: 1 / 0)
        compact_movements(registry)
    assert registry.movements.count() == 6

    removed_df = compact_movements(registry)
    assert removed_df.columns == [*schemas.MOVEMENTS.names, "copy_of"]
    assert_rows(removed_df.select("movement_id", "source_id", "copy_of"), [(6, 2, 2)])
    assert saved_years(registry) == {"2023", "__HIVE_DEFAULT_PARTITION__"}
    assert_rows(
        registry.movements.select("movement_id"),
        [[movement_id] for movement_id in range(1, 6)],
    )
    assert (
        len(registry.movements.inputFiles()) == 4 and registry.next_movement_id() == 7
    )
    versions = registry.changes.folder.find("[0-9]*")
    assert (
        compact_movements(registry).isEmpty()
        and registry.changes.folder.find("[0-9]*") == versions
    )


def test_compaction_deduplicates_stored_movements(spark, data_dir):
    rows_by_key = defaultdict(list)
    for row in data.rows(data_dir, "movements"):
        rows_by_key[repr(row | {"movement_id": None, "source_id": None})].append(row)
    expected = [
        first
        | {
            "heads": values.heads(first),
            "removed_ids": ",".join(str(row["movement_id"]) for row in duplicates),
        }
        for first, *duplicates in rows_by_key.values()
    ]
    assert any(row["removed_ids"] for row in expected)
    assert_rows(loads.compact_movements(spark, data_dir), expected)

"""Test loading movements into a registry."""

import random
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from droveway import schemas
from droveway.operators.endpoints import endpoints, resolve_sites
from droveway.operators.movement_feed import parse_feed
from droveway.plans.load import Loader
from droveway.sources.registry import Registry
from droveway.sources.store import Store
from tests import examples
from tests.examples import (
    CALVES,
    DEFAULT_TABLES,
    enterprise,
    farm,
    make_feed_row,
    with_row_ids,
)
from tests.model.registry import InMemoryRegistry
from tests.support import assert_rows, collect_column, dicts, table

INVALID_ROW_CASES = {
    "missing_permit_id": {"permit_id": "nan"},
    "missing_origin_type": {"origin_type": " "},
    "invalid_origin_type": {"origin_type": "PREDIO"},
    "missing_dest_type": {"dest_type": None},
    "invalid_dest_type": {"dest_type": "PORT"},
    "missing_species": {"species": "NULL"},
    "invalid_species": {"species": "equina"},
    "origin_farm_not_found": {"origin_sit": "1000"},
    "origin_enterprise_not_found": {"origin_type": "CATTLE_FAIR"},
    "dest_farm_not_found": {"dest_type": "farm"},
    "dest_enterprise_not_found": {"dest_producer": "1000"},
    "no_valid_counts": {CALVES: "-1"},
    "invalid_date": {"move_date": "31/2/2024"},
}


def make_loader(spark, folder, source="SIGMA", **tables) -> Loader:
    return Loader(
        examples.registry(spark, folder, **tables),
        Store(spark, str(folder / "reports")),
        source,
    )


def feed(spark, *rows):
    return table(spark, schemas.MOVEMENT_FEED, with_row_ids(*rows))


def test_invalid_rows_are_saved_unmodified_with_rejection_reason(spark, tmp_path):
    loader = make_loader(spark, tmp_path)
    feed_df = feed(
        spark, *(make_feed_row(**overrides) for overrides in INVALID_ROW_CASES.values())
    )
    assert collect_column(loader.save_movements(feed_df).outcomes, "outcome") == list(
        INVALID_ROW_CASES
    )
    assert_rows(
        loader.rejected_movements(),
        [
            row | {"outcome": reason}
            for row, reason in zip(dicts(feed_df), INVALID_ROW_CASES)
        ],
    )
    assert loader.registry.movements.isEmpty()


def test_first_valid_row_per_permit_id_is_inserted_and_rerun_is_idempotent(
    spark, tmp_path
):
    loader = make_loader(spark, tmp_path)
    feed_df = feed(
        spark,
        make_feed_row(species="?"),
        make_feed_row(**{CALVES: "0"}),
        make_feed_row(),
        make_feed_row(species="?"),
    )
    assert collect_column(loader.save_movements(feed_df).outcomes, "outcome") == [
        "invalid_species",
        "inserted",
        *["existing"] * 2,
    ]
    assert (
        collect_column(loader.save_movements(feed_df).outcomes, "outcome")
        == ["existing"] * 4
    )
    assert (
        loader.registry.movements.count() == 1 and loader.rejected_movements().isEmpty()
    )


def test_load_accepts_any_count_column_and_assigns_new_movement_and_source_ids(
    spark, tmp_path
):
    loader = make_loader(
        spark, tmp_path, "SINIGAN", movements=examples.movements((1, 1, None, 1))
    )
    loader.save_movements(
        feed(spark, make_feed_row(move_date="1/6/2024", **{CALVES: None})).selectExpr(
            "*", "3 AS terneros"
        )
    )
    herd = [{"label": "TERNEROS", "amount": 3}]
    expected = (
        2,
        "G1",
        date(2024, 6, 1),
        "bovinos",
        2,
        "FARM",
        "COLLECTION_CENTER",
        1,
        None,
        None,
        2,
        herd,
    )
    assert dicts(loader.registry.added_movements) == [
        dict(zip(schemas.MOVEMENTS.names, expected))
    ]
    assert loader.register_source() == 2
    assert_rows(
        loader.registry.data_sources.select("source_name", "log.enable"),
        [("SIGMA", True), ("SINIGAN", True)],
    )


def test_new_source_does_not_reuse_deleted_source_id_referenced_by_movements(
    spark, tmp_path
):
    existing = examples.movements((1, 1, None, 1))
    assert (
        make_loader(
            spark, tmp_path, data_sources=[], movements=existing
        ).register_source()
        == existing[0]["source_id"] + 1
    )


def test_sites_are_resolved_by_fallback_keys(spark):
    farms = table(
        spark,
        schemas.FARMS,
        [farm(1, SIT_CODE="100"), farm(2, PRODUCER_ID="9"), farm(3, PRODUCER_ID="9.0")],
    )
    sites = [
        enterprise(4, "CATTLE_FAIR", "7"),
        enterprise(5, None, "7"),
        enterprise(6, "SLAUGHTERHOUSE", "7", "X"),
    ]
    enterprises = table(
        spark, schemas.ENTERPRISES, [*sites, enterprise(7, "CATTLE_FAIR", "8", "X")]
    )
    feed_df = feed(
        spark,
        make_feed_row(origin_producer="9", dest_type="CATTLE_FAIR"),
        make_feed_row(origin_sit="9", origin_producer="9", dest_type="SLAUGHTERHOUSE"),
        make_feed_row(origin_sit=None, origin_producer="100", dest_producer="8"),
    )
    result = endpoints(resolve_sites(parse_feed(feed_df), farms, enterprises)).drop(
        "side", "site_type"
    )
    expected_origins = [
        (1, 1, None, "sit"),
        (2, 3, None, "producer"),
        (3, None, None, None),
    ]
    assert_rows(
        result,
        expected_origins
        + [
            (1, None, 4, "unit_id"),
            (2, None, 5, "unit_id"),
            (3, None, 7, "other_kind"),
        ],
    )


def test_unit_id_column_takes_precedence_over_producer_id(spark, tmp_path):
    loader = make_loader(
        spark,
        tmp_path,
        enterprises=[
            enterprise(4, "CATTLE_FAIR", "7"),
            enterprise(5, "CATTLE_FAIR", "1"),
        ],
    )
    feed_df = feed(spark, make_feed_row(), make_feed_row()).selectExpr(
        "*", "row_id AS dest_unit_id"
    )
    assert collect_column(loader.judge_movements(feed_df).outcomes, "dest_site") == [
        5,
        4,
    ]


def reused_ids(seed):
    """Return feed rows and existing movements, with IDs duplicated across interleaved files whose date ranges overlap."""
    rng = random.Random(seed)
    day_ranges = {f"file{i}": sorted(rng.sample(range(1, 29), 2)) for i in range(12)}

    def make_random_row():
        source_file = rng.choice([*day_ranges, "undated"])
        move_date = (
            f"2024-01-{rng.randint(*day_ranges[source_file])}"
            if source_file in day_ranges
            else None
        )
        species = rng.choice(["bovinos", "bovinos", "?"])
        return make_feed_row(
            source_file=source_file,
            permit_id=f"M{rng.randrange(25)}",
            move_date=move_date,
            species=species,
        )

    existing = examples.movements(
        *((1, 1, rng.choice([None, date(2024, 1, day)]), 1) for day in range(1, 29, 2))
    )
    return with_row_ids(*(make_random_row() for _ in range(300)), step=1001), existing


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_duplicate_id_outcomes_match_row_by_row_load(spark, tmp_path, seed):
    rows, existing = reused_ids(seed)
    expected = InMemoryRegistry(
        DEFAULT_TABLES["farms"], DEFAULT_TABLES["enterprises"], existing
    ).load_movements(rows)
    result = make_loader(spark, tmp_path, movements=existing).judge_movements(
        table(spark, schemas.MOVEMENT_FEED, rows)
    )
    assert_rows(result.outcomes.select("row_id", "outcome"), expected)


def test_partial_then_full_load_matches_single_load(spark, tmp_path):
    rows, existing = reused_ids(4)
    model = InMemoryRegistry(
        DEFAULT_TABLES["farms"], DEFAULT_TABLES["enterprises"], existing
    )
    loader = make_loader(spark, tmp_path, movements=existing)
    model.load_movements(rows)
    loader.save_first_movements(table(spark, schemas.MOVEMENT_FEED, rows), share=0.6)
    assert len(existing) < loader.registry.movements.count() < len(model.movements)
    loader.save_movements(table(spark, schemas.MOVEMENT_FEED, rows))
    expected = [
        row | {"movement_id": movement_id}
        for movement_id, row in enumerate(model.movements, 1)
    ]
    assert_rows(
        loader.registry.movements.select("movement_id", "permit_id", "move_date"),
        expected,
    )


def test_load_succeeds_without_site_feeds(spark, tmp_path):
    result = make_loader(spark, tmp_path).load(None, None, feed(spark, make_feed_row()))
    assert result.sites == {} and collect_column(
        result.movements.outcomes, "outcome"
    ) == ["inserted"]


def test_only_first_load_scans_movements_for_next_ids(spark, tmp_path):
    loader = make_loader(
        spark, tmp_path, movements=examples.movements((1, 77, None, 1))
    )
    loader.save_movements(feed(spark, make_feed_row()))
    # Corrupt the Parquet files so that any scan of them would fail.
    for path in [
        tmp_path / "base/movements.parquet",
        *tmp_path.glob("changes/*/movements/*/*.parquet"),
    ]:
        path.write_bytes(b"made up")
    reopened = Registry(spark, str(tmp_path / "base"), str(tmp_path / "changes"))
    assert (reopened.next_site_id(), reopened.next_movement_id()) == (78, 3)


def test_unreadable_registry_fails_before_anything_is_written(spark, tmp_path):
    registry = Registry(spark, str(tmp_path / "absent"), str(tmp_path / "changes"))
    with pytest.raises(AnalysisException):
        Loader(registry, Store(spark, str(tmp_path / "reports"))).load(
            None, None, feed(spark, make_feed_row())
        )
    assert not list(tmp_path.iterdir())

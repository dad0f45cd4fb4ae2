"""Tests for upserting farms and enterprises into the registry."""

import math
import random
from datetime import UTC, datetime

import pytest

from droveway import schemas
from droveway.plans.load import Loader
from droveway.queries import sites
from droveway.sources.store import Store
from tests import examples
from tests.examples import ADMIN_UNITS, PAST_TIMESTAMP, enterprise, farm, with_row_ids
from tests.model.registry import InMemoryRegistry
from tests.support import assert_rows, collect_column, dicts, table

NOW = datetime(2025, 5, 5, 12, tzinfo=UTC)


def make_loader(spark, base_dir, **tables) -> Loader:
    return Loader(
        examples.registry(spark, base_dir, **tables),
        Store(spark, str(base_dir / "reports")),
        "SINIGAN",
        NOW,
    )


def make_farm_row(sit=None, producer=None, adm3="010101", **overrides):
    return {"sit_code": sit, "producer_id": producer, "adm3": adm3} | overrides


def make_enterprise_row(site_type="COLLECTION_CENTER", unit_id="7", **overrides):
    defaults = {"adm2": "202", "site_name": " Centro Uno ", "lat": "4,5", "lon": "-75"}
    return {"site_type": site_type, "unit_id": unit_id} | defaults | overrides


def times(site) -> tuple[datetime, datetime]:
    return site["log"]["created"].astimezone(UTC), site["log"]["updated"].astimezone(
        UTC
    )


def test_farms_are_created_updated_unchanged_or_rejected(spark, tmp_path):
    existing = [farm(1, SIT_CODE=" 100.0"), farm(2, SIT_CODE="200"), {"farm_id": 3}]
    loader = make_loader(
        spark,
        tmp_path,
        farms=existing,
        enterprises=[],
        movements=examples.movements((1, 77, None, 1)),
    )
    feed = with_row_ids(
        make_farm_row("100"),
        make_farm_row("200", "2000", adm3="20202"),
        make_farm_row(None, "2000"),
        make_farm_row("300", adm3="999999999999"),
        make_farm_row("nan"),
    )
    outcomes_df = loader.save_sites(farms=table(spark, schemas.FARM_FEED, feed))[
        "farm"
    ].outcomes
    assert collect_column(outcomes_df, "outcome") == [
        "unchanged",
        "updated",
        "created",
        "unknown_adm3",
        "no_identifier",
    ]

    unchanged, updated, id_only, created = sorted(
        dicts(loader.registry.farms), key=lambda row: row["farm_id"]
    )
    assert unchanged["ext_ids"] == existing[0]["ext_ids"] and times(unchanged) == (
        PAST_TIMESTAMP,
        PAST_TIMESTAMP,
    )
    assert [entry["code"] for entry in updated["ext_ids"]] == ["200", "2000"]
    assert (updated["adm3_id"], updated["farm_source"], times(updated)) == (
        122,
        "SAGARI",
        (PAST_TIMESTAMP, NOW),
    )
    assert id_only == dict.fromkeys(id_only) | {"farm_id": 3}
    assert (
        created["farm_source"],
        created["value_chain"],
        created["log"]["enable"],
    ) == ("SINIGAN", "LIVESTOCK", True)
    assert times(created) == (NOW, NOW)
    assert (
        created["farm_id"] == 78
    ), "the id of a deleted farm that a movement still names is not given out again"

    rejected_df = loader.reports.latest(
        "rejected_farms", schemas.extend_schema(schemas.FARM_FEED, outcome=schemas.TEXT)
    )
    expected = [(4, "300", "unknown_adm3"), (5, "nan", "no_identifier")]
    assert_rows(rejected_df.select("row_id", "sit_code", "outcome"), expected)


@pytest.mark.parametrize("seed", [1, 2])
def test_farm_upsert_with_overlapping_ids_matches_row_by_row_upsert(
    spark, tmp_path, seed
):
    rng = random.Random(seed)

    def random_code():
        return rng.choice([None, "0", *map(str, rng.sample(range(60), 4))])

    existing = [
        farm(
            i,
            rng.choice([None, 111]),
            SIT_CODE=random_code(),
            GEOFARMER_ID=random_code(),
        )
        for i in range(10, 16)
    ]
    adm3_codes = rng.choices(["10101", "20202", "5"], k=200)
    feed = with_row_ids(
        *(
            make_farm_row(
                random_code(), random_code(), adm3, geofarmer_id=random_code()
            )
            for adm3 in adm3_codes
        ),
        step=9001,
    )
    data_dir = examples.create_data_dir(tmp_path, farms=existing, farm_feed=feed)
    model = InMemoryRegistry(existing, admin_units=ADMIN_UNITS)
    assert_rows(sites.farm_upsert_outcomes(spark, data_dir), model.upsert_farms(feed))
    assert_rows(sites.upsert_farms(spark, data_dir), model.farm_rows())


def test_enterprise_upsert_prefers_same_type_match_and_can_update_type(spark, tmp_path):
    existing = [
        enterprise(10, "COLLECTION_CENTER", "7", lat=math.nan),
        enterprise(11, "SLAUGHTERHOUSE", "7"),
        enterprise(12, "CATTLE_FAIR", "8", kind="LICENSE_ID"),
    ]
    loader = make_loader(spark, tmp_path, enterprises=existing)
    feed = with_row_ids(
        make_enterprise_row(lat="--"),
        make_enterprise_row("cattle_fair", lon=None),
        make_enterprise_row("PUERTO", "8.0"),
        make_enterprise_row("CATTLE_FAIR", "8"),
        make_enterprise_row("ENTERPRISE", "8", site_name="Puerto"),
        make_enterprise_row(adm2="9"),
        make_enterprise_row(unit_id=" "),
        make_enterprise_row(site_name="None"),
        make_enterprise_row(None),
        step=50_000,
    )
    outcomes_df = loader.save_sites(
        enterprises=table(spark, schemas.ENTERPRISE_FEED, feed)
    )["enterprise"].outcomes
    assert list(
        zip(
            *(
                collect_column(outcomes_df, name)
                for name in ("outcome", "enterprise_id", "changed_fields")
            )
        )
    ) == [
        ("unchanged", 10, None),
        ("updated", 11, "site_type,lon"),
        ("created", 13, None),
        ("created", 14, None),
        ("updated", 13, "site_name"),
        *(
            (reason, None, None)
            for reason in ("unknown_adm2", "no_identifier", "no_name", "no_type")
        ),
    ]
    assert_rows(
        loader.registry.enterprises.selectExpr(
            "enterprise_id", "site_type", "ext_ids.code", "year(log.updated) > 2020"
        ),
        [
            (10, "COLLECTION_CENTER", ["7"], False),
            (11, "CATTLE_FAIR", ["7"], True),
            (12, "CATTLE_FAIR", ["8"], False),
            (13, "ENTERPRISE", ["8"], True),
            (14, "CATTLE_FAIR", ["8"], True),
        ],
    )


def test_new_site_ids_are_unique_and_upsert_is_idempotent(spark, tmp_path):
    loader = make_loader(spark, tmp_path)
    farms_df = table(
        spark, schemas.FARM_FEED, with_row_ids(make_farm_row("5"), make_farm_row("6"))
    )
    rows = with_row_ids(
        make_enterprise_row("CATTLE_FAIR", "9"),
        make_enterprise_row("SLAUGHTERHOUSE", "9"),
    )
    enterprises_df = table(spark, schemas.ENTERPRISE_FEED, rows)
    loader.save_sites(farms_df, enterprises_df)
    second_run = loader.save_sites(farms_df, enterprises_df)
    assert [
        collect_column(upsert.outcomes, "outcome") for upsert in second_run.values()
    ] == [["unchanged"] * 2] * 2
    ids_df = loader.registry.farms.select("farm_id").union(
        loader.registry.enterprises.select("enterprise_id")
    )
    assert ids_df.count() == ids_df.distinct().count() == 6


def test_identifiers_merged_via_placeholder_key_are_stored_as_rows_and_matched_later(
    spark, tmp_path
):
    loader = make_loader(spark, tmp_path, farms=[farm(1, PRODUCER_ID="0")])
    loader.save_sites(
        farms=table(
            spark,
            schemas.FARM_FEED,
            with_row_ids(*(make_farm_row(f"S{i}", "0") for i in range(500))),
        )
    )
    assert loader.registry.holdings("farm").selectExpr(
        "count(*)", "max(size(ext_ids))"
    ).first() == (501, 1)
    assert loader.registry.farms.selectExpr("size(ext_ids)").collect() == [(501,)]
    second_run = loader.merge_sites(
        farms=table(spark, schemas.FARM_FEED, with_row_ids(make_farm_row("S499")))
    )
    assert_rows(
        second_run["farm"].outcomes.select("farm_id", "outcome"), [(1, "unchanged")]
    )

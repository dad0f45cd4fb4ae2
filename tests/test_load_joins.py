"""Test that tables that grow with the registry or input are not auto-broadcast based on planner size estimates."""

from datetime import UTC, datetime

import pytest

from droveway import schemas
from droveway.operators.farm_reconciliation import match_mentions
from droveway.operators.farm_upsert import upsert_farms
from tests import examples
from tests.support import table


@pytest.fixture
def registry(spark, tmp_path):
    return examples.registry(spark, tmp_path, farms=[examples.farm(1, SIT_CODE="11")])


@pytest.fixture
def farm_feed(spark):
    return table(
        spark,
        schemas.FARM_FEED,
        [{"row_id": 1, "source_file": "farms.csv", "sit_code": "11"}],
    )


def broadcast_joins(df, capsys) -> str:
    df.explain()
    return " ".join(
        line
        for line in capsys.readouterr().out.splitlines()
        if "BroadcastHashJoin" in line
    )


def test_match_mentions_does_not_broadcast_stored_identifiers(
    registry, farm_feed, capsys
):
    matched = match_mentions(farm_feed, registry.holdings("farm"))
    assert not broadcast_joins(matched, capsys)
    assert matched.first().known


def test_upsert_does_not_broadcast_stored_sites(registry, farm_feed, capsys):
    registry_tables = *registry.holders("farm"), registry.admin_units
    result = upsert_farms(
        farm_feed, *registry_tables, first_id=2, source="SINIGAN", now=datetime.now(UTC)
    )
    assert "farm_id" not in broadcast_joins(result.sites, capsys)

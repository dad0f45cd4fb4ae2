"""Attributing slaughtered animals to municipalities."""

from collections import Counter, defaultdict
from datetime import date
from itertools import permutations

import numpy as np

from droveway.analytics import origins
from droveway.queries import trade
from tests import examples
from tests.model import data, values
from tests.support import assert_rows


def test_origin_shares_propagate_through_chains_and_cycles(spark, tmp_path):
    high_volume_cycle = [
        (1, 9001, 3),
        (2, 9002, 1),
        (9001, 9002, 10**9),
        (9002, 9003, 10**9),
        (9003, 9001, 10**9),
    ]
    chain = [(9003, 9010, 8), *((site, site + 1, 8) for site in range(9010, 9016))]
    sourceless_cycle = [(9100, 9101, 1), (9101, 9102, 1), (9102, 9100, 1)]
    intake = [
        (9016, 9999, 8),
        (9100, 9999, 5),
        (9200, 9999, 2),
        (1, 9999, 10),
        (77, 9999, 20),
        (2, 9999, 0),
    ]
    edges = [*high_volume_cycle, *chain, *sourceless_cycle, *intake, (9999, 9999, 4)]
    movements = [
        (origin, dest, date(2024, 5, 5), heads) for origin, dest, heads in edges
    ]
    rows = examples.movements(
        *movements, (9001, 9999, date(2023, 5, 5), 4), (1, 9999, None, 4)
    )
    rows = [
        row if row["dest_enterprise_id"] == 9999 else row | {"dest_type": "CATTLE_FAIR"}
        for row in rows
    ]
    folder = examples.create_data_dir(
        tmp_path, movements=rows, farms=[examples.farm(1, 111), examples.farm(2, 122)]
    )
    expected = [
        (2024, 9999, 11, 16.0, 10),
        (2024, 9999, 12, 2.0, 0),
        (2024, 9999, None, 27.0, 20),
    ]
    assert_rows(
        trade.slaughter_origins(spark, folder),
        [*expected, (2023, 9999, None, 4.0, 0)],
        tolerance=1e-6,
    )


def test_clique_upstream_of_long_chain_needs_few_materializations(
    spark, tmp_path, monkeypatch
):
    fairs = [
        (1, 9001, 1),
        (2, 9002, 3),
        *((*pair, 10_000) for pair in permutations(range(9001, 9007), 2)),
    ]
    chain = [
        (9006, 9010, 8),
        *((site, site + 1, 8) for site in range(9010, 9070)),
        (9070, 9999, 8),
    ]
    rows = examples.movements(
        *(
            (origin, dest, date(2024, 5, 5), heads)
            for origin, dest, heads in fairs + chain
        )
    )
    rows = [
        row if row["dest_enterprise_id"] == 9999 else row | {"dest_type": "CATTLE_FAIR"}
        for row in rows
    ]
    folder = examples.create_data_dir(
        tmp_path, movements=rows, farms=[examples.farm(1, 111), examples.farm(2, 122)]
    )
    calls = []
    for name in ("as_parquet", "checkpoint_and_measure"):
        original = getattr(origins, name)
        monkeypatch.setattr(
            origins,
            name,
            lambda *args, original=original: calls.append(1) or original(*args),
        )
    weight_1, weight_2 = 1 / 60_001, 3 / 60_003
    expected = [
        (2024, 9999, adm2, 8 * weight / (weight_1 + weight_2), 0)
        for adm2, weight in ((11, weight_1), (12, weight_2))
    ]
    assert_rows(trade.slaughter_origins(spark, folder), expected, tolerance=1e-6)
    assert len(calls) < 48


def mixes(inflows_by_site: dict, adm2_ids: list) -> dict:
    """Solve for each sender's shares by origin municipality, given its ``{(sender or None, adm2): heads}`` inflows."""
    reachable = set()
    while (
        frontier := {
            site
            for site, inflows in inflows_by_site.items()
            if any(sender in {None, *reachable} for sender, _ in inflows)
        }
        - reachable
    ):
        reachable |= frontier
    site_index = {site: position for position, site in enumerate(inflows_by_site)}
    coefficients = np.eye(len(site_index))
    direct_shares = np.zeros((len(site_index), len(adm2_ids)))
    for site, inflows in inflows_by_site.items():
        inflows = inflows if site in reachable else Counter({(None, None): 1})
        for (sender, adm2), heads in inflows.items():
            if sender is None:
                direct_shares[site_index[site], adm2_ids.index(adm2)] += (
                    heads / inflows.total()
                )
            else:
                coefficients[site_index[site], site_index[sender]] -= (
                    heads / inflows.total()
                )
    return dict(zip(site_index, np.linalg.solve(coefficients, direct_shares)))


def test_origins_match_linear_system_solution(spark, data_dir):
    parents = {
        unit["admin_id"]: unit["parent_id"]
        for unit in data.rows(data_dir, "admin_units")
    }
    adm2_by_farm = {
        farm["farm_id"]: parents.get(farm["adm3_id"])
        for farm in data.rows(data_dir, "farms")
    }
    adm2_ids = list({None, *adm2_by_farm.values()})
    inflows_by_site = defaultdict(Counter)
    intake = defaultdict(Counter)
    for row in data.rows(data_dir, "movements"):
        origin, dest = (
            row[f"{side}_farm_id"] or row[f"{side}_enterprise_id"]
            for side in ("origin", "dest")
        )
        if (
            row["move_date"]
            and origin
            and dest
            and origin != dest
            and values.heads(row) > 0
        ):
            year = row["move_date"].year
            source = (
                (None, adm2_by_farm.get(origin))
                if row["origin_farm_id"]
                else ((year, origin), None)
            )
            inflows_by_site[year, dest][source] += values.heads(row)
            if row["dest_type"] == "SLAUGHTERHOUSE" and row["dest_enterprise_id"]:
                intake[year, row["dest_enterprise_id"]][source] += values.heads(row)
    senders = {
        sender for inflows in inflows_by_site.values() for sender, _ in inflows
    } - {None}
    shares = mixes({sender: inflows_by_site[sender] for sender in senders}, adm2_ids)
    expected = []
    for slaughterhouse, inflows in intake.items():
        indirect = sum(
            (
                heads * shares[sender]
                for (sender, _), heads in inflows.items()
                if sender
            ),
            np.zeros(len(adm2_ids)),
        )
        attributions = (
            (adm2, float(heads + inflows[None, adm2]), inflows[None, adm2])
            for adm2, heads in zip(adm2_ids, indirect)
        )
        expected += [
            (*slaughterhouse, *attribution)
            for attribution in attributions
            if attribution[1] > 1e-13
        ]
    result = trade.slaughter_origins(spark, data_dir)
    assert_rows(result, expected, tolerance=1e-6)

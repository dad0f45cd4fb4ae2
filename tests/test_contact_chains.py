"""Tests comparing estimated contact chain sizes with exact reachability sets propagated day by day."""

import random
from collections import defaultdict
from datetime import date, timedelta

from droveway import schemas
from droveway.analytics import contact_chains
from droveway.frames.scratch import as_parquet
from droveway.queries import trade
from tests import examples
from tests.model import data
from tests.support import assert_rows, table


def true_sizes(movements: list[dict]) -> dict[tuple, list[int]]:
    edges_by_day = defaultdict(set)
    sizes = defaultdict(list)
    for row in movements:
        origin, dest = (
            row.get(f"{side}_farm_id") or row.get(f"{side}_enterprise_id")
            for side in ("origin", "dest")
        )
        if (day := row["move_date"]) and origin and dest and origin != dest:
            edges_by_day[day].add(((day.year, origin), (day.year, dest)))
    for direction in (1, -1):
        reachable = {
            site: {site}
            for edges in edges_by_day.values()
            for edge in edges
            for site in edge
        }
        for day in sorted(edges_by_day)[::direction]:
            while pending := [
                (a, b)
                for a, b in (edge[::direction] for edge in edges_by_day[day])
                if not reachable[a] <= reachable[b]
            ]:
                for a, b in pending:
                    reachable[b] |= reachable[a]
        for site, chain in reachable.items():
            sizes[site].append(len(chain) - 1)
    return sizes


def assert_close(result_df, movements: list[dict]) -> None:
    expected = true_sizes(movements)
    actual = {row[:2]: row[2:] for row in result_df.collect()}
    assert actual.keys() == expected.keys()
    pairs = [pair for site in actual for pair in zip(actual[site], expected[site])]
    assert all(abs(estimate - exact) <= 0.1 * exact for estimate, exact in pairs)


def test_chains_respect_time_order_and_year_and_converge_on_long_paths(
    spark, monkeypatch
):
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    moves = [
        (1, 2, days[1]),
        (2, 9000, days[1]),
        (9000, 1, days[1]),
        (2, 4, days[0]),
        (2, 5, days[2]),
        (5, 5, days[2]),
    ]
    moves += [(5, 6, date(2025, 1, 1)), (5, 7, None), (5, None, days[2])]
    moves += [
        (site, site + 1, days[0] + timedelta(site // 3)) for site in range(100, 220)
    ]
    calls = []
    original_spread = contact_chains._spread
    monkeypatch.setattr(
        contact_chains,
        "_spread",
        lambda *args: calls.append(1) or original_spread(*args),
    )
    movements_df = table(
        spark, schemas.MOVEMENTS, examples.movements(*((*move, 1) for move in moves))
    )
    expected = [(1, 2, 3), (2, 2, 4), (9000, 2, 3), (4, 1, 0), (5, 3, 0)]
    expected += [(site, site - 100, 220 - site) for site in range(100, 221)]
    expected_2025 = [(2025, 5, 0, 1), (2025, 6, 1, 0)]
    assert_rows(
        contact_chains.contact_chain_sizes(movements_df),
        [*((2024, *row) for row in expected), *expected_2025],
    )
    assert len(calls) < 10


def test_large_chain_estimates_are_within_tolerance(spark):
    rng, start = random.Random(1), date(2024, 1, 1)
    moves = [
        (*(site, 9000)[:: rng.choice([1, -1])], start + timedelta(site % 40), 1)
        for site in range(1, 4000)
    ]
    rows = examples.movements(*moves)
    assert_close(
        contact_chains.contact_chain_sizes(table(spark, schemas.MOVEMENTS, rows)), rows
    )


def test_estimates_for_stored_movements_are_within_tolerance(spark, data_dir):
    assert_close(
        trade.contact_chain_sizes(spark, data_dir), data.rows(data_dir, "movements")
    )


def test_materializes_only_propagated_sketches(spark, monkeypatch):
    saved_dfs, day = [], date(2024, 1, 1)
    monkeypatch.setattr(
        contact_chains,
        "as_parquet",
        lambda df: saved_dfs.append(as_parquet(df)) or saved_dfs[-1],
    )
    moves = [
        move
        for site in range(1, 101)
        for move in ((site, 9000, day, 1), (9000, 200 + site, day, 1))
    ]
    rows = examples.movements(*moves)
    assert_close(
        contact_chains.contact_chain_sizes(table(spark, schemas.MOVEMENTS, rows)), rows
    )
    assert sum(df.count() for df in saved_dfs if "sketch" in df.columns) == 2


def test_small_chain_sizes_are_exact_across_layers_and_cycles(spark):
    rng, start = random.Random(2), date(2024, 1, 1)
    moves = [
        (*rng.sample(range(1, 100), 2), start + timedelta(rng.randrange(8)), 1)
        for _ in range(300)
    ]
    rows = examples.movements(
        *moves, *((site, site % 5 + 1, start + timedelta(3), 1) for site in range(1, 6))
    )
    expected = [(*site, *sizes) for site, sizes in true_sizes(rows).items()]
    assert_rows(
        contact_chains.contact_chain_sizes(table(spark, schemas.MOVEMENTS, rows)),
        expected,
    )

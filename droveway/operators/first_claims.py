"""Order-based conflict resolution for rows that each claim several keys.

In row order, a row wins if no earlier winner holds one of its keys. Losing rows hold no keys, so in a chain of
rows that each share a key with the next, every second row wins: this is a greedy independent set, not
connected components.

Rows are range-partitioned into runs, which are resolved concurrently with a parallel prefix scan. A task does not know
which keys earlier runs took, so it builds boolean conditions over those keys: one for each of its rows to win, and one
for each key to be taken by the end of the run. Substituting the conditions of one block of runs into the next doubles
the range they cover. After a logarithmic number of steps they extend to the first run and reduce to constants.
"""

import json
import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droveway.frames.grouping import summarize
from droveway.frames.joins import lookup, sort_merge_join
from droveway.frames.scratch import as_parquet, checkpoint, checkpoint_and_measure
from droveway.operators.conditions import (
    if_then_else,
    fact,
    collect_variables,
    substitute,
)

ROWS_PER_TASK = 100_000

_CONDITION = "condition string, facts array<string>"


def winning_rows(claims: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Return the winning rows of ``claims``, which must have a ``row_id`` and ``keys``, a short array of strings.

    Rows without conflicts always win. A conflict graph of any size is resolved in one pass, as long as no row depends
    on more than six keys from before a partition boundary. Rows left unresolved go through another pass, after
    removing the rows that conflict with a winner, such as all other rows with the same placeholder key.
    """
    winners, columns = [], claims.columns
    while True:
        rows, conflict_count = checkpoint_and_measure(
            _add_earliest_conflict(claims), "count(earliest)"
        )
        winners.append(rows.filter("earliest IS NULL"))
        if not conflict_count:
            break
        runs = math.ceil(conflict_count / rows_per_task)
        conflicts = rows.filter("earliest IS NOT NULL")
        if runs == 1:
            winners.append(checkpoint(_resolve_in_single_partition(conflicts)))
            break
        winners.append(
            checkpoint(
                conflicts.join(_settle_runs(conflicts, runs), "row_id", "left_semi")
            )
        )
        resolved = lookup(
            _explode_keys(conflicts),
            _explode_keys(winners[-1]).select("key"),
            ["key"],
            "left_semi",
        )
        claims = as_parquet(
            conflicts.join(resolved, "row_id", "left_anti").selectExpr(*columns)
        )
    return reduce(DataFrame.union, winners).selectExpr(*columns)


def _explode_keys(claims: DataFrame) -> DataFrame:
    return claims.selectExpr("row_id", "explode(keys) AS key")


def _add_earliest_conflict(claims: DataFrame) -> DataFrame:
    """Add ``earliest``: the lowest ``row_id`` that claims one of this row's shared keys, or null if none is shared."""
    keys = _explode_keys(claims)
    key_bounds = summarize(
        keys, ["key"], first_row="min(row_id)", last_row="max(row_id)"
    )
    shared = lookup(
        keys, key_bounds.filter("first_row < last_row").hint("merge"), ["key"], "inner"
    )
    return sort_merge_join(
        claims,
        summarize(shared, ["row_id"], earliest="min(first_row)"),
        ["row_id"],
        "left",
    )


def _resolve_in_single_partition(rivals: DataFrame) -> DataFrame:
    def filter_winners(batches):
        taken_keys = set()
        for batch in batches:
            mask = []
            for keys in batch["keys"].to_pylist():
                mask.append(taken_keys.isdisjoint(keys))
                if mask[-1]:
                    taken_keys.update(keys)
            yield batch.filter(mask)

    return (
        rivals.repartition(1)
        .sortWithinPartitions("row_id")
        .mapInArrow(filter_winners, rivals.schema)
    )


def _settle_runs(rivals: DataFrame, runs: int) -> DataFrame:
    """Return the ``row_id`` of each row whose win condition resolves to true."""
    conditions = as_parquet(_run_conditions(rivals, runs))
    row_conditions = conditions.filter("row_id IS NOT NULL")
    key_conditions = conditions.filter("row_id IS NULL")
    for level in range(1, (runs - 1).bit_length() + 1):
        if key_conditions.filter("size(facts) > 0").isEmpty():
            break
        key_conditions = as_parquet(
            _substitute_earlier_conditions(key_conditions, key_conditions, level)
        )
    return (
        _substitute_earlier_conditions(
            row_conditions, key_conditions, runs.bit_length()
        )
        .filter("condition = 'true'")
        .select("row_id")
    )


def _run_conditions(rivals: DataFrame, runs: int) -> DataFrame:
    """Build the ``condition`` for each row to win, and for each key used by a later run to be taken after this run.

    Each condition has a ``name``, and ``facts`` lists the names of the conditions it depends on.
    """

    def process_run(rows: pa.Table, links: pa.Table) -> pa.Table:
        run, links, conditions = rows["run"][0].as_py(), links.to_pylist(), []
        taken = {
            link["key"]: fact(link["earlier"]) for link in links if link["earlier"]
        }
        for row in rows.sort_by("row_id").to_pylist():
            wins = reduce(
                lambda acc, key: if_then_else(taken.get(key, False), False, acc),
                row["keys"],
                True,
            )
            if wins is not False:
                taken.update(
                    {
                        key: if_then_else(wins, True, taken.get(key, False))
                        for key in row["keys"]
                    }
                )
                conditions.append((str(row["row_id"]), row["row_id"], wins))
        conditions += [
            (f"{run}:{link['key']}", None, taken.get(link["key"], False))
            for link in links
            if link["goes_on"]
        ]
        fields = {
            "run": pa.int32(),
            "name": pa.string(),
            "row_id": pa.int64(),
            "condition": pa.string(),
        }
        records = [
            (run, name, row_id, json.dumps(tree), sorted(collect_variables(tree)))
            for name, row_id, tree in conditions
        ]
        return pa.Table.from_struct_array(
            pa.array(records, pa.struct({**fields, "facts": pa.list_(pa.string())}))
        )

    partitioned = rivals.select("row_id", "keys").repartitionByRange(runs, "row_id")
    rows = checkpoint(partitioned.selectExpr("*", "spark_partition_id() AS run"))
    # Each key has at most one row per run here, regardless of how many rows claim it.
    run_keys = rows.selectExpr("run AS user", "explode(keys) AS key").distinct()
    window = "(PARTITION BY key ORDER BY user)"
    links = run_keys.selectExpr(
        "*",
        f"concat(lag(user) OVER {window}, ':', key) AS earlier",
        f"lead(user) OVER {window} IS NOT NULL AS goes_on",
    )
    cogrouped = rows.groupBy("run").cogroup(
        links.filter("earlier IS NOT NULL OR goes_on").groupBy("user")
    )
    return cogrouped.applyInArrow(
        process_run, f"run int, name string, row_id bigint, {_CONDITION}"
    )


def _substitute_earlier_conditions(
    conditions: DataFrame, key_conditions: DataFrame, level: int
) -> DataFrame:
    """Substitute the dependencies that are constant or come from the same block of ``2 ** level`` runs.

    Working within blocks keeps a condition's remaining dependencies before a single boundary, limiting their number.
    """

    @F.udf(_CONDITION, useArrow=True)
    def apply_bindings(
        condition: str, bindings: dict[str, str]
    ) -> tuple[str, list[str]]:
        tree = substitute(
            json.loads(condition),
            {name: json.loads(value) for name, value in bindings.items()},
        )
        return json.dumps(tree), sorted(collect_variables(tree))

    dependencies = conditions.selectExpr("name", "run", "explode(facts) AS fact")
    definitions = key_conditions.selectExpr(
        "name AS fact",
        "run AS fact_run",
        "condition AS answer",
        "size(facts) = 0 AS is_plain",
    )
    eligible = lookup(dependencies, definitions, ["fact"]).filter(
        f"is_plain OR shiftright(run ^ fact_run, {level}) = 0"
    )
    bindings = summarize(
        eligible,
        ["name"],
        answers="map_from_entries(collect_list(struct(fact, answer)))",
    )
    joined = sort_merge_join(conditions, bindings, ["name"], "left")
    substituted = joined.filter("answers IS NOT NULL").withColumn(
        "revised", apply_bindings("condition", "answers")
    )
    unchanged = joined.filter("answers IS NULL").select(conditions.columns)
    return unchanged.union(substituted.select("run", "name", "row_id", "revised.*"))

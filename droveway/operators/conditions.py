"""Boolean conditions over unresolved variables, represented as small ordered decision trees.

A condition is True, False, or ``[variable, false branch, true branch]``, with variables in ascending order along every
path. Trees are truncated after ``MAX_DEPTH`` variables, and None marks a truncated branch whose value is unknown.
"""

import sys
from collections.abc import Mapping

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need Droveway installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_DEPTH = 6

Condition = bool | list | None


def fact(name: str) -> Condition:
    return [name, False, True]


def if_then_else(
    test: Condition, then: Condition, otherwise: Condition, depth: int = MAX_DEPTH
) -> Condition:
    """Return the condition that equals ``then`` where ``test`` is true and ``otherwise`` where it is false."""
    if isinstance(test, bool):
        then = otherwise = then if test else otherwise
    if then == otherwise and not isinstance(then, list):
        return then
    trees = test, then, otherwise
    variable = min((tree[0] for tree in trees if isinstance(tree, list)), default=None)
    if variable is None or not depth:
        return None
    if_false, if_true = (
        if_then_else(
            *(
                tree[branch] if isinstance(tree, list) and tree[0] == variable else tree
                for tree in trees
            ),
            depth - 1
        )
        for branch in (1, 2)
    )
    return if_false if if_false == if_true else [variable, if_false, if_true]


def substitute(
    condition: Condition, replacements: Mapping[str, Condition]
) -> Condition:
    """Replace variables in ``condition`` with their conditions from ``replacements``, leaving the others unchanged."""
    if not isinstance(condition, list):
        return condition
    variable, if_false, if_true = condition
    return if_then_else(
        replacements.get(variable, fact(variable)),
        substitute(if_true, replacements),
        substitute(if_false, replacements),
    )


def collect_variables(condition: Condition) -> set[str]:
    if not isinstance(condition, list):
        return set()
    return {
        condition[0],
        *collect_variables(condition[1]),
        *collect_variables(condition[2]),
    }

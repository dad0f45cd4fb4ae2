"""Quoting and other helpers for building SQL expressions."""

from collections.abc import Iterable, Mapping


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def literals(values: Iterable[str]) -> str:
    """Return comma-separated string literals for use in ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def quoted(column: str) -> str:
    """Backtick-quote a column name, which may contain spaces or punctuation."""
    return "`" + column.replace("`", "``") + "`"


def column_list(columns: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, columns))


def text_array(columns: Iterable[str]) -> str:
    """Cast the columns to string and combine them into one array."""
    cast_exprs = ", ".join(f"string({quoted(column)})" for column in columns)
    return f"CAST(array({cast_exprs}) AS ARRAY<STRING>)"


def concat_sorted_ids(column: str) -> str:
    """Aggregate a group's numeric IDs into a comma-separated string in ascending order."""
    return f"array_join(CAST(sort_array(collect_list({column})) AS ARRAY<STRING>), ',')"


def matches(value: str, pattern: str) -> str:
    """Check whether the value contains a match for the Java regular expression."""
    return f"({value} RLIKE {literal(pattern)})"


def first_that_applies(rules: Mapping[str, str], otherwise: str | None = None) -> str:
    """Return the label of the first true condition in a ``{label: condition}`` mapping."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for label, condition in rules.items()
    )
    return f"CASE {branches} ELSE {'NULL' if otherwise is None else literal(otherwise)} END"


def all_matching_labels(rules: Mapping[str, str]) -> str:
    """Return the comma-separated labels of all true conditions, or an empty string if there are none."""
    labels = ", ".join(
        f"IF({condition}, {literal(label)}, NULL)" for label, condition in rules.items()
    )
    return f"concat_ws(',', {labels})"

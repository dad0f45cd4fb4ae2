"""SQL expressions for site types, species and herds."""

from collections.abc import Sequence
from itertools import chain

from droveway.functions.numbers import parse_integer_code
from droveway.functions.sql import first_that_applies, literal, literals, text_array
from droveway.functions.text import clean_text, fold, trim, null_if_blank
from droveway.vocabulary import SIDES, SITE_TYPE_BY_LABEL, SPECIES_BY_LABEL


def site_type(value: str) -> str:
    """Map a permit's site label to its canonical site type. Unknown labels are kept in upper case."""
    normalized_label = f"upper({trim(fold(value))})"
    type_map = f"map({literals(chain.from_iterable(SITE_TYPE_BY_LABEL.items()))})"
    fallback = null_if_blank(
        value,
        f"coalesce(try_element_at({type_map}, {normalized_label}), {normalized_label})",
    )
    return f"coalesce(try_element_at({type_map}, upper({value})), {fallback})"


def normalize_site_type(value: str) -> str:
    """Trim and upper-case a canonical site type name, as supplied by feeds; null if blank."""
    return f"upper({clean_text(value)})"


def normalize_species(folded_text: str) -> str:
    """Map folded text to the traced species it mentions, falling back to the text itself; null if blank."""
    conditions = {
        species: f"contains({folded_text}, {literal(label)})"
        for label, species in SPECIES_BY_LABEL.items()
    }
    return f"coalesce({first_that_applies(conditions)}, {null_if_blank(folded_text, folded_text)})"


def head_counts(columns: Sequence[str]) -> str:
    """Return an array of the columns' valid head counts. Zero is valid; negative and non-numeric values are not."""
    non_null_values = f"array_compact({text_array(columns)})"
    return f"filter(transform({non_null_values}, cell -> {parse_integer_code('cell')}), amount -> amount >= 0)"


def has_head_count(columns: Sequence[str]) -> str:
    """Check whether any of the columns contains a valid head count."""
    return f"exists({text_array(columns)}, cell -> cell IS NOT NULL AND coalesce({parse_integer_code('cell')}, -1) >= 0)"


def herd(columns: Sequence[str]) -> str:
    """Return the valid head counts as an array of ``(label, amount)`` structs in column order."""
    labels = f"CAST(array({literals(column.upper().replace('_', ' ') for column in columns)}) AS ARRAY<STRING>)"
    entry = f"IF(cell IS NULL, NULL, struct(get({labels}, i) AS label, {parse_integer_code('cell')} AS amount))"
    return f"filter(transform({text_array(columns)}, (cell, i) -> {entry}), entry -> entry.amount >= 0)"


def build_labelled_herd(labelled_cells: str) -> str:
    """Build the same array as ``herd`` from an array of ``(label, cell)`` structs."""
    entries = f"transform({labelled_cells}, own -> struct(own.label AS label, {parse_integer_code('own.cell')} AS amount))"
    return f"filter({entries}, entry -> entry.amount >= 0)"


def format_herd(entries: str = "herd") -> str:
    """Format a herd as semicolon-separated ``label=amount`` pairs."""
    return f"array_join(transform({entries}, entry -> concat(entry.label, '=', entry.amount)), ';')"


def total_heads(amounts: str = "herd.amount") -> str:
    """Sum an array of head counts, by default a stored movement's herd; 0 if null or empty, null on overflow."""
    return f"aggregate(coalesce({amounts}, array()), 0L, (total, amount) -> try_add(total, coalesce(amount, 0L)))"


def sum_of_heads(heads: str = "heads", over: str = "") -> str:
    """Sum head counts per group, or per window with ``over``; null if the sum or any input overflowed a bigint."""
    return f"IF(bool_or({heads} IS NULL) {over}, NULL, try_sum({heads}) {over})"


def site_id_for_side(side: str) -> str:
    """Return the farm ID for one side of a stored movement, falling back to the enterprise ID."""
    return f"coalesce({side}_farm_id, {side}_enterprise_id)"


def both_sides(**fields: str) -> str:
    """Explode a row into an origin row and a dest row, each with ``side`` and the given fields.

    ``{side}`` in a field expression is replaced with the side name: ``both_sides(code="{side}_sit")``.
    """

    def build_side_struct(side: str) -> str:
        field_exprs = (
            f"{expr.replace('{side}', side)} AS {name}" for name, expr in fields.items()
        )
        return f"struct({literal(side)} AS side, {', '.join(field_exprs)})"

    return f"inline(array({', '.join(map(build_side_struct, SIDES))}))"

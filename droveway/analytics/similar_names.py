"""Find likely duplicate enterprises by fuzzy matching names within each municipality.

Uses prefix filtering: with each name's trigrams sorted rarest first, two sufficiently similar names must share two
trigrams in their prefixes (Wang, Li and Feng, "Can we beat the prefix filtering?", SIGMOD 2012). Candidates therefore
come from an equi-join on two rare trigrams. There are no false negatives, and common words add no join work.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from droveway.frames.columns import clean_columns
from droveway.frames.grouping import summarize
from droveway.frames.joins import lookup, sort_merge_join
from droveway.frames.scratch import checkpoint
from droveway.functions.text import clean_and_fold_text

_MAX_PAIRED_TRIGRAMS = 64


def similar_names(
    enterprises: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Return enterprise pairs in a municipality whose names have trigram Jaccard similarity >= ``threshold``."""
    if not Fraction(1, 2) < threshold <= 1:
        raise ValueError("The threshold must be above one half and at most 1.")
    sites = checkpoint(_with_trigrams(enterprises))
    # Deduplicate identical trigram sets so that each is compared once, keyed by its lowest enterprise id.
    distinct_names = summarize(sites, ["adm2_id", "grams"], name="min(enterprise_id)")
    name_to_ids = lookup(
        sites, distinct_names, ["adm2_id", "grams"], "inner"
    ).selectExpr("name", "enterprise_id")
    names = checkpoint(_sort_trigrams_by_frequency(distinct_names))

    exact_matches = names.selectExpr(
        "name AS left_name", "name AS right_name", "1D AS similarity"
    )
    pairs = exact_matches.union(_similar_pairs(names, threshold))
    for side in ("left", "right"):
        pairs = lookup(
            pairs,
            name_to_ids.toDF(f"{side}_name", f"{side}_id"),
            [f"{side}_name"],
            "inner",
        )
    return pairs.filter("left_name != right_name OR left_id < right_id").selectExpr(
        "least(left_id, right_id) AS left_id",
        "greatest(left_id, right_id) AS right_id",
        "similarity",
    )


def _with_trigrams(enterprises: DataFrame) -> DataFrame:
    def normalize_name(column: str) -> str:
        return f"trim(regexp_replace({clean_and_fold_text(column)}, '[^a-z0-9]+', ' '))"

    trigrams = "sort_array(array_distinct(regexp_extract_all(site_name, '(?=(...))'))) AS grams"
    normalized = clean_columns(
        enterprises.filter("adm2_id IS NOT NULL"), ["site_name"], normalize_name
    )
    return normalized.filter("length(site_name) >= 3").selectExpr(
        "enterprise_id", "adm2_id", trigrams
    )


def _sort_trigrams_by_frequency(names: DataFrame) -> DataFrame:
    """Sort each name's trigrams by the number of names in its municipality that contain them, rarest first."""
    grams = names.selectExpr("adm2_id", "name", "explode(grams) AS gram")
    with_counts = lookup(
        grams,
        summarize(grams, ["adm2_id", "gram"], uses="count(*)"),
        ["adm2_id", "gram"],
    )
    return summarize(
        with_counts,
        ["adm2_id", "name"],
        grams="sort_array(collect_list(struct(uses, gram))).gram",
    )


def signatures(
    names: DataFrame, side: str, min_overlap_ratio: Fraction, long_from: int
) -> DataFrame:
    """Return each trigram pair in a name's prefix, with the number of trigrams remaining from the second onward.

    Long names would generate too many pairs. Names with at least ``long_from`` trigrams therefore get single-trigram
    signatures, with an empty ``first``, and names with more than ``_MAX_PAIRED_TRIGRAMS`` get only those.
    """
    min_overlap = f"int(ceil(size(grams) * {min_overlap_ratio.numerator} / {min_overlap_ratio.denominator}))"
    prefix = f"slice(grams, 1, size(grams) - {min_overlap} + 2)"
    paired_grams = f"IF(size(grams) <= {_MAX_PAIRED_TRIGRAMS}, grams, array())"
    return (
        names.selectExpr(
            "adm2_id",
            "name",
            "size(grams) AS size",
            f"{paired_grams} AS paired",
            f"{prefix} AS head",
        )
        .selectExpr("* EXCEPT (head)", "posexplode(head) AS (position, second)")
        .selectExpr(
            "adm2_id",
            f"explode(concat(slice(paired, 1, position), IF(size >= {long_from}, array(''), array()))) AS first",
            "second",
            f"name AS {side}_name",
            f"size AS {side}_size",
            f"size - position AS {side}_rest",
        )
    )


def _similar_pairs(names: DataFrame, threshold: Fraction) -> DataFrame:
    numerator = threshold.numerator
    denominator = threshold.denominator
    # The shorter name requires a higher overlap ratio than the longer one.
    shorter = signatures(
        names,
        "left",
        2 * threshold / (1 + threshold),
        int(_MAX_PAIRED_TRIGRAMS * threshold),
    )
    longer = signatures(names, "right", threshold, _MAX_PAIRED_TRIGRAMS + 1)
    candidates = (
        sort_merge_join(shorter, longer, ["first", "second", "adm2_id"])
        .filter("(left_size, left_name) < (right_size, right_name)")
        .filter(
            f"(1 + least(left_rest, right_rest)) * {numerator + denominator} >= (left_size + right_size) * {numerator}"
        )
        .selectExpr("left_name", "right_name")
        .distinct()
    )
    for side in ("left", "right"):
        grams = names.selectExpr(f"name AS {side}_name", f"grams AS {side}_grams")
        candidates = lookup(candidates, grams, [f"{side}_name"], "inner")
    overlap, union_size = (
        f"size(array_{set_op}(left_grams, right_grams))"
        for set_op in ("intersect", "union")
    )
    return candidates.filter(
        f"{overlap} * {denominator} >= {union_size} * {numerator}"
    ).selectExpr("left_name", "right_name", f"{overlap} / {union_size} AS similarity")

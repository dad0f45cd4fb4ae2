"""Group the spelling variants in a corpus under their canonical forms.

Words at edit distance 1 match everywhere except at the edit, which allows blocking. For each word length, a window
of positions defines blocks: words of that length, or one shorter, that match outside the window. Windows start as the
two halves of a word and are split recursively wherever a block is oversized. Every pair at distance 1 falls in exactly
one block whose window contains its first mismatch. ``edit_tiles`` compares words within each block and emits one row
per word rather than one per pair.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droveway.frames.grouping import summarize
from droveway.frames.joins import lookup, sort_merge_join
from droveway.frames.scratch import as_parquet
from droveway.llm.batches import use_small_batches
from droveway.llm.edit_tiles import NEAR_WORDS_SCHEMA, near_words
from droveway.llm.expressions import ascii_lower, extract_words

# Matches runs of ASCII letters and U+00C0 to U+00FF, the Latin-1 range that contains the accented letters.
LATIN_WORD = r"[A-Za-zÀ-ÿ]+"

_BLOCK_KEYS = ["longest", "start", "end", "outside"]


def word_occurrences(docs: DataFrame, pattern: str = LATIN_WORD) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every pattern match in the full ``text``, with ASCII letters lowercased.

    Null texts produce no rows, and duplicate input rows are not deduplicated.
    """
    words = docs.select(
        "doc_id", F.explode(extract_words("text", pattern)).alias("word")
    )
    return words.withColumn("word", ascii_lower("word"))


def group_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    block_words: int = 64,
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and count ``n >= min_count``.

    ``n_near`` is the number of other such words at edit distance 1 (one code point inserted, deleted or substituted).
    The most frequent neighbor, with ties broken by code-point order, becomes the word's ``form`` if its count
    ``form_n`` is at least ``dominance`` times ``n``; otherwise both columns are null. ``root`` is the canonical form
    reached by following ``form`` links transitively, or the word itself if it has no form.

    Each input row counts as one occurrence. Null and empty words and all other columns are ignored, words are never
    truncated, and empty input produces empty output. ``block_words`` trades shuffle volume against comparisons
    without affecting the result: a block has at most that many words or, if it cannot be split further, at most
    the alphabet size plus one.
    """
    if dominance <= 1:
        raise ValueError(
            "The dominance must be above 1, or forms could lead in a circle."
        )
    use_small_batches(occurrences.sparkSession)
    # A standalone length predicate would be pushed below the aggregation, where it would evaluate each word twice.
    counts_df = summarize(
        occurrences.selectExpr("make_valid_utf8(word) AS word"), ["word"], n="count(*)"
    )
    vocabulary_df = as_parquet(
        counts_df.filter(
            f"IF(n >= {min_count}, length(word), 0) >= {max(min_length, 1)}"
        )
    )

    matches_df = _blocks(vocabulary_df, block_words).mapInArrow(
        lambda batches: (matches for batch in batches for matches in near_words(batch)),
        NEAR_WORDS_SCHEMA,
    )
    neighbors_df = summarize(
        matches_df,
        ["word"],
        n_near="sum(n_near)",
        best="min(struct(-best_n AS rarity, best AS word))",
    )
    is_dominant = f"-best.rarity >= {dominance} * n"
    words = as_parquet(
        sort_merge_join(vocabulary_df, neighbors_df, ["word"], "left").selectExpr(
            "word",
            f"IF({is_dominant}, best.word, NULL) AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            f"IF({is_dominant}, -best.rarity, NULL) AS form_n",
        )
    )
    resolved_df = sort_merge_join(words, _roots(words), ["word"], "left")
    return resolved_df.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _blocks(vocabulary_df: DataFrame, block_words: int) -> DataFrame:
    """Build the blocks that can contain a matching pair, with ``members`` sorted by descending count, then word."""
    midpoint_expr = "int((start + end) DIV 2)"
    outside_hash_expr = (
        "xxhash64(left(word, start), right(word, longest - end)) AS outside"
    )
    pending_df = vocabulary_df.selectExpr(
        "*", "explode(array(length(word), length(word) + 1)) AS longest"
    )
    pending_df = pending_df.selectExpr("*", "0 AS start", "longest AS end")
    completed_dfs = []
    while not (completed_dfs and pending_df.isEmpty()):
        halves_df = pending_df.selectExpr(
            "word",
            "n",
            "longest",
            f"stack(2, start, {midpoint_expr}, {midpoint_expr}, end) AS (start, end)",
        )
        entries_df = halves_df.filter("start < end").selectExpr("*", outside_hash_expr)
        sizes_df = summarize(
            entries_df,
            _BLOCK_KEYS,
            words="count(*)",
            has_full="bool_or(length(word) = longest)",
        )
        candidate_blocks_df = sizes_df.filter("words > 1 AND has_full").selectExpr(
            *_BLOCK_KEYS, f"words > {block_words} AND end - start > 1 AS is_crowded"
        )
        assigned_df = as_parquet(
            lookup(entries_df, candidate_blocks_df, _BLOCK_KEYS, "inner")
        )
        completed_dfs.append(assigned_df.filter("NOT is_crowded"))
        pending_df = assigned_df.filter("is_crowded")
    members_expr = "sort_array(collect_list(struct(-n AS rarity, word, n)))"
    blocks_df = summarize(
        reduce(DataFrame.union, completed_dfs), _BLOCK_KEYS, members=members_expr
    )
    return blocks_df.sortWithinPartitions("longest", F.size("members"))


def _roots(words: DataFrame) -> DataFrame:
    """Return ``word`` and ``root`` for words with a form. Uses pointer jumping, so each join doubles the distance."""
    links_df = words.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS moved"
    )
    while not (unresolved_df := links_df.filter("moved")).isEmpty():
        next_hop_df = lookup(
            unresolved_df,
            links_df.selectExpr("word AS root", "root AS beyond"),
            ["root"],
        )
        updated_df = next_hop_df.selectExpr(
            "word", "coalesce(beyond, root)", "beyond IS NOT NULL"
        )
        links_df = as_parquet(links_df.filter("NOT moved").union(updated_df))
    return links_df.drop("moved")

"""Locality-sensitive document fingerprints for edit distance, implemented in pure Spark SQL.

Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) numbers the repeats of each k-mer to make every
occurrence unique, selects the few with the smallest hashes, sorts them by position in the text and hashes that
tuple. Two texts match on a tuple only if they contain those occurrences in the same order.

The hash functions are rotations of a single hash: with the hashes on a ring, function ``j`` measures the distance from
the ``j``-th evenly spaced point. Each is uniform, so each tuple is a true Order MinHash, but a text is hashed and
sorted once instead of once per tuple. All computation is row-local and needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droveway.llm.expressions import (
    WORD_PATTERN,
    count_below,
    let,
    search_steps,
    extract_words,
)

CHARACTER_PATTERN = "(?s)."

# Occurrences are packed into a bigint (hash in the high bits, position in the low) to sort by hash, then position.
_POSITION_BITS = 28


def fingerprint(
    text: Column | str,
    k: int = 2,
    tuple_size: int = 2,
    tuples: int = 64,
    token_pattern: str = WORD_PATTERN,
) -> Column:
    """Return an array of ``tuples`` hashes, each computed from ``tuple_size`` token k-mers.

    Tokens are words by default, or characters with ``CHARACTER_PATTERN``. Long texts are never truncated. A text with
    fewer than ``k`` tokens, or none, is a single k-mer, and null is treated as having no tokens. Identical texts have
    identical fingerprints.
    """
    if min(k, tuple_size, tuples) < 1:
        raise ValueError("k, tuple_size and tuples must be positive.")
    ring_points = F.array(
        *(F.lit(j * 2**64 // tuples - 2**63).cast("bigint") for j in range(tuples))
    )

    def build_sorted_kmers(tokens: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - k, F.lit(0)))
        return F.sort_array(
            F.transform(
                starts,
                lambda start: _pack_occurrence(
                    F.xxhash64(*(F.get(tokens, start + i) for i in range(k))), start
                ),
            )
        )

    def compute_signature(ring: Column) -> Column:
        start_indices = let(
            search_steps(ring),
            lambda steps: F.transform(
                ring_points, lambda point: count_below(ring, steps, point)
            ),
        )
        return F.transform(
            start_indices, lambda start: _tuple_hash(ring, start, tuple_size)
        )

    kmers = let(extract_words(text, token_pattern), build_sorted_kmers)
    return let(let(kmers, _build_occurrence_ring), compute_signature)


def with_fingerprints(
    docs: DataFrame, text: Column | str = "text", **options
) -> DataFrame:
    """Add or replace the ``fingerprint`` column. Duplicate rows are preserved, and empty input returns no rows."""
    return docs.withColumn("fingerprint", fingerprint(text, **options))


def likeness(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching tuples in two fingerprints, from 0 to 1, or null if either is null."""
    matches = F.filter(
        F.zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return F.array_size(matches) / F.array_size(left)


def fingerprint_to_hex(tuple_hashes: Column | str) -> Column:
    """Format a fingerprint as a string with eight hexadecimal digits per tuple."""
    return F.array_join(
        F.transform(tuple_hashes, lambda value: F.format_string("%08x", value)), ""
    )


def _build_occurrence_ring(kmers: Column) -> Column:
    """Rehash each sorted k-mer with its occurrence number and sort the result."""
    run_boundaries = F.filter(
        F.sequence(F.lit(0), F.size(kmers)),
        lambda i: ~_unpack_hash(F.get(kmers, i)).eqNullSafe(
            _unpack_hash(F.get(kmers, i - 1))
        ),
    )

    def number_occurrences(boundaries: Column) -> Column:
        ends = F.slice(boundaries, 2, F.size(boundaries))
        return F.flatten(
            F.transform(
                ends, lambda end, i: F.sequence(F.lit(1), end - F.get(boundaries, i))
            )
        )

    occurrence_numbers = let(run_boundaries, number_occurrences)
    return F.sort_array(
        F.zip_with(
            kmers,
            occurrence_numbers,
            lambda kmer, number: _pack_occurrence(
                F.xxhash64(_unpack_hash(kmer), number), _unpack_position(kmer)
            ),
        )
    )


def _tuple_hash(ring: Column, start: Column, size: int) -> Column:
    """Hash ``size`` consecutive occurrences on the ring from index ``start``, sorted by position in the text."""
    indices = F.sequence(start, start + F.least(F.lit(size), F.size(ring)) - 1)
    occurrences = F.transform(indices, lambda i: F.get(ring, i % F.size(ring)))
    unpacked = F.transform(
        occurrences,
        lambda occurrence: F.struct(
            _unpack_position(occurrence), _unpack_hash(occurrence).alias("id")
        ),
    )
    return F.hash(F.sort_array(unpacked)["id"])


def _pack_occurrence(hash_value: Column, position: Column) -> Column:
    return F.shiftleft(hash_value, _POSITION_BITS).bitwiseOR(position)


def _unpack_hash(occurrence: Column) -> Column:
    return F.shiftright(occurrence, _POSITION_BITS)


def _unpack_position(occurrence: Column) -> Column:
    return occurrence.bitwiseAND(2**_POSITION_BITS - 1)

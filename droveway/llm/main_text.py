"""Main content extraction from web pages, using per-host voting on DOM paths.

A single page can be misleading: a long comment or teaser may outscore a short article. But pages on a site share
templates, so each page votes for the path of its best container and reports its side blocks. These are aggregated per
host, and each page is then parsed again using its top-ranked path, dropping blocks that repeat across most of the host.
Only candidate paths are shuffled; the pages are shuffled only if their path rankings are too large to broadcast.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droveway.frames.grouping import summarize
from droveway.frames.joins import checkpoint_and_lookup, lookup
from droveway.frames.scratch import as_parquet
from droveway.llm.batches import text_ranges, use_small_batches
from droveway.llm.expressions import text_or_empty, row_as_struct
from droveway.llm.html_page import BLOCK_FINGERPRINT_PREFIX, Page

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
)

# Minimum number and fraction of a host's pages that a side block must appear on to count as boilerplate.
_REPEATS, _REPEATED_SHARE = 3, 0.5


def vote_on_paths(pages: DataFrame) -> DataFrame:
    """From ``url`` and ``html``, return each ``host`` and ``path`` with ``votes``, and the number of ``pages`` that have it.

    Fingerprints of the host's boilerplate side blocks are also included, as paths with zero votes. Pages with no host
    or no content do not vote.
    """
    return _aggregate_path_votes(_ballots(pages))


def extract_main_text(
    pages: DataFrame, host_paths: DataFrame | None = None
) -> DataFrame:
    """Add the main ``text`` and the ``path`` it was extracted from, replacing existing columns of those names.

    The text is the full article without menus, page headers and footers, sidebars, notices, ads, forms, scripts and
    comments. Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a
    blank line. ``host_paths`` may come from an earlier crawl; by default it is computed from ``pages``, one vote per row.

    Each page uses the path with the highest win rate among the host's pages that contain it, with ties broken by the
    page's own ranking. A page with no host, or none of its host's paths, falls back to its own best container. A null
    page or one with no content gives empty text and a null path. Pages are never truncated; empty input gives no rows.
    """

    @F.arrow_udf("text string, path string")
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for html_batch, rankings in batches:
            for chunk in text_ranges(html_batch):
                pairs = zip(html_batch[chunk].to_pylist(), rankings[chunk].to_pylist())
                results = [Page(html).extract(ranking or []) for html, ranking in pairs]
                yield pa.array(
                    results, pa.struct({"text": pa.string(), "path": pa.string()})
                )

    candidates_df = _ballots(pages)
    votes_df = lookup(
        candidates_df,
        _aggregate_path_votes(candidates_df) if host_paths is None else host_paths,
        ["host", "path"],
        "inner",
    )
    ranked_df = summarize(
        votes_df,
        ["page"],
        ranked="sort_array(collect_set(struct(-votes / (pages + 1), choice, path)))",
    )
    overrides_df = ranked_df.filter(
        f"ranked[0].choice > 0 OR exists(ranked, one -> startswith(one.path, '{BLOCK_FINGERPRINT_PREFIX}'))"
    )
    joined_df = checkpoint_and_lookup(
        pages.select(_page_key(), row_as_struct()),
        overrides_df.selectExpr("page", "ranked.path AS ruling"),
        ["page"],
    )
    extracted = extract(text_or_empty("row.html"), "ruling")
    updated_row = (
        F.col("row")
        .withField("text", extracted["text"])
        .withField("path", extracted["path"])
    )
    return joined_df.select(updated_row.alias("row")).select("row.*")


def _ballots(pages: DataFrame) -> DataFrame:
    """Return one row per ``page`` and candidate ``path``, with its zero-based rank on that page as ``choice``."""

    @F.arrow_udf("array<string>")
    def list_candidate_paths(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [Page(html.as_py()).ballot() for html in html_batch], pa.list_(pa.string())
        )

    use_small_batches(pages.sparkSession)
    ranked_paths = F.posexplode(list_candidate_paths(text_or_empty("html"))).alias(
        "choice", "path"
    )
    return as_parquet(
        pages.select(_extract_host(), _page_key(), "html")
        .select("host", "page", ranked_paths)
        .dropna()
    )


def _aggregate_path_votes(candidates_df: DataFrame) -> DataFrame:
    path_counts_df = summarize(
        candidates_df,
        ["host", "path"],
        votes="count_if(choice = 0)",
        pages="count(*)",
        differ="min(page) < max(page)",
    )
    is_repeated = f"startswith(path, '{BLOCK_FINGERPRINT_PREFIX}') AND differ AND pages >= {_REPEATS}"
    host_counts_df = summarize(
        candidates_df.filter("choice = 0"), ["host"], voters="count(*)"
    )
    joined_df = lookup(
        path_counts_df.filter(f"votes > 0 OR {is_repeated}"), host_counts_df, ["host"]
    )
    return joined_df.filter(f"votes > 0 OR pages >= {_REPEATED_SHARE} * voters").select(
        "host", "path", "votes", "pages"
    )


def _extract_host() -> Column:
    return F.nullif(
        F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit("")
    ).alias("host")


def _page_key() -> Column:
    return F.xxhash64(_extract_host(), "html").alias("page")

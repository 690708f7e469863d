"""Main text extraction from web pages using per-host voting on content paths.

Scoring a page in isolation is unreliable: a long comment thread can outscore a short article. Pages
on a site share a template, so each votes for its best container's path and all use the top paths.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    first,
    inline_outer,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    row_number,
    sort_array,
    struct,
)

from tillbook.llm.corpus import read_table, unique_column_name, text_or_empty
from tillbook.llm.html_page import Page
from tillbook.session import materialize

PATHS_PER_HOST = 4
MIN_VOTE_SHARE = 0.25
# Low enough that a second-choice path wins only if the first choices all contain the same text.
_SECONDARY_VOTE_WEIGHT = 0.2
# A page's own scores decide between paths with at least this fraction of the top path's votes.
_CLOSE_VOTE_RATIO = 0.5
# For rare layouts: a container with a headline overrides the vote if it scores this factor higher.
_OVERRIDE_SCORE_RATIO = 4


def select_content_paths(
    pages: DataFrame,
    paths_per_host: int = PATHS_PER_HOST,
    min_vote_share: float = MIN_VOTE_SHARE,
) -> DataFrame:
    """Return the content ``paths`` per ``host``, each with its ``share`` of the top path's votes.

    All pages vote, but votes are deduplicated by text so that neither duplicate pages nor a long
    site-wide notice can dominate a host. A path needs a share of at least ``min_vote_share``, and
    ties go to the path that sorts first. Pages whose ``url`` is null or has no host are skipped.
    """
    vote_type = pa.struct(
        [("path", pa.string()), ("text_hash", pa.binary()), ("votes", pa.float64())]
    )

    @arrow_udf("array<struct<path: string, text_hash: binary, votes: double>>")
    def path_votes_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            [_get_path_votes(Page(page.as_py())) for page in html], pa.list_(vote_type)
        )

    host_window = Window.partitionBy("host").orderBy(desc("votes"), "path")
    vote_share = (col("votes") / first("votes").over(host_window)).cast("double")
    return (
        pages.filter(isnotnull(_extract_host()))
        .select(
            _extract_host().alias("host"),
            path_votes_udf(text_or_empty("html")).alias("ballot"),
        )
        .select("host", inline_outer("ballot"))
        .groupBy("host", "path", "text_hash")
        .agg(F.max("votes").cast("decimal(3, 2)").alias("votes"))
        .groupBy("host", "path")
        .agg(F.sum("votes").alias("votes"))
        .filter(isnotnull("votes"))
        .withColumn("rank", row_number().over(host_window))
        .filter(col("rank") <= paths_per_host)
        .withColumn("share", vote_share)
        .filter(col("share") >= min_vote_share)
        .groupBy("host")
        .agg(
            sort_array(collect_list(struct("share", "path")), asc=False).alias("paths")
        )
    )


def extract_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Add or replace the ``text`` column of ``pages`` with each page's main text.

    Each page uses its host's ``paths``, falling back to its own scores if the vote is close or no
    path matches. By default, the paths are computed from ``pages``. Character references are
    decoded, and each run of whitespace or break between blocks becomes one space. A page with
    null ``html`` or without an article gets an empty string.
    """

    @arrow_udf("string")
    def main_text_udf(html: pa.Array, winners: pa.Array) -> pa.Array:
        parsed_pages = (Page(page.as_py()) for page in html)
        return pa.array(
            map(_extract_main_text, parsed_pages, winners.to_pylist()), html.type
        )

    # Materialize the paths so Spark knows their size: it broadcasts them only if they are small,
    # and otherwise splits a skewed host across several tasks.
    paths = materialize(select_content_paths(pages)) if paths is None else paths
    host_col = unique_column_name(pages, "host")
    paths_col = unique_column_name(pages, "paths")
    return (
        pages.join(
            paths.select("host", "paths").toDF(host_col, paths_col),
            _extract_host() == col(host_col),
            "left",
        )
        .withColumn("text", main_text_udf(text_or_empty("html"), paths_col))
        .drop(host_col, paths_col)
    )


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Return the main text of every page and its length in code points."""
    pages = read_table(spark, location, "pages").select("page_id", "url", "html")
    length = F.length("text").cast("long").alias("n_chars")
    return extract_text(pages).select("page_id", "url", "text", length)


def _extract_host() -> Column:
    host = regexp_extract("url", r"^\s*(?:[\w+.-]+:)?//(?:[^/?#]*@)?([^/:?#\s]+)", 1)
    return nullif(lower(host), lit(""))


def _get_path_votes(page: Page) -> list[tuple[str, bytes, float]]:
    """Return votes for the top-scoring container and the best one that does not overlap it."""
    if not page.containers:
        return []
    best = page.containers[0]
    non_overlapping = [
        other
        for other in page.containers
        if other.end_block <= best.first_block or other.first_block >= best.end_block
    ]
    return [
        (
            container.path,
            xxhash.xxh64_digest(page.text_of([container]).encode()),
            weight,
        )
        for container, weight in zip(
            [best, *non_overlapping], (1.0, _SECONDARY_VOTE_WEIGHT)
        )
    ]


def _extract_main_text(page: Page, winners: list[dict] | None) -> str:
    if not page.containers:
        return ""
    share_by_path = {winner["path"]: winner["share"] for winner in winners or ()}
    shares = {
        container: share_by_path.get(container.path, 0.0)
        for container in page.containers
    }
    min_share = _CLOSE_VOTE_RATIO * max(shares.values())
    selected = next(
        container for container, share in shares.items() if share >= min_share
    )
    best = page.containers[0]
    should_override = (
        best.has_headline and best.score > _OVERRIDE_SCORE_RATIO * selected.score
    )
    return page.text_at((best if should_override else selected).path)

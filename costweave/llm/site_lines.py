"""Drop lines that a large share of a site's pages repeat: menus, banners, notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costweave.llm.common import spread_join
from costweave.session import stash


def host_of(url: Column) -> Column:
    """The lower-case host of a URL without port and user; NULL where there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)
    return F.when(host != "", host)


def visible_lines(html: Column) -> Column:
    """The text between the tags of a page, one line for each run of it."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", "\n")
    return F.trim(F.regexp_replace(text, r"\s*\n\s*", "\n"), F.lit("\n"))


def drop_site_lines(pages: DataFrame, url_col: str = "url", text_col: str = "text", max_share: float = 0.2,
                    min_pages: int = 5) -> DataFrame:
    """Remove lines found on more than ``max_share`` of the pages of their host.

    Returns ``pages`` with ``text_col`` cleaned and the new columns ``site``
    and ``lines_dropped`` (which replace columns of those names). A line counts
    once per page, without white space around it; blank lines stay. Hosts with
    fewer than ``min_pages`` pages and pages without a host keep all lines.
    NULL text stays NULL. Repeated rows count as pages of their own.
    """
    columns = [c for c in pages.columns if c not in ("site", "lines_dropped")]
    sited = pages.select(*columns, host_of(F.col(url_col)).alias("site"))
    lines = F.transform(F.split(F.col(text_col), "\n"), lambda line: F.trim(line))
    hashes = F.array_distinct(F.transform(F.filter(lines, lambda line: line != ""), lambda line: F.xxhash64(line)))
    known = sited.where("site is not null")
    totals = known.groupBy("site").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages)
    seen = known.select("site", F.explode(hashes).alias("line")).groupBy("site", "line").agg(F.count("*").alias("n"))
    # A page has few lines that so many others share, so this stays a short list per site.
    common = (seen.join(totals, "site").where(F.col("n") > F.col("pages") * max_share)
              .groupBy("site").agg(F.collect_set("line").alias("_common")))
    joined = spread_join(sited, stash(common, "site_lines"), "site", "left")
    split = F.split(F.col(text_col), "\n")
    kept = F.filter(split, lambda line: ~F.array_contains(F.coalesce("_common", F.array().cast("array<bigint>")),
                                                         F.xxhash64(F.trim(line))))
    cleaned = joined.withColumn("_kept", kept)
    return cleaned.select(*[F.array_join("_kept", "\n").alias(c) if c == text_col else F.col(c) for c in columns], "site",
                          (F.coalesce(F.size(split), F.lit(0)) - F.coalesce(F.size("_kept"), F.lit(0))).alias("lines_dropped"))

"""Remove boilerplate lines: lines that a large share of one site's pages contain.

The share is relative to the site, so a line that is common on a small site counts as boilerplate there
although it is rare in the corpus. Counts combine before the shuffle, so one site with a third of all
pages costs no task more than its distinct lines. Everything is built from Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dashgov.llm.words import is_small
from dashgov.session import materialize

# The share of pages from which on a line is boilerplate in the tables below. Short sentences of ordinary prose
# ("And.") reach half of it; a footer of one of the many sites in a source is on few of the source's pages.
TABLE_SHARE = 0.01
# What HTML shows no text of, and the tags that end a line.
HIDDEN = r"(?is)<(script|style|template)\b.*?</\1\s*>|<!--.*?-->"
LINE_ENDS = r"(?i)</?(address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|html|li|" \
            r"main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>"


def url_host(url: Column) -> Column:
    """The host of a URL in small letters, without user and port; null where there is none."""
    host = F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1))
    return F.nullif(host, F.lit(""))


def html_lines(html: Column) -> Column:
    """The text of an HTML page with a line for each block; character references stay as they are."""
    shown = F.regexp_replace(F.regexp_replace(html.cast("string"), HIDDEN, " "), r"\s+", " ")
    text = F.regexp_replace(F.regexp_replace(shown, LINE_ENDS, "\n"), r"<[^>]*>", "")
    return F.trim(F.regexp_replace(text, r" *\n\s*", "\n"), F.lit(" \n"))


def _line_key(line: Column) -> Column:
    """What makes two lines the same: their text without blanks at either end."""
    return F.xxhash64(F.trim(line))


def boilerplate_lines(pages: DataFrame, site: str = "source", text: str = "text", max_share: float = 0.1,
                      min_pages: int = 5) -> DataFrame:
    """Lines that more than ``max_share`` of a site's pages contain: ``site, line_key, pages, share``.

    A line counts once a page, and only if at least ``min_pages`` pages hold it: on a site of three
    pages, a share says nothing. Blank lines are never boilerplate. Pages without a site form one site
    of their own; null texts count as pages without lines.
    """
    rows = pages.select(F.col(site).alias("site"), F.col(text).alias("text"))
    totals = rows.groupBy("site").agg(F.count(F.lit(1)).alias("site_pages"))
    keys = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), _line_key))
    counts = rows.select("site", F.explode(keys).alias("line_key")).groupBy("site", "line_key") \
        .agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= min_pages)
    share = F.col("pages") / F.col("site_pages")
    return counts.alias("c").join(totals.alias("t"), F.col("c.site").eqNullSafe(F.col("t.site"))) \
        .where(share > max_share).select("c.site", "line_key", "pages", share.alias("share"))


def drop_boilerplate_lines(pages: DataFrame, site: str = "source", text: str = "text", max_share: float = 0.1,
                           min_pages: int = 5, removed: str | None = None) -> DataFrame:
    """``pages`` with the lines of ``boilerplate_lines`` taken out of the text column.

    All rows and columns stay, repeated rows too; a page of boilerplate only keeps an empty text, and a
    null text stays null. ``removed`` names an added column with the number of lines taken out.
    """
    lines, _ = materialize(boilerplate_lines(pages, site, text, max_share, min_pages), "boilerplate-lines")
    # A site has at most (mean lines a page / max_share) such lines, however many pages it has.
    by_site = lines.groupBy("site").agg(F.collect_set("line_key").alias("keys"))
    if is_small(lines):  # then the pages stay where they are
        by_site = F.broadcast(by_site)
    # The page travels as one struct, so that none of its columns can clash with those added here.
    whole = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"))
    joined = whole.join(by_site, F.col(f"page.`{site}`").eqNullSafe(F.col("site")), "left")
    old = F.split(F.col(f"page.`{text}`"), "\n")
    kept = F.filter(old, lambda x: ~F.array_contains("keys", _line_key(x)) | (F.trim(x) == ""))
    joined = joined.select("page", F.when(F.col("keys").isNotNull(), old).alias("old"),
                           F.when(F.col("keys").isNotNull(), kept).alias("kept"))
    new_text = F.coalesce(F.array_join("kept", "\n"), F.col(f"page.`{text}`"))
    out = [new_text.alias(c) if c == text else F.col(f"page.`{c}`").alias(c) for c in pages.columns]
    if removed is not None:
        out.append(F.coalesce(F.size("old") - F.size("kept"), F.lit(0)).alias(removed))
    return joined.select(*out)


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """All of ``documents`` without the boilerplate lines of their source, as they have no URL."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return drop_boilerplate_lines(docs, max_share=TABLE_SHARE, removed="n_removed_lines") \
        .withColumn("n_chars", F.length("text").cast("long"))


def pages_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """The text of all web ``pages`` without the boilerplate lines of their host.

    Returns ``page_id, url, host, text, n_removed_lines``.
    """
    pages = spark.read.parquet(f"{root}/pages.parquet").select(
        "page_id", "url", url_host(F.col("url")).alias("host"), html_lines(F.col("html")).alias("text"))
    pages, _ = materialize(pages, "page-lines")  # the HTML is read once, its lines twice
    return drop_boilerplate_lines(pages, site="host", max_share=TABLE_SHARE, removed="n_removed_lines")

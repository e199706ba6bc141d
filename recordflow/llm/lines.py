"""Boilerplate lines: lines found on a large share of a site's pages.

Pages are grouped by site.  A line's ratio is the number of the site's pages that hold
it, divided by the site's page total; lines above the limit are dropped from every page
of that site.  Copies of a page count as one page, so a much repeated text does not turn
its own lines into boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.session import prepare

MAX_RATIO = 0.05
MIN_PAGES = 5


def host_of(url: Column) -> Column:
    """Lower-cased host of a URL, null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_key(line: Column) -> Column:
    return F.md5(F.btrim(line, F.lit(" \t\r")))


def boilerplate_lines(pages: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """``(site, common)``: keys of each site's boilerplate lines, for pages ``(site, text)``.

    A site has at most its mean number of lines per page, divided by ``max_ratio``, of
    them.  Counts are combined before each shuffle.
    """
    pages = pages.where("text IS NOT NULL").withColumn("page", F.xxhash64("text"))
    totals = pages.groupBy("site").agg(F.count_distinct("page").alias("total"))
    keys = F.transform(F.filter(_lines(F.col("text")), lambda line: F.btrim(line, F.lit(" \t\r")) != ""), _line_key)
    counts = (pages.select("site", "page", F.explode(F.array_distinct(keys)).alias("line"))
              .groupBy("site", "line").agg(F.count_distinct("page").alias("holding"))
              .where(F.col("holding") >= min_pages))
    return (counts.join(totals, "site").where(F.col("holding") > F.col("total") * max_ratio)
            .groupBy("site").agg(F.collect_list("line").alias("common")))


def drop_boilerplate_lines(docs: DataFrame, site: Column | None = None, text_col: str = "text",
                           max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """The same rows and columns, with each site's boilerplate lines cut from the text.

    A line is boilerplate if over ``max_ratio`` of the site's pages, and at least
    ``min_pages``, hold it; blanks around a line are ignored in comparing.  Blank lines
    stay.  Rows without a site form one site.  A null text stays null, and a text of
    boilerplate alone becomes empty.  ``site`` defaults to the column ``source``.
    """
    prepare(docs.sparkSession)
    site = F.col("source") if site is None else site
    site = F.coalesce(F.concat(F.lit("="), site.cast("string")), F.lit(""))
    common = boilerplate_lines(docs.select(site.alias("site"), F.col(text_col).alias("text")), max_ratio, min_pages)
    common = common.checkpoint()  # an aggregate beside the join would keep Spark from splitting a large site
    rows = docs.select(F.struct("*").alias("row"), site.alias("site")).join(common, "site", "left")
    text = F.col(f"row.`{text_col}`")
    kept = F.array_join(F.filter(_lines(text), lambda line: ~F.array_contains("common", _line_key(line))), "\n")
    return rows.select(*(F.when(F.col("common").isNull(), text).otherwise(kept).alias(name) if name == text_col
                         else F.col(f"row.`{name}`") for name in docs.columns))

"""Removing lines that many sites share, such as banners, menus and notices.

For every line a HyperLogLog sketch counts the sites that carry it; sketches
merge as rows are aggregated.  Lines near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR = 0.15  # relative standard deviation of the sketches
NEAR = 3 * ERROR  # estimates this close to the threshold are replaced by exact counts
BLANKS = " \t\r\v\f\xa0"


def _lines(docs: DataFrame, site: str, least_chars: int) -> DataFrame:
    """Hash and place of every line that has ``least_chars`` characters, and at least one, without the blanks around it."""
    # The page's hash is taken before its lines are listed, or else once for every line.
    pages = docs.select("doc_id", F.col(site).alias("site"), F.xxhash64("text").alias("page"), F.split("text", "\n").alias("lines"))
    lines = pages.select("doc_id", "site", "page", F.posexplode("lines").alias("position", "line"))
    lines = lines.withColumn("line", F.trim("line", F.lit(BLANKS)))
    return lines.where(F.length("line") >= max(least_chars, 1)).select("doc_id", "site", "page", "position", F.xxhash64("line").alias("line"))


def repeats(lines: DataFrame, least_sites: int) -> DataFrame:
    """Every place but the first of lines found on at least ``least_sites`` sites, unless they stand in copies of one text only."""
    varied = (F.min("page") != F.max("page")).alias("varied")
    spread = lines.groupBy("line").agg(F.approx_count_distinct("site", ERROR).alias("sites"), varied)
    spread = spread.where(F.col("varied") & (F.col("sites") >= least_sites * (1 - NEAR)))
    spread = spread.select("line", (F.col("sites") > least_sites * (1 + NEAR)).alias("sure")).checkpoint()
    places = lines.drop("page").join(spread, "line").checkpoint()
    exact = F.count_distinct(F.when(~F.col("sure"), F.col("site"))).alias("sites")
    shared = places.groupBy("line", "sure").agg(exact, F.min(F.struct("doc_id", "position")).alias("first"))
    shared = shared.where(F.col("sure") | (F.col("sites") >= least_sites)).select("line", "first")
    return places.join(shared, "line").where(F.struct("doc_id", "position") != F.col("first")).select("doc_id", "position")


def without_shared_lines(docs: DataFrame, site: str = "source", least_sites: int = 10, least_chars: int = 0) -> DataFrame:
    """``docs`` with the lines removed that at least ``least_sites`` sites share.

    ``docs`` needs ``doc_id`` (unique) and ``text``; all columns are kept, and
    ``lines_removed`` is added, or replaced where it exists.  A shared line stays where it comes first (by
    doc_id), so its text is not lost.  A line that stands only in copies of one
    whole text is not shared, so copying a page to many sites keeps its lines.
    Blanks around a line, blank lines and lines under ``least_chars`` characters
    don't count; null sites are no site.  A null text stays null; a text left without
    lines is empty.
    """
    again = repeats(_lines(docs, site, least_chars), least_sites)
    gone = again.groupBy("doc_id").agg(F.collect_set("position").alias("gone"))
    # The table's own columns travel as one, so that none of their names can clash.
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"))
    joined = rows.join(gone.withColumnRenamed("doc_id", "id"), "id", "left")
    joined = joined.withColumn("lines", F.when(F.col("gone").isNotNull(), F.split("doc.text", "\n")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(F.array_join(F.transform(kept, lambda k: F.get("lines", k)), "\n"))
    columns = [text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns if c != "lines_removed"]
    return joined.select(*columns, F.coalesce(F.size("gone"), F.lit(0)).alias("lines_removed"))

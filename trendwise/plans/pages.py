"""What the crawled pages of shop sites hold, per host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwise.sources.tables import read_table

# Removed from a page in this order; unclosed parts run to its end.
MARKUP = (r"(?s)<!--.*?(-->|\z)", r"(?is)<script.*?(</script>|\z)", r"(?is)<style.*?(</style>|\z)", r"<[^>]*(>|\z)")


def url_host(url: str) -> Column:
    """The host of a URL in lower case, without user name and port; null if there is none."""
    authority = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    host = F.substring_index(F.substring_index(authority, "@", -1), ":", 1)
    return F.nullif(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def page_site_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per host, its pages, the share of text in them, and how many repeat an earlier page of any host.

    Each repeated page is counted as a page that is not the first of its kind, so
    copies are never joined with one another.
    """
    pages = read_table(spark, folder, "site_pages").withColumn("host", url_host("url"))
    text = F.col("html")
    for pattern in MARKUP:
        text = F.regexp_replace(text, pattern, "")
    hosts = pages.where("host IS NOT NULL").groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"), F.try_divide(F.sum(F.length(text)), F.sum(F.length("html"))).alias("text_share"),
        F.count_if(F.length("html") > 0).alias("_filled"))
    firsts = pages.where("html <> ''").groupBy(F.sha2("html", 256)).agg(F.min_by("host", "page_id").alias("host")).groupBy("host").agg(
        F.count(F.lit(1)).alias("_firsts"))
    return hosts.join(firsts, "host", "left").select(
        "host", "pages", "text_share", (F.col("_filled") - F.coalesce("_firsts", F.lit(0))).alias("repeated"))

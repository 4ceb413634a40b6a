"""Filtering captured pages by dated lists of domains.

A list changes over time: each entry says that a domain was put on the list or taken off
it at some moment. Entries become intervals in which a domain has one state, and every
capture is judged by the state at the moment it was fetched: captures and intervals of a
domain are put in order of time, and each capture takes the interval that began last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.tables import stored


def url_host(url: Column) -> Column:
    """Lower-case host of a URL, without user, port or final dot; null if there is none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.lower(F.rtrim(host, F.lit("."))), F.lit(""))


def listed_intervals(entries: DataFrame) -> DataFrame:
    """``domain, since, until`` from ``domain, dated, listed``: when a domain was listed.

    An entry holds until the next entry of its domain; the last holds for good (``until``
    is null). Of entries of one moment, one that lists wins. Entries with a null are void.
    """
    clean = entries.dropna(subset=["domain", "dated", "listed"]).groupBy(F.lower("domain").alias("domain"), "dated").agg(F.max("listed").alias("listed"))
    until = F.lead("dated").over(Window.partitionBy("domain").orderBy("dated"))
    return clean.withColumn("until", until).where("listed").select("domain", F.col("dated").alias("since"), "until")


def _last_interval(rows: DataFrame) -> DataFrame:
    """Rows of ``domain, day, time, interval`` where each has the interval of its domain and
    day that began last, at its own time at the latest."""
    so_far = Window.partitionBy("domain", "day").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("interval", F.max("interval").over(so_far))


def judged_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``captures`` with ``listed_domain``: the longest domain, the host itself or one above
    it, that was listed when the page was fetched; null for pages that may stay.

    A capture without a host or a time matches nothing. Repeated captures stay repeated. A
    column called ``listed_domain`` is replaced.
    """
    captures = captures.drop("listed_domain").withColumns({"__host": url_host(F.col(url_col)), "__time": F.col(time_col)})
    # Captures of one host and moment are judged once.
    asked = captures.select("__host", F.col("__time").cast("timestamp").alias("time"), "__time").dropna().distinct()
    labels = F.split("__host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    intervals = stored(listed_intervals(entries), "listed-intervals")
    asked = asked.withColumn("domain", F.explode(above)).join(intervals.select("domain").distinct(), "domain", "left_semi")
    asked = stored(asked.withColumn("day", F.date_trunc("day", "time")), "captures-to-judge")
    began = intervals.select("domain", F.col("since").cast("timestamp").alias("time"), F.struct("since", "until").alias("interval"))
    # What a domain brings into each day, so that the days of a busy domain are judged apart.
    days = asked.select("domain", F.col("day").alias("time")).distinct()
    carried = _last_interval(began.unionByName(days, allowMissingColumns=True).withColumn("day", F.lit(None).cast("timestamp")))
    carried = carried.where(F.date_trunc("day", "time") == F.col("time")).select("domain", "time", "interval").distinct()
    known = carried.union(began).withColumn("day", F.date_trunc("day", "time"))
    judged = _last_interval(known.unionByName(asked, allowMissingColumns=True))
    active = F.col("interval.until").isNull() | (F.col("__time") < F.col("interval.until"))
    hits = judged.where(F.col("__host").isNotNull() & F.col("interval").isNotNull() & active)
    hits = hits.groupBy("__host", "__time").agg(F.max(F.struct(F.length("domain"), "domain"))["domain"].alias("listed_domain"))
    return captures.join(hits, ["__host", "__time"], "left").drop("__host", "__time")

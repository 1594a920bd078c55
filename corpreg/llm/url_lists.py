"""Filtering captures by dated lists of domains, as the lists were when a page was fetched.

A list is a history: each entry adds a domain to it or takes it off at some time. Entries
become intervals during which a domain is listed, and every capture is joined with the
intervals of its host and of the domains above it that hold its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """The host of an address in lower case, without port; null if it has none."""
    found = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(found, F.lit(""))


def domains(name: Column) -> Column:
    """A host and the domains above it: ``a.b.c`` gives ``a.b.c``, ``b.c``, ``c``."""
    parts = F.split(name, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)),
                       lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals ``[since, until)`` from entries ``domain``, ``category``, ``changed``, ``listed``.

    An entry holds until the next one for its domain and category; the last has no end. Of
    entries at the same time the one that lists the domain wins. Entries with a null count not.
    """
    known = (entries.select(F.lower("domain").alias("domain"), "category", "changed", "listed")
             .dropna().groupBy("domain", "category", "changed")
             .agg(F.max("listed").alias("listed")))
    order = Window.partitionBy("domain", "category").orderBy("changed")
    return (known.withColumn("until", F.lead("changed").over(order)).where("listed")
            .select("domain", "category", F.col("changed").alias("since"), "until"))


def listed_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture's verdict: ``page_id``, ``fetched_at``, ``rejected``, ``categories``, ``rule``.

    ``categories`` are those that list the page's host or a domain above it at fetch time,
    sorted; ``rule`` is the most specific such domain. Hosts are judged once for each
    time at which their pages were fetched, so a popular host is no hot key. Captures
    without a host or fetch time are not rejected. Repeated rows are kept.
    """
    pages = captures.select("page_id", "fetched_at", host(F.col("url")).alias("host"))
    asked = pages.select("host", "fetched_at").dropna().distinct()
    spans = validity(entries)
    hits = (asked.withColumn("domain", F.explode(domains(F.col("host")))).join(spans, "domain")
            .where((F.col("fetched_at") >= F.col("since"))
                   & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))))
    judged = hits.groupBy("host", "fetched_at").agg(
        F.sort_array(F.collect_set("category")).alias("categories"),
        F.max_by("domain", F.length("domain")).alias("rule"))
    return (pages.join(judged, ["host", "fetched_at"], "left")
            .select("page_id", "fetched_at", F.col("rule").isNotNull().alias("rejected"),
                    F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
                    "rule"))

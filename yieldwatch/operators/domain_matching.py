"""Match ad-request domains to analytics sites that spell the same domain differently.

The ad server and the analytics service store domains as people typed them:
in upper case, with spaces, with ``www.``, or in punycode.  Each distinct
domain gets a normal form once, and equal normal forms are the same domain.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from yieldwatch.sources.registry import registered_domains


def _decoded(label: str) -> str:
    """The Unicode text of a punycode label; the label itself where it encodes none."""
    if not label.startswith("xn--"):
        return label
    try:
        text = label[4:].encode("ascii").decode("punycode")
        text.encode("utf-8")  # lone surrogates are no text
        return text
    except (UnicodeError, ValueError, OverflowError):
        return label


def normal_form(domain: str) -> str:
    """Trimmed, in lower case, punycode decoded, composed (NFC), without one leading ``www.``."""
    labels = domain.strip().lower().split(".")
    return unicodedata.normalize("NFC", ".".join(map(_decoded, labels))).removeprefix("www.")


@F.pandas_udf(StringType())
def _normal_forms(domains: pd.Series) -> pd.Series:
    return domains.map(normal_form)


def analytics_domain_map(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Each site's request domains with the analytics site they belong to.

    ``match`` is ``exact`` where the site list has the very string, ``alike``
    where only normal forms agree (the smallest such domain is taken), else
    ``none``; ``n_candidates`` counts the listed domains with that normal form.
    Null and empty request domains are left out.

    The normal form is worked out once per distinct domain, before any join.
    """
    pairs = requests.where(F.col("domain") != "").select("site_id", "domain").distinct()
    asked = pairs.select("domain").distinct().withColumn("form", _normal_forms("domain"))
    listed = registered_domains(registry).select(F.col("domain").alias("analytics_domain"))
    listed = listed.withColumn("form", _normal_forms("analytics_domain"))
    # The list's spellings of one domain; requests use few of them, so exact ones are joined apart.
    candidates = listed.groupBy("form").agg(F.count("*").alias("n_candidates"), F.min("analytics_domain").alias("alike"))
    exact = listed.select(F.col("analytics_domain").alias("domain"), F.lit(True).alias("listed"))
    matched = asked.join(candidates, "form", "left").join(exact, "domain", "left")
    found = F.when(F.col("listed"), F.col("domain")).otherwise(F.col("alike"))
    kind = F.when(F.col("listed"), "exact").when(F.col("alike").isNotNull(), "alike").otherwise("none")
    per_domain = matched.select("domain", found.alias("analytics_domain"), kind.alias("match"),
                                F.coalesce("n_candidates", F.lit(0).cast("bigint")).alias("n_candidates"))
    return pairs.join(per_domain, "domain").select("site_id", "domain", "analytics_domain", "match", "n_candidates")

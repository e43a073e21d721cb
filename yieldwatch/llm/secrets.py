"""Credentials in texts, and how widely each one is copied.

Three shapes are always findings: an assignment to a password-like name, a cloud access key id, and
a long hex string.  Longer tokens that mix upper case, lower case and digits are
only candidates.  Every found value is hashed and counted over the whole
corpus by distinct owners and repositories: a value that many owners share is a
documentation example, one that stays with its owner looks live.  Candidates
become findings when they look live.  Everything runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldwatch.llm.tables import keep, unused

# kind: pattern, group that holds the secret value, least length of that group
SHAPES = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"(AKIA[A-Z0-9]{12,})", 1, 16),
    "hex": (r"([0-9a-f]{32,})", 1, 32),
}
# A token of 20 or more characters with lower case, upper case and a digit.
CANDIDATE = r"([A-Za-z0-9_+-]{20,})"
MIXED = (r"[a-z]", r"[A-Z]", r"[0-9]")
# A value held by at least this many owners is an example that people copy.
EXAMPLE_OWNERS = 3

_SPAN = "struct<start:int,rank:int,end:int,kind:string,value:bigint>"


def _spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int, holding: tuple = ()) -> Column:
    """Leftmost matches that don't overlap, as spans in code points; their values match every pattern in ``holding``."""
    pieces, whole = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    rows = F.arrays_zip(pieces.alias("piece"), whole.alias("whole"), values.alias("value"))

    def add(state, row):
        start = state["at"] + F.length(row["piece"])
        end = start + F.length(row["whole"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        F.xxhash64(row["value"]).alias("value"))
        good = F.length(row["value"]) >= least
        for part in holding:
            good = good & F.rlike(row["value"], F.lit(part))
        return F.struct(F.coalesce(end, state["at"]).alias("at"),
                        F.when(good, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    empty = F.from_json(F.lit("[]"), f"array<{_SPAN}>")
    found = F.aggregate(rows, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add)["spans"]
    # Most texts have no match: one search settles them.
    return F.when(F.rlike(text, F.lit(pattern)), found).otherwise(empty)


def _text_of(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 repository_col: str | None = None, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Each document's findings: ``(doc_id, base, added)``, arrays of spans with an ``example`` flag.

    ``base`` holds the three fixed shapes, ``added`` the candidates that look
    live and lie outside them.  A span has ``start``, ``end`` (code points, end
    exclusive), ``kind``, the hash ``value`` and ``example``: true where at
    least ``example_owners`` owners hold the value.  Without ``repository_col`` each
    document is a repository of its own.  A null text is empty, null owners
    count as one owner, repeated rows count once each in the result and once in
    all for the frequencies; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = F.concat(*[_spans(text, k, i, *shape) for i, (k, shape) in enumerate(SHAPES.items())])
    loose = _spans(text, "owned", len(SHAPES), CANDIDATE, 1, 20, MIXED)
    found = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository_col or id_col).cast("string"), F.lit("")).alias("repository"),
        base.alias("base"), loose.alias("loose"),
    )
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    found = found.withColumn("loose", F.filter("loose", apart))
    found = keep(found.withColumn("row", F.monotonically_increasing_id()), "secrets")

    spans = found.where("size(base) + size(loose) > 0").select(
        "row", "owner", "repository", F.explode(F.concat("base", "loose")).alias("span"))
    # Distinct holders first: a value copied into a third of the corpus shrinks before it is counted.
    holders = spans.select(F.col("span.value").alias("value"), "owner", "repository").distinct()
    per_owner = holders.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    spread = per_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    judged = spans.withColumn("value", F.col("span.value")).join(spread, "value").select(
        "row", F.struct("span.start", "span.rank", "span.end", "span.kind", "value", "owners", "repositories",
                        (F.col("owners") >= example_owners).alias("example")).alias("span"))
    judged = judged.groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("spans"))
    kind = len(SHAPES)
    none = F.array().cast(judged.schema["spans"].dataType)
    spans = F.coalesce("spans", none)
    return found.select("row", "doc_id").join(judged, "row", "left").select(
        "doc_id", F.filter(spans, lambda s: s["rank"] < kind).alias("base"),
        F.filter(spans, lambda s: (s["rank"] == kind) & ~s["example"]).alias("added"))


def secret_digests(found: DataFrame) -> DataFrame:
    """Counts and span texts of :func:`find_secrets`, one row per document."""
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    every = F.concat("base", "added")
    return found.select("doc_id", *[count(k) for k in SHAPES], F.sha2(_text_of(F.col("base")), 256).alias("base_sha256"),
                        _text_of(every).alias("spans"), F.size("added").cast("long").alias("n_owned"),
                        F.size(F.filter(every, lambda s: s["example"])).cast("long").alias("n_examples"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]", id_col: str = "doc_id", text_col: str = "text",
                 **options) -> DataFrame:
    """``docs`` with every finding in the text replaced by ``mask``; columns and rows stay.

    Overlapping findings are masked as one.  Documents are matched by id, which
    must be unique; a null text stays null.
    """
    id_name, spans_name = unused(docs, "found_in"), unused(docs, "found_spans")
    spans = find_secrets(docs, id_col, text_col, **options).where("size(base) + size(added) > 0").select(
        F.col("doc_id").alias(id_name), F.array_sort(F.concat("base", "added")).alias(spans_name))
    text = F.col(text_col)

    def cut(state, span):
        start = F.greatest(span["start"], state["at"])
        fresh = span["start"] >= state["at"]
        out = F.when(fresh, F.concat(state["out"], F.substring(text, state["at"] + 1, start - state["at"]), F.lit(mask)))
        return F.struct(F.greatest(span["end"], state["at"]).alias("at"), out.otherwise(state["out"]).alias("out"))

    done = F.aggregate(spans_name, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                       lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    joined = docs.join(spans, F.col(id_col) == F.col(id_name), "left")
    return joined.withColumn(text_col, F.when(F.col(id_name).isNotNull(), done).otherwise(text)).select(docs.columns)

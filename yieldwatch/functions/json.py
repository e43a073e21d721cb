"""JSON expressions over stored response bodies, evaluated as Spark VARIANT values.

Parsing with ``try_parse_json`` tells a valid JSON object (even ``{}``) apart from
text that is not JSON at all (``oops``, an empty body, truncated output), which
``from_json`` cannot: it yields null for both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET = "struct<date:string,visitors:bigint>"


def parsed(body: Column) -> Column:
    """The body as a VARIANT, null when it is not valid JSON."""
    return F.try_parse_json(body)


def is_json_object(body: Column) -> Column:
    """Whether the body is a valid JSON object (``{...}``), whatever its keys."""
    return F.coalesce(
        parsed(body).isNotNull() & body.rlike(r"^\s*\{"),
        F.lit(False),
    )


def fetch_succeeded(status: Column, body: Column) -> Column:
    """A stats fetch succeeded: HTTP 200 and a JSON-object body."""
    return F.coalesce((status == 200) & is_json_object(body), F.lit(False))


def result_buckets(body: Column) -> Column:
    """The ``results`` array as ``array<struct<date: string, visitors: bigint>>``.

    Null when the body is not JSON or ``results`` is missing or not an array.
    ``date`` is the bucket's date text as given; ``visitors`` is null when
    absent.
    """
    items = F.try_variant_get(parsed(body), "$.results", "array<variant>")
    return F.transform(
        items,
        lambda item: F.struct(
            F.try_variant_get(item, "$.date", "string").alias("date"),
            F.try_variant_get(item, "$.visitors", "bigint").alias("visitors"),
        ),
    )


def json_string_field(item: Column, field: str) -> Column:
    """Field ``field`` of a VARIANT object when it is a JSON string, else null."""
    value = F.try_variant_get(item, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.try_variant_get(item, f"$.{field}", "string"))


def text_date(text: Column) -> Column:
    """The calendar date a text begins with in ``YYYY-MM-DD`` form, else null."""
    head = F.substring(text, 1, 10)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.try_to_date(head, "yyyy-MM-dd"))

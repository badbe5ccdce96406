"""The JSON-lines landing feed: validating, typing and quarantining raw lines.

A line is valid when it is one JSON object carrying ``reviewText`` and
``category`` as JSON strings (keys are case-sensitive). Bad lines get the
first reason that applies:

- ``blank``: empty or white space only;
- ``not_json``: not exactly one JSON object (truncated, single-quoted, an
  array, a bare value, ...);
- ``missing_text``: ``reviewText`` absent, null or not a string;
- ``missing_category``: ``category`` absent, null or not a string.

Parsing uses Spark's variant type, so every line is parsed once on the
executors and fields are read with their JSON type intact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRING_FIELDS = ("reviewerID", "asin", "reviewerName", "reviewText", "summary", "reviewTime", "category")
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

RECORD_COLUMNS = (
    "reviewerID", "asin", "reviewerName", "reviewText", "overall", "summary",
    "unixReviewTime", "reviewTime", "category",
)


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _type(v: Column, name: str) -> Column:
    return F.schema_of_variant(_field(v, name))


def string_field(v: Column, name: str) -> Column:
    """The field as a string when it is a JSON string, else null (escapes decoded)."""
    return F.when(_type(v, name) == "STRING", F.variant_get(v, f"$.{name}", "string"))


def integer_field(v: Column, name: str) -> Column:
    """A JSON integer, or a string of decimal digits read as that number; else null."""
    kind = _type(v, name)
    text = F.variant_get(v, f"$.{name}", "string")
    return (
        F.when(kind.isin(*INTEGER_TYPES), F.variant_get(v, f"$.{name}", "bigint"))
        .when((kind == "STRING") & text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))
    )


def number_field(v: Column, name: str) -> Column:
    """Any JSON number as a double; else null."""
    kind = _type(v, name)
    numeric = kind.isin(*INTEGER_TYPES, "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")
    return F.when(numeric, F.variant_get(v, f"$.{name}", "double"))


def parsed_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_v`` (the parsed line) and ``reason`` (null for a valid line)."""
    # The parser stops after the first value. In an array, followed by a hash of itself, a line that holds
    # anything beside one value puts the hash out of its place or breaks the array.
    mark = F.xxhash64(line)
    framed = F.try_parse_json(F.concat(F.lit("["), F.col(line), F.lit(","), mark.cast("string"), F.lit("]")))
    alone = F.coalesce(F.try_variant_get(framed, "$[1]", "bigint") == mark, F.lit(False))
    with_v = lines.withColumn("_v", F.when(alone, F.try_variant_get(framed, "$[0]", "variant")))
    v = F.col("_v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))
    reason = (
        F.when(F.col(line).rlike(r"(?U)^\s*$"), F.lit("blank"))
        .when(~is_object, F.lit("not_json"))
        .when(F.coalesce(_type(v, "reviewText") != "STRING", F.lit(True)), F.lit("missing_text"))
        .when(F.coalesce(_type(v, "category") != "STRING", F.lit(True)), F.lit("missing_category"))
    )
    return with_v.withColumn("reason", reason)


def typed_records(parsed: DataFrame, keep: tuple[str, ...] = ("source_file", "line_no", "ingested_at")) -> DataFrame:
    """Valid lines as review records with the review table's types."""
    v = F.col("_v")
    fields = {name: string_field(v, name) for name in STRING_FIELDS}
    fields["overall"] = number_field(v, "overall")
    fields["unixReviewTime"] = integer_field(v, "unixReviewTime")
    return parsed.where(F.col("reason").isNull()).select(*keep, *[fields[c].alias(c) for c in RECORD_COLUMNS])


def quarantine(parsed: DataFrame, keep: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Bad lines verbatim with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "line", "reason")


class BadLineError(ValueError):
    """A feed line failed validation in a strict scan."""


def strict_records(parsed: DataFrame) -> DataFrame:
    """All lines as records, after checking that none is bad; raises :class:`BadLineError` otherwise.

    Every line is validated in one distributed pass before any record is
    returned; the first bad line found is named in the error.
    """
    bad = parsed.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason").limit(1).collect()
    if bad:
        first = bad[0]
        raise BadLineError(f"bad feed line {first.source_file}:{first.line_no}: {first.reason}")
    return typed_records(parsed, ("source_file", "line_no")).select(
        "source_file", "line_no", "reviewerID", "asin", "unixReviewTime", "reviewText", "category"
    )

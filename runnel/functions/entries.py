"""Rendering a list of scored entries as one ranked text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_decimal(value: Column) -> Column:
    """The shortest decimal that reads back as ``value``, without an exponent.

    Spark writes doubles from 10^7 up and under 10^-3 as digits and a power of
    ten; the decimal point is moved by that power here. Some Java versions write
    a few doubles with more digits than they need (1e23), so for those, rounded
    digits are taken if they read back as the same value."""
    written = value.cast("string")

    def rounded(places: int) -> Column:
        text = F.regexp_replace(F.upper(F.format_string(f"%.{places}e", value)),
                                r"(\.\d+?)0*E\+?(-?)0*(\d)", "$1E$2$3")
        return F.when(text.cast("double") == value, text)

    text = F.when((F.length(written) > 18) & F.contains(written, F.lit("E")),
                  F.coalesce(rounded(14), rounded(15), rounded(16), written)).otherwise(written)
    sign = F.regexp_extract(text, r"^(-?)", 1)
    whole, part = F.regexp_extract(text, r"^-?(\d)\.", 1), F.regexp_extract(text, r"\.(\d+)E", 1)
    part = F.when(part == "0", F.lit("")).otherwise(part)
    power = F.regexp_extract(text, r"E(-?\d+)$", 1).cast("int")
    digits = F.concat(whole, part)
    padded = F.rpad(digits, F.greatest(power + 1, F.length(digits)), F.lit("0"))
    large = F.concat(F.substring(padded, F.lit(1), power + 1), F.lit("."),
                     F.when(F.length(digits) > power + 1, F.substring(digits, power + 2, F.length(digits)))
                     .otherwise("0"))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(F.contains(text, F.lit("E")),
                  F.concat(sign, F.when(power > 0, large).otherwise(small))).otherwise(text)


def rank_entries(entries: Column | str, sep: str = ",") -> Column:
    """``array<struct<key, value>>`` to ``"key1value1,key2value2"``.

    Entries with a null value are skipped; the rest are ordered by value,
    highest first, with equal values kept in list order; each renders as the
    key followed by the value's shortest round-trip decimal (``4.0``,
    ``12.3``); a rendering that already appeared is dropped. A null or empty
    list gives an empty text. All of it runs as JVM array functions.
    """
    col = F.col(entries) if isinstance(entries, str) else entries
    indexed = F.transform(F.coalesce(col, F.array()),
                          lambda e, i: F.struct(e["key"].alias("k"),
                                                e["value"].alias("v"), i.alias("i")))
    scored = F.filter(indexed, lambda e: e["v"].isNotNull())
    ordered = F.array_sort(scored, lambda a, b: (
        F.when(a["v"] > b["v"], -1).when(a["v"] < b["v"], 1)
        .when(a["i"] < b["i"], -1).when(a["i"] > b["i"], 1).otherwise(0)))
    rendered = F.transform(ordered, lambda e: F.concat(
        F.coalesce(e["k"], F.lit("null")), plain_decimal(e["v"])))
    return F.array_join(F.array_distinct(rendered), sep)

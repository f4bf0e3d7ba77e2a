"""Search labels and positional tokens of addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def address_label(street: Column, number: Column, letter: Column, suffix: Column, town: Column) -> Column:
    """'street number letter-suffix town'; NULL if street, number or town is NULL.

    Letter and suffix are joined by one space and trimmed, so with neither
    there are two spaces before the town.
    """
    tail = F.trim(F.concat(F.coalesce(letter, F.lit("")), F.lit(" "), F.coalesce(suffix, F.lit(""))))
    return F.concat(street, F.lit(" "), number.cast("string"), F.lit(" "), tail, F.lit(" "), town)


def words(text: Column) -> Column:
    """Lower-cased tokens of ``text`` in order of appearance."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def positional_tokens(text: Column) -> Column:
    """array<struct<token, positions>>: each distinct token (sorted) with its
    1-based positions, ascending.  NULL text gives NULL."""
    def build(ws):
        distinct = F.array_sort(F.array_distinct(ws))
        return F.transform(distinct, lambda tok: F.struct(
            tok.alias("token"),
            F.filter(F.transform(ws, lambda w, i: F.when(w == tok, i + 1)), lambda p: p.isNotNull())
            .alias("positions"),
        ))

    # Bind the word list once so the regex expression is not copied.
    return F.element_at(F.transform(F.array(words(text)), build), 1)

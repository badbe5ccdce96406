"""Word tokens of review text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters and ASCII digits; everything else
# (white space, punctuation, apostrophes, underscores, combining marks,
# non-ASCII digits, symbols) separates tokens.
TOKEN_PATTERN = r"[\p{L}0-9]+"


def word_tokens(text: Column | str) -> Column:
    """Lower-cased word tokens of ``text`` in text order, repeats kept.

    Lower-casing follows full Unicode rules (final sigma, dotted capital I),
    so it runs before tokenizing. A null text gives an empty array.
    """
    text = F.col(text) if isinstance(text, str) else text
    lowered = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(TOKEN_PATTERN), 0)


def without_words(tokens: Column | str, words: list[str]) -> Column:
    """``tokens`` minus every element equal to one of ``words``; order and repeats kept.

    The membership test compiles to a hash-set lookup, so a long list costs
    one probe per token.
    """
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(words))


def _term_runs(tokens: Column | str, element) -> Column:
    """One ``element(pairs, start, length)`` per distinct token of the row; null for an empty array.

    The tokens are paired with their positions and sorted, so equal terms
    form runs of ``pairs``, each in position order.
    Each intermediate array is bound to a lambda variable through a
    one-element ``transform``, so it is computed once per row rather than
    once per element access. The work stays inside the row: counting terms
    needs no shuffle.
    """
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    pairs = F.sort_array(F.transform(tokens, lambda t, i: F.struct(t.alias("term"), i.alias("pos"))))

    def per_sorted(srt: Column) -> Column:
        n = F.size(srt)
        starts = F.filter(
            F.sequence(F.lit(0), n - 1),
            lambda i: (i == 0) | (srt[i]["term"] != srt[F.greatest(i - 1, F.lit(0))]["term"]),
        )

        def per_starts(st: Column) -> Column:
            return F.transform(st, lambda s, j: element(srt, s, F.coalesce(F.try_element_at(st, j + 2), n) - s))

        return F.transform(F.array(starts), per_starts)[0]

    return F.when(F.size(tokens) > 0, F.transform(F.array(pairs), per_sorted)[0])


def term_stats(tokens: Column | str) -> Column:
    """``array<struct<term, tf, first_pos>>``: each distinct token of the row with its count
    and 0-based first position; null for an empty array."""
    return _term_runs(tokens, lambda pairs, start, length: F.struct(
        pairs[start]["term"].alias("term"), length.cast("long").alias("tf"), pairs[start]["pos"].alias("first_pos")))


def term_positions(tokens: Column | str) -> Column:
    """``array<struct<term, positions>>``: each distinct token of the row with its 0-based positions,
    ascending; null for an empty array."""
    return _term_runs(tokens, lambda pairs, start, length: F.struct(
        pairs[start]["term"].alias("term"), F.slice(pairs, start + 1, length)["pos"].alias("positions")))

"""Document fingerprints from closed syncmers over words.

A run of five words is an anchor if the smallest hash of the word pairs inside it belongs to
its first or its last pair. This depends on the five words alone, so equal passages have equal
anchors wherever they stand, about every second word. Anchors with positions align passages;
the smallest anchors of a text are its fingerprint, from which the likeness of two texts can
be told.

Everything here is a column expression of built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

SIZE = 128


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Use a value several times in ``body`` while it is worked out once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _from(values: Column, first: int) -> Column:
    return F.slice(values, F.lit(first), F.size(values))


def _anchored(text: Column, keep: Callable[[Column, Column], Column]) -> Column:
    """``keep(hash, position)`` for every anchor of a text, in its order."""
    clean = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "")
    words = F.filter(F.split(clean, r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def pairs(words):
        return F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))), _from(words, 2), lambda a, b: F.xxhash64(a, b))

    def chosen(pair):
        runs = F.arrays_zip(pair.alias("a"), _from(pair, 2).alias("b"), _from(pair, 3).alias("c"), _from(pair, 4).alias("d"))
        runs = F.slice(runs, F.lit(1), F.greatest(F.size(pair) - 3, F.lit(0)))
        edge = lambda r: F.least(r["a"], r["d"]) <= F.least(r["b"], r["c"])
        return F.filter(F.transform(runs, lambda r, k: F.when(edge(r), keep(F.xxhash64(r["a"], r["c"], r["d"]), k))), F.isnotnull)

    def anchors(words):
        whole = F.array(keep(F.xxhash64(F.array_join(words, " ")), F.lit(0)))
        none = F.slice(whole, F.lit(1), F.lit(0))
        found = F.when(F.size(words) >= 5, _let(pairs(words), chosen)).otherwise(none)
        return _let(found, lambda found: F.when((F.size(found) > 0) | (F.size(words) == 0), found).otherwise(whole))

    return _let(words, anchors)


def anchors(text: Column) -> Column:
    """The anchors of a text: an array of (hash, position of the first word, from 0).

    Letters count as lower case and words end at white space. A text of one to four words is one
    anchor, and so is one of five or six whose runs are no anchors; null and blank texts have none.
    """
    return _anchored(text, lambda h, k: F.struct(h.alias("hash"), k.alias("position")))


def fingerprint(text: Column) -> Column:
    """The 128 smallest distinct 32-bit anchors of a text, in order (all, if there are fewer)."""
    short = _anchored(text, lambda h, k: F.shiftrightunsigned(h, 32))
    return F.slice(F.sort_array(F.array_distinct(short)), F.lit(1), F.lit(SIZE))


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal text, eight digits for each anchor."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard likeness (0 to 1) of the anchors of two texts from their fingerprints.

    Of the smallest anchors of both texts together, it is the share that both have. Two texts
    without anchors are alike.
    """
    lowest = F.slice(F.sort_array(F.array_union(a, b)), F.lit(1), F.lit(SIZE))
    both = F.size(F.array_intersect(F.array_intersect(a, b), lowest))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(both / F.greatest(F.size(lowest), F.lit(1)))

"""Joins with the naming rules of data-frame merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def merge_suffixed(left: DataFrame, right: DataFrame, on: Sequence[str],
                   suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Inner equi-join on ``on``, renaming clashing columns with suffixes.

    A column other than the keys that exists on both sides becomes
    ``name_x`` on the left and ``name_y`` on the right.  The output holds the
    keys, the left columns in order, then the right ones.  A null key matches
    nothing.
    """
    on = list(on)
    shared = (set(left.columns) & set(right.columns)) - set(on)
    lnames = [c + suffixes[0] if c in shared else c for c in left.columns if c not in on]
    rnames = [c + suffixes[1] if c in shared else c for c in right.columns if c not in on]
    lsel = left.select(*on, *[left[c].alias(n) for c, n in
                              zip([c for c in left.columns if c not in on], lnames)])
    rsel = right.select(*on, *[right[c].alias(n) for c, n in
                               zip([c for c in right.columns if c not in on], rnames)])
    return lsel.join(rsel, on, "inner").select(*on, *lnames, *rnames)

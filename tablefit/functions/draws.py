"""Repeatable uniform draws from a seed and a row key.

``F.rand(seed)`` depends on how rows are partitioned, so a rerun on a
different cluster would split rows differently.  A draw here is a pure
function of ``(seed, key)``: the first 13 hex digits of ``md5("seed:key")``
read as an integer and divided by 2**52, which lies in [0, 1).  Any engine
with md5 can recompute it, and executor loss cannot change it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2 ** 52)


def uniform_draw(seed: int, *keys: Column | str) -> Column:
    """A uniform [0, 1) draw per row, fixed by ``seed`` and the key columns."""
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(k).cast("string") if isinstance(k, str)
                                              else k.cast("string"), F.lit("␀"))
                                  for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(_SCALE)


def uniform_draw_py(seed: int, *keys: object) -> float:
    """The same draw computed in plain Python, for checks."""
    text = ":".join([str(seed)] + ["␀" if k is None else str(k) for k in keys])
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:13], 16) / _SCALE

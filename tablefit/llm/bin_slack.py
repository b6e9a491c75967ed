"""Pack counted lengths into as few bins as possible by minimum bin slack."""

from __future__ import annotations

from collections.abc import Iterator


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths that fills ``room`` best: length -> how many.

    Bit ``s`` of an integer says whether some combination sums to ``s``.  Lengths
    are added from long to short, each in powers of two up to its count, so the
    combination that is read back prefers long pieces and leaves short ones, which
    fit anywhere, for later bins.
    """
    within = (1 << room + 1) - 1
    sums, steps = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, some = min(counts[length], room // length), 1
        while left and not sums >> room:
            some = min(some, left)
            steps.append((length, some, sums))
            sums = (sums | sums << some * length) & within
            left, some = left - some, 2 * some
        if sums >> room:
            break
    at, taken = sums.bit_length() - 1, {}
    for length, some, before in reversed(steps):
        if not before >> at & 1:
            taken[length] = taken.get(length, 0) + some
            at -= some * length
    return taken


def pack_counts(counts: dict[int, int], size: int) -> Iterator[tuple[int, dict[int, int]]]:
    """Bins of ``size`` for ``counts[n]`` pieces of each length ``n``: ``(how many, filling)``.

    Each bin takes the longest piece left and the fullest combination beside it.
    The same filling is repeated while the counts allow, so the work depends on the
    number of lengths, not of pieces.
    """
    left = {n: c for n, c in counts.items() if c}
    if any(not 0 < n <= size for n in left):
        raise ValueError(f"lengths must lie between 1 and {size}")
    while left:
        longest = max(left)
        beside = {n: c - (n == longest) for n, c in left.items() if c > (n == longest)}
        filling = fullest(beside, size - longest)
        filling[longest] = filling.get(longest, 0) + 1
        times = min(left[n] // used for n, used in filling.items())
        for n, used in filling.items():
            left[n] -= times * used
            if not left[n]:
                del left[n]
        yield times, filling

"""Fingerprint documents by closed syncmers of their bytes, with Spark's own functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.columns import let

#: Bytes in an anchor. Its inner substrings are single bytes.
ANCHOR_BYTES = 16

# A sketch holds an anchor as one long: 31 bits of hash, one bit left free for comparisons,
# and 31 bits of place. Longs are sorted and compared without unpacking.
_FREE_BIT = 1 << 31


#: Bytes from the smallest to the largest, by their last hexadecimal digit; 0 is larger than all of
#: these. Small groups come first, as one smallest byte in a run is likeliest if few bytes are small.
_ORDER = ((15, 16), (12, 15), (6, 12), (1, 6))


def _byte_class(end: int, start: int = 0) -> str:
    """Regex class of the bytes whose last hexadecimal digit is from ``start`` to before ``end``."""
    return "[" + "".join(f"\\x{high:x}{low:x}" for high in range(16) for low in range(start, end)) + "]"


def syncmer_patterns(size: int = ANCHOR_BYTES) -> tuple[str, str]:
    """Regexes that capture each run of ``size`` bytes whose one smallest byte stands first, or last.

    Each looks for the smallest byte and only then at the bytes after or before it. Of several equal
    smallest bytes the first counts, unless they end in F, which would make anchors too dense. So
    texts that repeat few characters, such as tables of numbers, have anchors too.
    """
    levels = [(_byte_class(end, start), f"{_byte_class(start)}{{{size - 1}}}") for start, end in _ORDER]
    ahead = [levels[0][1], *(f"{_byte_class(end)}{{{size - 1}}}" for _, end in _ORDER[1:])]
    first = "|".join(f"{smallest}(?={others})" for (smallest, _), others in zip(levels, ahead))
    last = "|".join(f"{smallest}(?<={larger}{smallest})" for smallest, larger in levels)
    return f"(?s)(?:{first})(?<=(?=(.{{{size}}})).)", f"(?s)(?:{last})(?<=(.{{{size}}}))"


def closed_syncmers(text: Column) -> tuple[Column, Column]:
    """The anchors of a text whose smallest byte stands first, and those where it stands last.

    Both are arrays in the order of the text, of strings with one character for each byte of UTF-8.
    Whether a run of bytes is an anchor depends on nothing outside the run, so an edit changes only
    the anchors that it touches.
    """
    data = F.decode(F.encode(text, "UTF-8"), "ISO-8859-1")
    first, last = (F.regexp_extract_all(data, F.lit(pattern), F.lit(1)) for pattern in syncmer_patterns())
    return first, last


def anchor_sketch(text: Column) -> Column:
    """All anchors of a text, each as one long of its hash and its place among those of its kind.

    A text too short for an anchor, or by chance without one, has the hash of the whole text
    instead; null counts as empty. Equal texts have equal sketches.
    """

    def packed(part: Column, place: Column) -> Column:
        return F.shiftleft(F.xxhash64(part).bitwiseAND(F.lit(_FREE_BIT - 1)), 32) + place

    def sketch(text: Column) -> Column:
        anchors = F.concat(*(F.transform(found, packed) for found in closed_syncmers(text)))
        return let(anchors, lambda found: F.when(F.size(found) > 0, found).otherwise(F.array(packed(text, F.lit(0)))))

    return let(F.coalesce(text, F.lit("")), sketch)


def fingerprint(sketch: Column) -> Column:
    """A sketch as text: the hashes of its anchors, eight hexadecimal digits each."""
    return F.array_join(F.transform(sketch, lambda anchor: F.lpad(F.hex(F.shiftright(anchor, 32)), 8, "0")), "")


def likeness(one: Column, other: Column, reach: float = 0.5) -> Column:
    """Share of anchors that two sketches have in common at like places, from 0 to 1.

    Twice the matched anchors over the anchors of both. An anchor that repeats is matched as often
    as both texts hold it. Anchors match only if their first places in the two sketches are at most
    ``reach`` times the longer sketch apart. One sort brings equal anchors together, so the work
    hardly grows faster than the texts.
    """

    def matched(anchors: Column) -> Column:
        def key(i: Column) -> Column:
            return F.shiftright(F.get(anchors, i), 31)  # the hash, and in the last bit which text it is from

        def place(i: Column) -> Column:
            return F.get(anchors, i).bitwiseAND(F.lit(_FREE_BIT - 1))

        def shared(starts: Column) -> Column:
            def copies(start: Column, i: Column) -> Column:
                after = F.get(starts, i + 1)
                end = F.coalesce(F.get(starts, i + 2), F.size(anchors))
                both = (key(start) % 2 == 0) & (key(after) == key(start) + 1)
                near = F.abs(place(start) - place(after)) <= reach * F.greatest(F.size(one), F.size(other))
                return F.when(both & near, F.least(after - start, end - after)).otherwise(0)

            return F.aggregate(F.transform(starts, copies), F.lit(0), lambda total, n: total + n)

        places = F.sequence(F.lit(0), F.size(anchors) - 1)
        return let(F.filter(places, lambda i: (i == 0) | (key(i) != key(i - 1))), shared)

    together = F.sort_array(F.concat(one, F.transform(other, lambda anchor: anchor + F.lit(_FREE_BIT))))
    return F.when(one == other, 1.0).otherwise(2 * let(together, matched) / (F.size(one) + F.size(other)))

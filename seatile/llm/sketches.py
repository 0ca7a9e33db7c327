"""Fingerprints of documents that tell which paragraphs changed: invertible Bloom lookup sketches.

A text is cut into paragraphs: its lines, long ones in pieces of 96 characters. Each paragraph's 40-bit digest is added
to one cell in each third of a sketch; a cell keeps the sum of its digests. Subtracting the sketches of two versions
cancels what they share. What is left is peeled: a cell that holds a single digest gives it away, and taking that
digest out of its other cells frees more. That a digest hashes to the very cell it was found in is the cell's check.

A fingerprint is a sketch without its empty cells, written as text, so it grows with its document. All steps are
column expressions on one row.

Odd rows: null and empty texts have no paragraphs; two such texts have likeness 1. A paragraph that
occurs several times in a text counts once. Rows don't affect each other, so repeated rows and ids do no harm.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PARAGRAPH = r"[^\n]{1,96}\n*|\n+"
# Cells in a third of a fingerprint. Peeling works up to about twice as many changed paragraphs.
CELLS = 1 << 20
# Sizes tried in turn to find changed paragraphs: most versions differ in few.
SIZES = (1 << 12, CELLS)
# The more changes a sketch holds, the more rounds peeling takes; once all is found, rounds cost nothing.
PEELING_ROUNDS = 12
# An entry of a sketch is one number: the cell above these bits, the sum of digests, cut to them, below.
_DIGEST_BITS = 40
_DIGEST = (1 << _DIGEST_BITS) - 1


def paragraph_digests(text: Column) -> Column:
    """Distinct 40-bit digests of the paragraphs of ``text``."""
    paragraphs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(paragraphs, lambda p: F.shiftrightunsigned(F.xxhash64(p), 64 - _DIGEST_BITS)))


def fingerprint(text: Column, cells: int = CELLS) -> Column:
    """The sketch of ``text`` as JSON: how many paragraphs it has, then a number for each cell in use."""

    def written(digests: Column) -> Column:
        return F.to_json(F.concat(F.array(F.size(digests).cast("long")), _sketch(digests, cells)))

    return _let(paragraph_digests(text), written)


def likeness(one: Column, other: Column, cells: int = CELLS) -> Column:
    """Share of paragraphs that two texts have in common (0 to 1), from their fingerprints alone.

    Should peeling get stuck, what is left counts by its cells.
    """

    def share(both: Column) -> Column:
        n = both[0][0] + both[1][0]
        one, other = (F.slice(both[k], 2, F.size(both[k])) for k in (0, 1))

        def alike(peeled: Column) -> Column:
            changes = F.size(peeled["found"]) + F.ceil(F.size(peeled["cells"]) / 3)
            return F.greatest(F.lit(0.0), (n - changes) / (n + changes))

        return F.when(n == 0, F.lit(1.0)).otherwise(_let(_peeled(_difference(one, other), cells), alike))

    return F.when(one == other, F.lit(1.0)).otherwise(
        _let(F.array(*(F.from_json(x, "array<bigint>") for x in (one, other))), share)
    )


def changed_paragraphs(old: Column, new: Column, sizes: tuple[int, ...] = SIZES) -> Column:
    """Digests of paragraphs in only one of two texts: a struct of the arrays ``removed`` and ``added``.

    Where a sketch can't be peeled to the end, the next larger of ``sizes`` is tried. NULL if all are too small.
    """

    def attempt(cells: int) -> Column:
        def sides(both: Column) -> Column:
            found = both["peeled"]["found"]
            removed = F.filter(found, lambda d: d > 0)
            added = F.transform(F.filter(found, lambda d: d < 0), lambda d: -d)
            # In small sketches a sum may look like a digest by chance, but then the totals differ.
            in_first = F.filter(both["sketch"], lambda x: _cell(x) < cells)
            complete = (F.size(both["peeled"]["cells"]) == 0) & (_total(found) == _total(in_first))
            return F.when(complete, F.struct(removed.alias("removed"), added.alias("added")))

        one, other = (_sketch(paragraph_digests(text), cells) for text in (old, new))
        return _let(
            _let(_difference(one, other), lambda d: F.struct(d.alias("sketch"), _peeled(d, cells).alias("peeled"))), sides
        )

    return F.coalesce(*map(attempt, sizes))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _cell(entry: Column) -> Column:
    return F.shiftright(entry, _DIGEST_BITS)


def _sum(entry: Column) -> Column:
    return entry.bitwiseAND(F.lit(_DIGEST))


def _total(entries: Column) -> Column:
    return F.aggregate(entries, F.lit(0).cast("long"), lambda total, x: _sum(total + x))


def _entry(cell: Column, total: Column) -> Column:
    return F.shiftleft(cell, _DIGEST_BITS) + _sum(total)


def _place(digest: Column, third: Column, cells: int) -> Column:
    """The digest's cell in one third of a sketch."""
    return F.pmod(F.xxhash64(digest, third), F.lit(cells).cast("long")) + third * cells


def _entries(signed: Column, cells: int) -> Column:
    """What digests add to a sketch, or take from it where they are negative."""
    thirds = [F.lit(k).cast("long") for k in range(3)]
    return F.flatten(F.transform(signed, lambda d: F.array(*(_entry(_place(F.abs(d), k, cells), d) for k in thirds))))


def _sketch(digests: Column, cells: int) -> Column:
    return _added_up(_entries(digests, cells))


def _added_up(entries: Column) -> Column:
    """One entry for each cell, in order, without cells that come to nothing."""

    def by_cell(e: Column) -> Column:
        starts = F.filter(F.transform(e, lambda x, k: F.when((k == 0) | (_cell(x) != _cell(F.get(e, k - 1))), k)), F.isnotnull)

        def totals(first: Column) -> Column:
            def total(start: Column, k: Column) -> Column:
                run = F.slice(e, start + 1, F.coalesce(F.get(first, k + 1), F.size(e)) - start)
                return _entry(_cell(e[start]), _total(run))

            return F.transform(first, total)

        # Mostly no two entries share a cell.
        cells_in_use = F.size(F.array_distinct(F.transform(e, _cell)))
        return F.when(cells_in_use == F.size(e), e).otherwise(_let(starts, totals))

    return F.filter(_let(F.array_sort(entries), by_cell), lambda x: _sum(x) != 0)


def _difference(one: Column, other: Column) -> Column:
    """The first sketch less the second; cells that are equal in both cancel at once."""
    taken = F.transform(F.array_except(other, one), lambda x: _entry(_cell(x), -_sum(x)))
    return _added_up(F.concat(F.array_except(one, other), taken))


def _peeled(sketch: Column, cells: int) -> Column:
    """Struct of the digests ``found`` in a sketch, negative if taken from it, and the ``cells`` left unresolved."""

    def single(entry: Column) -> Column:
        """The digest that is alone in a cell, else NULL."""
        cell, added, taken = _cell(entry), _sum(entry), _sum(-_sum(entry))
        third = F.floor(cell / cells)
        return F.when(_place(added, third, cells) == cell, added).when(_place(taken, third, cells) == cell, -taken)

    def again(state: Column, _: Column) -> Column:
        def resolved(singles: Column) -> Column:
            new = F.array_distinct(F.filter(singles, F.isnotnull))
            rest = F.filter(state["cells"], lambda x, k: F.isnull(F.get(singles, k)))
            return _let(F.struct(new.alias("new"), rest.alias("rest")), without)

        def without(now: Column) -> Column:
            def less(held: Column) -> Column:
                shared = F.filter(_entries(F.transform(now["new"], lambda d: -d), cells), lambda x: F.array_contains(held, _cell(x)))
                return _added_up(F.concat(now["rest"], shared))

            left = F.when(F.size(now["rest"]) == 0, now["rest"]).otherwise(_let(F.transform(now["rest"], _cell), less))
            return F.struct(left.alias("cells"), F.concat(state["found"], now["new"]).alias("found"))

        return F.when(F.size(state["cells"]) == 0, state).otherwise(_let(F.transform(state["cells"], single), resolved))

    start = F.struct(sketch.alias("cells"), F.array().cast("array<bigint>").alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(PEELING_ROUNDS)), start, again)

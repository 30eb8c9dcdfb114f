"""Document fingerprints that tell how much two versions differ.

A fingerprint is an invertible Bloom lookup table over the digests of a text's
paragraphs. Each digest is added to three cells; a cell holds a count, the
exclusive or of its digests and that of their checksums. Subtracting the cells
of two versions leaves only digests that one of them lacks. A cell with a
single digest gives it away; taking that digest out of its other cells frees
the next ones, until all are known.

If too many digests differ for the cells, they are spread over four tables by
hash, and again where one of these is still too full, until everything is
recovered. So the work grows with the text, and the result is exact.

Everything is a Spark SQL expression on one row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Cells for each of the three hashes.
WIDTH = 4
CELLS = 3 * WIDTH
#: Digests of both versions together for which a table is tried before spreading them.
MOST = 24
#: Peeling a table that needs more rounds counts as failed.
ROUNDS = 5

#: A paragraph: sentences of a line with at least 60 characters together, or a long stretch without a sentence end.
PARAGRAPH = r"[^\n]{60,200}?[.!?](?=\s|$)|[^\n]{1,200}"


def paragraph_digests(text: Column | str) -> Column:
    """The distinct 64-bit digests of a text's paragraphs; none for a null or empty text."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(found, lambda p: F.xxhash64(p)))


def _let(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` for ``value``, which is then computed once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _item(digest: str, sign: str) -> str:
    """A signed digest with its checksum and its cells as bits."""
    cell = lambda i: f"shiftleft(1, (shiftright(b, {i * 8}) & {WIDTH - 1}) + {i * WIDTH})"
    return _let("b", f"hash({digest}, 1)", f"named_struct('s', {sign}, 'd', {digest}, 'c', hash({digest}), 'b', {cell(0)} | {cell(1)} | {cell(2)})")


def _changed(start: str, items: str, cell: str, sign: str) -> str:
    """Cell ``start`` after adding or subtracting those of ``items`` that belong to it."""
    return (
        f"aggregate(filter({items}, x -> getbit(x.b, {cell}) = 1), {start}, "
        f"(a, x) -> named_struct('n', a.n {sign} x.s, 'd', a.d ^ x.d, 'c', a.c ^ x.c))"
    )


def _table(items: str) -> str:
    """The cells of an array of items."""
    empty = "named_struct('n', 0, 'd', 0L, 'c', 0)"
    return f"transform(sequence(0, {CELLS - 1}), q -> {_changed(empty, items, 'q', '+')})"


def _peeled(table: str) -> str:
    """Number of digests recovered from a table of differences, or null if some remain."""
    single = f"array_distinct(transform(filter(z.t, e -> abs(e.n) = 1 AND e.c = hash(e.d)), e -> {_item('e.d', 'e.n')}))"
    taken = f"named_struct('t', transform(z.t, (e, q) -> {_changed('e', 'g', 'q', '-')}), 'm', z.m + size(g))"
    return (
        f"aggregate(sequence(1, {ROUNDS}), named_struct('t', {table}, 'm', 0), (z, r) -> {_let('g', single, f'IF(size(g) = 0, z, {taken})')}, "
        "z -> IF(exists(z.t, e -> e.n <> 0 OR e.d <> 0), CAST(NULL AS INT), z.m))"
    )


def fingerprint(digests: str) -> Column:
    """The table of a text's digests (a column name) as a string of hexadecimal digits."""
    items = f"transform({digests}, d -> {_item('d', '1')})"
    cell = "concat(lpad(hex(e.n), 4, '0'), lpad(hex(e.d), 16, '0'), right(lpad(hex(e.c), 8, '0'), 8))"
    return F.expr(_let("v", items, f"array_join(transform({_table('v')}, e -> {cell}), '')"))


def likeness(one: str, other: str) -> Column:
    """Jaccard similarity of the paragraphs of two texts, from the differences of their tables.

    Takes the names of two columns of digests. Two texts without paragraphs
    are alike.
    """
    signed = f"concat(transform({one}, d -> {_item('d', '1')}), transform({other}, d -> {_item('d', '-1')}))"
    tried = f"transform(w.open, v -> named_struct('v', v, 'm', IF(size(v) > {MOST}, CAST(NULL AS INT), {_peeled(_table('v'))})))"
    # Two more bits of the digests choose among four tables.
    spread = "transform(sequence(0, 3), i -> filter(o.v, x -> (shiftright(x.d, 2 * u) & 3) = i))"
    following = (
        f"named_struct('open', filter(flatten(transform(filter(h, o -> o.m IS NULL), o -> {spread})), v -> size(v) > 0), "
        "'m', aggregate(h, w.m, (m, o) -> m + coalesce(o.m, 0)))"
    )
    differing = f"aggregate(sequence(0, 31), named_struct('open', array({signed}), 'm', 0), (w, u) -> IF(size(w.open) = 0, w, {_let('h', tried, following)}), w -> w.m)"
    both = f"(size({one}) + size({other}))"
    return F.expr(_let("y", differing, f"IF({both} = 0, 1D, double({both} - y) / ({both} + y))"))

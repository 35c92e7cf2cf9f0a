"""Small fingerprints of documents from which the paragraphs that differ between two of them can be read.

A text is the set of its paragraphs' digests: passages up to a sentence or line
end, or of ``LONGEST`` characters.  Its sketch has 24 cells in three tables; each
digest is added, by exclusive or, to one cell of each table.  Subtracting two
sketches removes what both texts hold.  A cell with a single digest left is
recognised by its check sum; taking that digest out of its other cells frees
further ones, until all differing digests are known.

A sketch is too small when too much differs.  The digests are then dealt into
as many sketches as they need, and those that still can't be read are divided
further, so that every difference is recovered in the end.  All of this is done
by built-in functions inside each row; only texts are shuffled, to meet the ones
that they are compared with.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kalends.operators.attach import bounded_broadcast
from kalends.sources.store import work_dir

LONGEST = 400
PARAGRAPH = rf"[^\n.!?]{{1,{LONGEST}}}+[\n.!?]*+|[\n.!?]++"
TABLES, TABLE_CELLS = 3, 8
# Digests that a sketch of this size can mostly give back.
READABLE = 9
# So many digests are rarely read one after the other; a sketch that takes longer is divided.
ROUNDS = 8


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def digests(text: Column) -> Column:
    """The distinct digests of the paragraphs of ``text``; none for null and empty texts."""
    passages = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(passages, lambda passage: F.xxhash64(passage)))


def _entry(key: Column, salt: Column) -> Column:
    """A digest with its check sum and a bit for each cell that it belongs to."""
    place = lambda spread, table: F.call_function("shiftleft", F.lit(1), (F.shiftright(spread, 8 * table).bitwiseAND(TABLE_CELLS - 1) + TABLE_CELLS * table).cast("int"))
    cells = _let(F.xxhash64(key, salt), lambda spread: place(spread, 0).bitwiseOR(place(spread, 1)).bitwiseOR(place(spread, 2)))
    return F.struct(key.alias("key"), F.xxhash64(key).bitwiseAND(0xFFFFFFFF).alias("check"), cells.alias("cells"))


def _toggle(cell: Column, number: Column, entries: Column) -> Column:
    """``cell`` with those ``entries`` added or removed that belong to it."""
    own = F.filter(entries, lambda entry: F.getbit(entry.cells, number) == 1)
    both = lambda cell, entry: F.struct(cell.key.bitwiseXOR(entry.key).alias("key"), cell.check.bitwiseXOR(entry.check).alias("check"))
    return F.aggregate(own, cell, both)


def sketch(keys: Column, salt: Column) -> Column:
    """The cells of a set of digests; ``salt`` changes which cells a digest goes to."""
    empty = F.struct(F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("check"))
    numbers = F.sequence(F.lit(0), F.lit(TABLES * TABLE_CELLS - 1))
    return _let(F.transform(keys, lambda key: _entry(key, salt)), lambda entries: F.transform(numbers, lambda number: _toggle(empty, number, entries)))


def subtract(left: Column, right: Column) -> Column:
    """The sketch of what only one of two sketched sets holds."""
    return F.zip_with(left, right, lambda a, b: F.struct(a.key.bitwiseXOR(b.key).alias("key"), a.check.bitwiseXOR(b.check).alias("check")))


def peel(cells: Column, salt: Column) -> Column:
    """``struct(found, complete)``: the digests read from a sketch, and whether these are all."""
    alone = lambda cell: F.xxhash64(cell.key).bitwiseAND(0xFFFFFFFF) == cell.check
    used = lambda cells: F.filter(cells, lambda cell: (cell.own.key != 0) | (cell.own.check != 0))

    def round_(state: Column, _: Column) -> Column:
        readable = F.array_distinct(F.transform(F.filter(state.cells, lambda cell: alone(cell.own)), lambda cell: _entry(cell.own.key, salt)))
        # Cells with a digest alone are empty without it; the others lose what was read.
        rest = lambda entries: F.transform(F.filter(state.cells, lambda cell: ~alone(cell.own)), lambda cell: F.struct(
            cell.number.alias("number"), _toggle(cell.own, cell.number, entries).alias("own")))
        after = lambda entries: F.struct(
            used(rest(entries)).alias("cells"),
            F.concat(state.found, F.transform(entries, lambda entry: entry.key)).alias("found"),
            (F.size(entries) > 0).alias("going"),
        )
        return F.when(state.going & (F.size(state.cells) > 0), _let(readable, after)).otherwise(state)

    numbered = F.transform(cells, lambda cell, number: F.struct(number.alias("number"), cell.alias("own")))
    start = F.struct(used(numbered).alias("cells"), F.array().cast("array<long>").alias("found"), F.lit(True).alias("going"))
    finish = lambda state: F.struct(state.found.alias("found"), (F.size(state.cells) == 0).alias("complete"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, round_, finish)


def fingerprint(keys: Column, cells: Column) -> Column:
    """The sketch ``cells`` of ``keys`` as text: the number of digests, and the cells in base 64."""
    cell = lambda c: F.concat(F.lpad(F.hex(c.key), 16, "0"), F.lpad(F.hex(c.check), 8, "0"))
    return F.concat_ws(":", F.size(keys).cast("string"), F.base64(F.unhex(F.array_join(F.transform(cells, cell), ""))))


def _dealt(keys: Column, ways: Column, salt: Column) -> Column:
    """``keys`` dealt into ``ways`` times ``ways`` sets, in two steps to keep this cheap for very many keys."""
    numbers = F.sequence(F.lit(0), ways - 1)
    part = lambda keys, step, number: F.filter(keys, lambda key: F.pmod(F.xxhash64(key, salt, F.lit(step)), ways) == number)
    return F.flatten(F.transform(numbers, lambda a: _let(part(keys, "a", a), lambda some: F.transform(numbers, lambda b: part(some, "b", b)))))


def count_differences(pairs: DataFrame) -> DataFrame:
    """How many digests only one side of each pair holds: ``pair``, ``differing`` for rows of ``pair``, ``keys``.

    ``keys`` has the digests of both sides; those that both hold cancel out in a
    sketch.  Each round deals the keys of a pair into as many sketches as they may
    need.  Those that can't be read in full are divided further in the next round.
    """
    known, turn = None, 0
    while True:
        turn += 1
        ways = F.greatest(F.ceil(F.sqrt(F.size("keys") / READABLE)), F.lit(2)).cast("int")
        sets = pairs.withColumn("ways", ways).select("pair", F.explode(_dealt(F.col("keys"), F.col("ways"), F.lit(turn))).alias("keys")).filter("size(keys) > 0")
        tried = sets.withColumn("read", peel(sketch(F.col("keys"), F.lit(turn)), F.lit(turn)))
        tried = tried.select("pair", F.when(~F.col("read.complete"), F.col("keys")).alias("keys"), F.size("read.found").alias("differing")).checkpoint()
        done = tried.filter("keys IS NULL").select("pair", "differing")
        known = done if known is None else known.union(done)
        pairs = tried.filter("keys IS NOT NULL").select("pair", "keys")
        if pairs.isEmpty():
            return known.groupBy("pair").agg(F.sum("differing").alias("differing"))


def likeness(left: Column, right: Column, differing: Column) -> Column:
    """The share of digests that two sets of ``left`` and ``right`` digests have in common; 1 for two empty ones."""
    return F.when(left + right == 0, 1.0).otherwise((left + right - differing) / (left + right + differing))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``next_text``, the text of the document with the next larger id.

    The last document is followed by the first.  Rows that repeat an id follow each
    other in the order of their texts.  Rows without an id are followed by none, and
    null texts count as empty.

    Ids are cut into ranges of about equal size, and each range is ordered by itself;
    the first document of a range is also sent to the one before, to close it.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = docs.select("doc_id").filter("doc_id IS NOT NULL").repartitionByRange(ranges, "doc_id")
    firsts = sorted({row.first for row in spread.groupBy(F.spark_partition_id()).agg(F.min("doc_id").alias("first")).collect()}) or [0]
    # A binary search for the number of ranges that begin at or before the id.
    begins, steps = F.lit(firsts), F.lit([2**k for k in reversed(range(len(firsts).bit_length()))])
    found = F.aggregate(steps, F.lit(0), lambda low, step: F.when(F.try_element_at(begins, low + step) <= F.col("doc_id"), low + step).otherwise(low))
    unordered = -F.pmod(F.xxhash64("text"), F.lit(ranges)).cast("int") - 1
    docs = docs.withColumn("range", F.when(F.col("doc_id").isNull(), unordered).otherwise(found))
    place = lambda range_, closing: F.struct(range_.alias("range"), F.lit(closing).alias("closing"))
    before = F.when(F.col("range") == 1, len(firsts)).otherwise(F.col("range") - 1)
    first = F.try_element_at(begins, F.greatest("range", F.lit(1))) == F.col("doc_id")
    places = F.when(first, F.array(place(F.col("range"), False), place(before, True))).otherwise(F.array(place(F.col("range"), False)))
    placed = docs.select("doc_id", "text", F.explode(places).alias("place")).select("doc_id", "text", "place.*")
    following = F.lead("text").over(Window.partitionBy("range").orderBy("closing", "doc_id", "text"))
    return placed.withColumn("next_text", F.when(F.col("doc_id").isNotNull(), following)).filter("NOT closing").select(
        "doc_id", "text", F.coalesce("next_text", F.lit("")).alias("next_text"))


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of two versions of each document, and how alike these and another document are.

    ``docs`` has the columns ``doc_id``, ``text``, ``edited`` and ``other``; null texts
    count as empty.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_other`` for each row, also for rows
    that repeat an id.  A likeness is the share of paragraphs in common, from 0 to 1.
    """
    work_dir(docs.sparkSession)
    text, edited, other = (F.coalesce(c, F.lit("")) for c in ("text", "edited", "other"))
    rows = docs.select(
        "doc_id", F.length(text).cast("long").alias("n_chars"), F.sha2(edited.cast("binary"), 256).alias("edited_sha256"),
        digests(text).alias("own"), digests(edited).alias("after"), digests(other).alias("others"),
    )
    rows = rows.withColumns({f"{side}_cells": sketch(F.col(side), F.lit(0)) for side in ("own", "after", "others")})
    rows = rows.withColumns({name: peel(subtract(F.col("own_cells"), F.col(f"{side}_cells")), F.lit(0)) for name, side in (("edited", "after"), ("other", "others"))})
    left = lambda name, side: F.when(~F.col(f"{name}.complete"), F.concat("own", side))
    rows = rows.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_chars", "edited_sha256",
        fingerprint(F.col("own"), F.col("own_cells")).alias("fingerprint"), fingerprint(F.col("after"), F.col("after_cells")).alias("edited_fingerprint"),
        *[F.size(side).alias(side) for side in ("own", "after", "others")],
        *[F.struct(left(name, side).alias("keys"), F.size(f"{name}.found").alias("differing")).alias(name) for name, side in (("edited", "after"), ("other", "others"))],
    ).checkpoint()
    pair = lambda kind: F.struct(F.struct("row", F.lit(kind).alias("kind")).alias("pair"), F.col(f"{kind}.keys").alias("keys"))
    pairs = rows.select(F.explode(F.array(pair("edited"), pair("other"))).alias("p")).select("p.*").filter("keys IS NOT NULL")
    found = count_differences(pairs).groupBy("pair.row").agg(*[F.max(F.when(F.col("pair.kind") == kind, F.col("differing"))).alias(f"{kind}_found") for kind in ("edited", "other")])
    near = lambda side, kind: likeness(F.col("own"), F.col(side), F.coalesce(f"{kind}_found", f"{kind}.differing"))
    return rows.join(bounded_broadcast(found), "row", "left").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", near("after", "edited").alias("near_edited"), near("others", "other").alias("near_other"),
    )

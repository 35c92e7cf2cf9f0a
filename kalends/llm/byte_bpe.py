"""Byte-level BPE as relational queries: DuckDB runs inside each task, Spark deals out the texts.

Encoding joins the token pairs of each word with the merge table and contracts
the word's leftmost pair of lowest rank, again and again, until no pair can be
merged.  Decoding joins token ids with the vocabulary and puts their bytes
together in order.
"""

from __future__ import annotations

import base64
import sys
from typing import Callable, Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kalends.llm.batches import in_parts
from kalends.llm.splitting import once, pieces

# Encoded words that a worker keeps, about 20 MB, and words merged by one query.
KEPT_WORDS = 100_000
WORDS_A_QUERY = 50_000
BYTES_A_QUERY = 1_000_000
# A query contracts each word at most so often before it hands over its state, which bounds its memory on long words.
STEPS_A_QUERY = 64
# Tokens decoded by one query; longer texts are put together from several.
TOKENS_A_QUERY = 100_000

CONTRACT = f"""
WITH RECURSIVE step(round, word, ids) AS (
    SELECT 0, word, ids FROM words
    UNION ALL
    SELECT round + 1, word, ids[:spot - 1] || [merged] || ids[spot + 2:]
    FROM step JOIN (
        SELECT word, (min(merged * 16777216::bigint + spot) >> 24)::int AS merged,
            (min(merged * 16777216::bigint + spot) & 16777215)::int AS spot
        FROM (
            SELECT word, unnest(ids[:-2]) AS first, unnest(ids[2:]) AS second, unnest(range(1, len(ids))) AS spot
            FROM step WHERE round < {STEPS_A_QUERY}
        ) JOIN merges USING (first, second)
        GROUP BY word
    ) USING (word)
)
SELECT word, arg_max(ids, round) AS ids, max(round) = {STEPS_A_QUERY} AS unfinished FROM step GROUP BY word
"""

# All rows are put in order at once, which is quicker than ordering those of each text; one thread then keeps the order.
JOIN_BYTES = """
SELECT text, CASE WHEN count(hex) = count(*) THEN unhex(string_agg(hex, '')) END AS bytes
FROM (SELECT text, hex FROM tokens LEFT JOIN vocabulary USING (id) ORDER BY spot)
GROUP BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file, which has a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def _lists(sizes: Iterable[int], values: np.ndarray) -> pa.Array:
    """``values`` cut into lists of the given ``sizes``."""
    ends = np.cumsum([0, *sizes], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, pa.int32()))


class Codec:
    """A vocabulary in a database of its own, with the words encoded so far."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.kept: dict[str, bytes] = {}  # ids as 32-bit numbers
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "250MB"})
        self.tables: set[str] = set()

    def _merges(self) -> dict:
        """Each pair of tokens that joins to another one."""
        ranks = self.ranks
        merges = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        return dict(zip(("first", "second", "merged"), (pa.array(c, pa.int32()) for c in zip(*merges))))

    def _vocabulary(self) -> dict:
        return {"id": pa.array(self.ranks.values(), pa.int32()), "hex": [token.hex() for token in self.ranks]}

    def _need(self, name: str, columns: Callable[[], dict]) -> None:
        """Stores table ``name`` when it is first used: a worker mostly either encodes or decodes."""
        if name in self.tables:
            return
        self.tables.add(name)
        self.db.register("columns", pa.table(columns()))
        self.db.execute(f"CREATE TABLE {name} AS FROM columns")
        self.db.unregister("columns")

    def _run(self, query: str, name: str, table: pa.Table) -> pa.Table:
        self.db.register(name, table)
        result = self.db.sql(query).to_arrow_table()
        self.db.unregister(name)
        return result

    def _merge(self, words: list[str]) -> None:
        """Encodes new ``words``.  A word that is itself a token keeps that token."""
        self._need("merges", self._merges)
        open_words, raw_words = [], []
        for word in words:
            raw = word.encode()
            token = self.ranks.get(raw)
            if token is None:
                open_words.append(word)
                raw_words.append(raw)
            else:
                self.kept[word] = token.to_bytes(4, sys.byteorder)
        state = _lists(map(len, raw_words), self.byte_ids[np.frombuffer(b"".join(raw_words), np.uint8)])
        while open_words:
            done = self._run(CONTRACT, "words", pa.table({"word": pa.array(range(len(state)), pa.int32()), "ids": state}))
            word, ids, unfinished = (column.combine_chunks() for column in done.columns)
            values, ends = ids.values.to_numpy().astype(np.int32, copy=False), ids.offsets.to_pylist()
            for at, start, end in zip(word.to_pylist(), ends, ends[1:]):
                self.kept[open_words[at]] = values[start:end].tobytes()
            open_words = [open_words[at] for at in word.filter(unfinished).to_pylist()]
            state = ids.filter(unfinished)

    def encode(self, texts: list[str]) -> pa.Array:
        """The token ids of each text."""
        split = [pieces(text) for text in texts]
        part, size = [], 0
        for word in set().union(*split) - self.kept.keys():
            part.append(word)
            size += len(word)
            if len(part) >= WORDS_A_QUERY or size >= BYTES_A_QUERY:
                self._merge(part)
                part, size = [], 0
        self._merge(part)
        ids = [b"".join(map(self.kept.__getitem__, words)) for words in split]
        if len(self.kept) > KEPT_WORDS:
            self.kept.clear()
        return _lists((len(raw) // 4 for raw in ids), np.frombuffer(b"".join(ids), np.int32))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of each list of ids; null where an id is none of the vocabulary's."""
        self._need("vocabulary", self._vocabulary)
        values = ids.flatten()
        owner = np.repeat(np.arange(len(ids)), ids.value_lengths().to_numpy())
        found: list = [b""] * len(ids)
        for at in range(0, len(values), TOKENS_A_QUERY):
            part = slice(at, at + TOKENS_A_QUERY)
            tokens = pa.table({"text": owner[part], "spot": np.arange(len(owner[part])), "id": values[part]})
            for text, raw in zip(*(column.to_pylist() for column in self._run(JOIN_BYTES, "tokens", tokens).columns)):
                found[text] = None if found[text] is None or raw is None else found[text] + raw
        return pa.array(found, pa.binary())


codec = once(Codec)


def _in_parts(batches: Iterator[pa.Array], work: Callable[[pa.Array], pa.Array]) -> Iterator[pa.Array]:
    """``work`` done on a few rows at a time; then the codec is let go."""
    yield from in_parts(batches, work)
    codec.forget()  # the worker may live on for other work
    pa.default_memory_pool().release_unused()


def encode(text: Column, path: str) -> Column:
    """The token ids of ``text`` by the rank file at ``path``, as an array of int.

    Each piece of the split pattern is merged by itself, and no special tokens
    are added or recognised.  Null and empty texts have an empty array, and very long texts are encoded whole.
    """

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _in_parts(batches, lambda texts: codec(path).encode(texts.to_pylist()))

    return ids(F.coalesce(text, F.lit("")))


def decode(ids: Column, path: str) -> Column:
    """The bytes that the token ``ids`` stand for; null where one of them isn't in the vocabulary.

    A null or empty array gives no bytes.  Bytes of a cut character are kept as they are.
    """

    @F.arrow_udf("binary")
    def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _in_parts(batches, lambda lists: codec(path).decode(lists))

    return joined(F.coalesce(ids, F.array().cast("array<int>")))


def encode_and_decode(text: Column, path: str) -> Column:
    """A struct of the ``ids`` that :func:`encode` gives and the bytes ``decoded`` that :func:`decode` makes of them.

    One worker does both.  Two columns would keep two workers a task, each with a vocabulary and a database.
    """

    def both(texts: pa.Array) -> pa.Array:
        ids = codec(path).encode(texts.to_pylist())
        return pa.StructArray.from_arrays([ids, codec(path).decode(ids)], ["ids", "decoded"])

    @F.arrow_udf("ids array<int>, decoded binary")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _in_parts(batches, both)

    return coded(F.coalesce(text, F.lit("")))

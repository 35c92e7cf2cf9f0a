"""Token counts without tokenizing most of the text.

Most pieces of ordinary text are a single token.  Which strings of the
vocabulary encode alone as one token is settled once, by encoding every one of
them; pieces among these count as one, and only the other pieces are merged,
each distinct one once in a worker.
"""

from __future__ import annotations

import os
from typing import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from kalends.llm.splitting import pieces

# Counts of merged pieces that a worker keeps, about 40 MB.
KEPT_PIECES = 300_000
BATCH = 4096


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The vocabulary strings that form one piece and encode alone as exactly one token."""
    special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    ids = [i for i in tokenizer.get_vocab().values()]
    strings = [s for s in tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)]
    proven: set[str] = set()
    for at in range(0, len(strings), BATCH):
        part = [s for s in strings[at : at + BATCH] if s and s not in special and len(pieces(s)) == 1]
        proven.update(s for s, code in zip(part, tokenizer.encode_batch(part, add_special_tokens=False)) if len(code) == 1)
    return frozenset(proven)


def _plain(tokenizer: Tokenizer) -> Tokenizer:
    """``tokenizer`` without truncation and padding; refused if it doesn't cut text as :func:`pieces` does."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cut = tokenizer.pre_tokenizer
    if tokenizer.normalizer is not None or not isinstance(cut, pre_tokenizers.ByteLevel) or cut.add_prefix_space:
        raise ValueError("only byte-level vocabularies that leave the text as it is are supported")
    return tokenizer


class PieceCounter:
    """Counts tokens of texts; pieces in ``whole`` are known to be one token."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        self.tokenizer, self.whole = tokenizer, whole
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.merged: dict[str, int] = {}

    def counts(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text, as the tokenizer itself gives it."""
        found, cut = [], []
        for text in texts:
            if any(s in text for s in self.special):  # these change where the text is cut
                found.append(len(self.tokenizer.encode(text, add_special_tokens=False)))
                cut.append([])
            else:
                parts = pieces(text)
                cut.append([p for p in parts if p not in self.whole])
                found.append(len(parts) - len(cut[-1]))
        self._merge({p for parts in cut for p in parts} - self.merged.keys())
        counts = [n + sum(map(self.merged.__getitem__, parts)) for n, parts in zip(found, cut)]
        if len(self.merged) > KEPT_PIECES:
            self.merged.clear()
        return counts

    def _merge(self, new: set[str]) -> None:
        listed = sorted(new)
        for at in range(0, len(listed), BATCH):
            part = listed[at : at + BATCH]
            codes = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.merged.update(zip(part, map(len, codes)))


def _counts(batches: Iterator[pa.Array], rules: str, whole: frozenset[str]) -> Iterator[pa.Array]:
    # The tokenizer's threads would compete with other tasks, and each one keeps memory that the worker never gets back.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    counter = PieceCounter(_plain(Tokenizer.from_str(rules)), whole)
    for texts in batches:
        for at in range(0, len(texts), 256):
            yield pa.array(counter.counts(texts[at : at + 256].to_pylist()), pa.int64())


def token_count(spark: SparkSession, text: Column, path: str) -> Column:
    """The number of tokens of ``text`` by the tokenizer file at ``path``, whole texts, without added tokens.

    Null and empty texts have none.  Strings of special tokens inside a text
    count as the tokenizer reads them by default.  The file is read here and
    sent to the executors with the proven strings; both are as large as the
    vocabulary, whatever the data.
    """
    with open(path, encoding="utf-8") as file:
        rules = file.read()
    shared: Broadcast = spark.sparkContext.broadcast((rules, whole_tokens(_plain(Tokenizer.from_str(rules)))))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _counts(batches, *shared.value)

    return count(F.coalesce(text, F.lit("")))

"""Text quality by the votes of similar labelled documents.

Documents are counted into hashed terms: their words, the patterns of letter
cases, digits and signs, and repeated words.  A truncated singular value
decomposition of labelled documents gives a short latent vector for any text.
Each document is compared with every labelled one by exact cosines, in blocks,
and the labels of the most similar ones are averaged with the similarities as
weights.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kalends.llm.batches import in_parts

# Labelled documents of each class that vote; with the latent directions they take about 4 MB.
VOTERS_A_CLASS = 2_000
DIRECTIONS = 96
NEIGHBOURS = 25

WORD_TERMS, SHAPE_TERMS = 2_048, 4_096
REPEATED, TOLD_BEFORE = WORD_TERMS + SHAPE_TERMS, WORD_TERMS + SHAPE_TERMS + 1
TERMS = WORD_TERMS + SHAPE_TERMS + 2
BLOCK_BYTES = 1 << 20
TEXTS = 256  # compared with the voters together

# Classes of bytes: blanks, lower case and letters beyond ASCII, upper case, digits, and signs by their last bits.
_SHAPE = np.array(
    [0 if b <= 32 else 2 if 65 <= b <= 90 else 3 if 48 <= b <= 57 else 1 if 97 <= b <= 122 or b > 127 else 4 + b % 12 for b in range(256)],
    np.int64,
)
_BYTE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[:33] = 0  # blanks end words
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _block_terms(raw: np.ndarray) -> np.ndarray:
    """How often each term occurs in one block of bytes."""
    shapes = _SHAPE[raw]
    counts = np.zeros(TERMS)
    if len(raw) > 2:
        counts[WORD_TERMS:REPEATED] = np.bincount(shapes[:-2] * 256 + shapes[1:-1] * 16 + shapes[2:], minlength=SHAPE_TERMS)
    inside = shapes > 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if len(starts):
        at = np.arange(len(raw))
        begins = np.zeros(len(raw), np.int64)
        begins[starts] = starts
        place = at - np.maximum.accumulate(begins)
        words = np.add.reduceat(_BYTE[raw] * (2 * place.astype(np.uint64) + np.uint64(1)), starts)
        words = (words ^ (words >> np.uint64(31))) * _SPREAD
        counts[:WORD_TERMS] = np.bincount((words >> np.uint64(53)).astype(np.int64), minlength=WORD_TERMS)
        counts[REPEATED] = np.count_nonzero(words[1:] == words[:-1])
        pairs = words[1:] + words[:-1] * np.uint64(3)
        counts[TOLD_BEFORE] = len(pairs) - len(np.unique(pairs))
    return counts


def term_weights(text: str) -> np.ndarray:
    """The terms of a whole text, damped by a square root and scaled to unit length; all zero for an empty text."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    counts = sum((_block_terms(raw[at : at + BLOCK_BYTES]) for at in range(0, len(raw), BLOCK_BYTES)), np.zeros(TERMS))
    weights = np.sqrt(counts)
    weights[REPEATED:] *= 4  # one term each for what the other kinds spread over thousands
    return weights / (np.linalg.norm(weights) or 1.0)


def _weights(texts: pa.Array) -> np.ndarray:
    """The terms of each text as a row of a matrix."""
    terms = np.empty((len(texts), TERMS), np.float32)
    for row, text in zip(terms, texts):
        row[:] = term_weights(text.as_py())
    return terms


def _sparse(texts: pa.Array) -> pa.Array:
    """The terms of each text that aren't zero, with their weights."""
    rows = _weights(texts)
    text, terms = np.nonzero(rows)
    ends = pa.array(np.searchsorted(text, np.arange(len(rows) + 1)), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (terms.astype(np.int32), rows[text, terms])]
    return pa.StructArray.from_arrays(lists, ["terms", "weights"])


class Voters(NamedTuple):
    """Labelled documents as latent unit vectors, and the map from terms to that space."""

    mean: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def latent(self, terms: np.ndarray) -> np.ndarray:
        rows = (terms - self.mean) @ self.directions
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """The mean label of the most similar voters, each weighted by its cosine to the power of four."""
        cosines = self.latent(terms) @ self.vectors.T
        k = min(NEIGHBOURS, cosines.shape[1])
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosines, near, 1), 1e-3).astype(np.float64) ** 4
        return np.clip((weight * self.labels[near]).sum(1) / weight.sum(1), 0, 1)


def fit_voters(terms: np.ndarray, labels: np.ndarray) -> Voters:
    """Finds the leading singular directions of the labelled documents by repeated random projection."""
    mean = terms.mean(0)
    centred = terms - mean
    basis = np.random.default_rng(5).normal(size=(terms.shape[1], DIRECTIONS + 16)).astype(np.float32)
    for _ in range(4):
        basis = np.linalg.qr(centred.T @ (centred @ basis))[0]
    values, turn = np.linalg.eigh((centred @ basis).T @ (centred @ basis))
    directions = (basis @ turn[:, ::-1])[:, :DIRECTIONS].astype(np.float32)
    voters = Voters(mean, directions, np.empty(0), labels.astype(np.float64))
    return voters._replace(vectors=voters.latent(terms))


def learn(docs: DataFrame, labels: DataFrame, label: str, usable: Column) -> Voters | None:
    """Labelled documents that vote: up to ``VOTERS_A_CLASS`` for each of the labels 0 and 1, chosen by a hash of their id.

    ``usable`` says which rows of ``labels`` may be learned from.  Rows without
    an id or label are left out.  None if no labelled document is found.
    """
    known = labels.filter(usable & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    chosen = [
        known.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(VOTERS_A_CLASS) for value in (0, 1)
    ]

    @F.arrow_udf("terms array<int>, weights array<float>")
    def sparse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return in_parts(batches, _sparse, TEXTS)

    found = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
        .select("doc_id", "label", sparse("text").alias("row")).select("doc_id", "label", "row.*")
        .toPandas().sort_values(["doc_id", "label"], kind="stable")
    )
    if found.empty:
        return None
    terms = np.zeros((len(found), TERMS), np.float32)
    for row, at, weights in zip(terms, found["terms"], found["weights"]):
        row[at] = weights
    return fit_voters(terms, found["label"].to_numpy())


def quality_score(docs: DataFrame, voters: Voters | None, text: str = "text") -> Column:
    """The probability that a reader would label ``text`` 1, from the whole text; 0.5 for all texts without voters.

    Null texts count as empty; these have a score too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(_weights(texts)) if shared.value else np.full(len(texts), 0.5))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return in_parts(batches, scores, TEXTS)

    return score(F.coalesce(F.col(text), F.lit("")))

"""Python workers hand on results a few rows at a time, however many texts they get at once."""

import numpy as np
import pyarrow as pa

from kalends.llm import near_duplicates, quality

TEXTS = [f"text {k} " + "of a few words " * (k % 4) for k in range(1203)] + [""]


def parts(work):
    found = list(work(iter([pa.array(TEXTS), pa.array([], pa.string())])))
    assert max(map(len, found)) <= 500
    return pa.concat_arrays(found)


def test_shingles_are_handed_on_in_parts():
    sets = parts(near_duplicates._shingles)
    assert [len(x) for x in sets] == [len(near_duplicates.shingles(t)) for t in TEXTS]
    assert parts(near_duplicates._features).field("size").to_pylist() == [len(x) for x in sets]


def test_quality_terms_keep_their_weights():
    for text, row in zip(TEXTS, quality._sparse(pa.array(TEXTS))):
        full = np.zeros(quality.TERMS, np.float32)
        full[row["terms"].values.to_numpy()] = row["weights"].values.to_numpy()
        assert np.array_equal(full, quality.term_weights(text).astype(np.float32))

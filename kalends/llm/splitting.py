"""The split pattern of byte-level BPE vocabularies, and where their files lie."""

from __future__ import annotations

import os
import re
from typing import Callable

import regex

# The letters of Latin-1 text.
_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"


def _pattern(letters: str, digits: str, space: str) -> str:
    """Contractions, letters, digits and other signs, each with one blank before it, and runs of white space."""
    return (
        rf" ?[{letters}]+|'(?:s|t|re|ve|m|ll|d)| ?[{digits}]+| ?[^{space}{letters}{digits}]+"
        rf"|[{space}]+(?![^{space}])|[{space}]+"
    )


_any_text = regex.compile(_pattern(r"\p{L}", r"\p{N}", r"\p{White_Space}")).findall
_latin_text = re.compile(_pattern(_LATIN, "0-9", r"\t\n\r ")).findall
_beyond_latin = re.compile("[^\t\n\r -~À-ÿ]").search


def pieces(text: str) -> list[str]:
    """``text`` cut into the pieces that are merged separately; joined, they give ``text`` again.

    Plain Latin text takes a quicker pattern that cuts it in the same places.
    """
    return _any_text(text) if _beyond_latin(text) else _latin_text(text)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of vocabulary file ``name`` in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def once(load: Callable) -> Callable:
    """``load(path)`` kept for the life of a worker process, or until ``forget()``."""
    kept: dict = {}

    def loaded(path: str):
        if path not in kept:
            kept[path] = load(path)
        return kept[path]

    loaded.forget = kept.clear
    return loaded

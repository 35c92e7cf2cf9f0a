"""Normalisation of codes and labels sent by source systems."""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(value: Union[str, Column]) -> Column:
    return F.col(value) if isinstance(value, str) else value


def strip(value: Union[str, Column]) -> Column:
    """Removes outer white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_c(value), r"^\s+|\s+$", "")


def calendar_code(value: Union[str, Column]) -> Column:
    """Calendar code as compared everywhere: stripped, upper case, ``_`` as ``-``; empty is NULL.

    `` corp_us`` and ``CORP-US`` are the same calendar.
    """
    norm = F.upper(F.translate(strip(value), "_", "-"))
    return F.when(norm != "", norm)


def lower_word(value: Union[str, Column]) -> Column:
    """Stripped and lower-cased (``NTH `` gives ``nth``)."""
    return F.lower(strip(value))

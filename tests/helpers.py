"""Comparison helpers for the tests."""

from __future__ import annotations

import math


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(a: list[tuple], b: list[tuple], digits: int = 9) -> bool:
    na = sorted((tuple(_norm(x, digits) for x in r) for r in a), key=repr)
    nb = sorted((tuple(_norm(x, digits) for x in r) for r in b), key=repr)
    return na == nb

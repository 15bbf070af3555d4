"""SQL literals for fitted values, used in expressions too large to build with the Column API."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

_PLAIN_TEXT = re.compile(r"[\w +.=-]*", re.ASCII)


def sql_number(value: float) -> str:
    """Return a SQL double literal that round-trips to exactly ``value``."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def sql_double_array(values: Sequence[float]) -> str:
    """Return a SQL ``ARRAY<DOUBLE>`` literal. ``values`` may be empty."""
    return f"CAST(array({', '.join(map(sql_number, values))}) AS ARRAY<DOUBLE>)"


def sql_string_literal(value: str | None) -> str:
    """Return a safe SQL string literal for an arbitrary ``value``.

    Category values come from input data. Strings that may need escaping are hex-encoded so that
    parser settings and variable substitution cannot alter them.
    """
    if value is None:
        return "CAST(NULL AS STRING)"
    if _PLAIN_TEXT.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def sql_weights(weights: Mapping[str, float]) -> str:
    """Return a SQL ``MAP<STRING, DOUBLE>`` literal. ``weights`` may be empty."""
    entries = (
        f"{sql_string_literal(key)}, {sql_number(weight)}"
        for key, weight in weights.items()
    )
    return f"CAST(map({', '.join(entries)}) AS MAP<STRING, DOUBLE>)"


def sql_sum(exprs: Sequence[str]) -> str:
    """Sum SQL expressions as a balanced binary tree to keep the expression depth logarithmic."""
    if len(exprs) <= 1:
        return exprs[0] if exprs else "0D"
    mid = len(exprs) // 2
    return f"({sql_sum(exprs[:mid])} + {sql_sum(exprs[mid:])})"

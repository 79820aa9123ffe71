"""Text helpers for headers and labels."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_header(name: str) -> str:
    """Header to snake case: strip, lower-case, runs outside ``[a-z0-9]`` become ``_``.

    ``" Print Rate (Y/N) "`` gives ``print_rate_y_n``.
    """
    lowered = name.strip().lower()
    return re.sub(r"[^a-z0-9]+", "_", lowered).strip("_")


def normalized_names(names: list[str]) -> list[str]:
    """Normalize a header row and refuse two headers that collapse to one name."""
    out = [normalize_header(n) for n in names]
    seen: dict[str, str] = {}
    for raw, norm in zip(names, out):
        if norm in seen:
            raise ValueError(f"headers {seen[norm]!r} and {raw!r} both normalize to {norm!r}")
        seen[norm] = raw
    return out


def unescape_html(c: Column) -> Column:
    """Decode the common HTML entities and drop inline tags inside a cell."""
    out = F.regexp_replace(c, r"<[^>]*>", "")
    for entity, char in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'")):
        out = F.regexp_replace(out, entity, char)
    return F.regexp_replace(out, "&amp;", "&")

"""Cells of HTML report tables, extracted on the executors.

Survey exports arrive as HTML documents holding one table.  Rows and cells are
pulled out with JVM regular expressions (``regexp_extract_all``), so a column of
documents is parsed in parallel without any Python on the executors.  A cell with
``colspan="n"`` is repeated ``n`` times so that body cells stay aligned with the
header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.functions import unescape_html

_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr>"
_CELL = r"(?is)<t[hd]\b([^>]*)>(.*?)</t[hd]>"


def _cells(row_html: F.Column) -> F.Column:
    """Array of cell texts of one ``<tr>``, colspans expanded, entities decoded."""
    attrs = F.regexp_extract_all(row_html, F.lit(_CELL), 1)
    texts = F.regexp_extract_all(row_html, F.lit(_CELL), 2)
    pairs = F.arrays_zip(attrs.alias("a"), texts.alias("t"))

    def expand(p):
        span = F.regexp_extract(p["a"], r'(?i)colspan\s*=\s*"?(\d+)', 1)
        n = F.when(span == "", F.lit(1)).otherwise(span.cast("int"))
        return F.array_repeat(unescape_html(p["t"]), F.greatest(n, F.lit(1)))

    return F.flatten(F.transform(pairs, expand))


def table_rows(docs: DataFrame, html_col: str = "html", keep: list[str] | None = None) -> DataFrame:
    """One row per body row of the first table in each document.

    Output: the ``keep`` columns, ``header`` (array of header cell texts),
    ``row_pos`` (0-based among body rows) and ``cells`` (array of cell texts).
    The header is the document's first ``<tr>``.
    """
    keep = keep or []
    table = F.regexp_extract(F.col(html_col), r"(?is)<table\b[^>]*>(.*?)</table>", 1)
    rows = F.regexp_extract_all(table, F.lit(_ROW), 1)
    staged = docs.select(*keep, rows.alias("_rows")).select(
        *keep,
        _cells(F.element_at("_rows", 1)).alias("header"),
        F.slice("_rows", 2, F.greatest(F.size("_rows") - 1, F.lit(0))).alias("_body"),
    )
    exploded = staged.select(*keep, "header", F.posexplode("_body").alias("row_pos", "_row_html"))
    return exploded.select(*keep, "header", F.col("row_pos").cast("int"), _cells(F.col("_row_html")).alias("cells"))

"""Flat HTML tables, taken apart with regular expressions that stay inside the JVM.

Tag names match in any case and may carry attributes. Nested tables, spanning or unclosed cells
and character references are not interpreted.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_WHITE_SPACE = " \t\n\r\f\v"

# A quoted attribute value may hold ">". Possessive loops keep long pages off the regex stack.
_TAG_BODY = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""


def _element_pattern(name: str) -> str:
    return rf"(?is)<{name}(?:\s{_TAG_BODY})?>(.*?)</{name}\s*>"


def extract_first_table_rows(html: Column) -> Column:
    """The markup of each row of a page's first table; none if that table is absent or cut off."""
    table = F.regexp_extract(
        F.regexp_replace(html, r"(?s)<!--.*?-->", ""), _element_pattern("table"), 1
    )
    return F.regexp_extract_all(table, F.lit(_element_pattern("tr")), 1)


def extract_row_cells(row: Column) -> Column:
    """The markup of each header or data cell of a table row."""
    return F.regexp_extract_all(row, F.lit(_element_pattern("t[dh]")), 1)


def cell_text(cell: Column) -> Column:
    """A cell without its tags and without surrounding ASCII white space."""
    return F.btrim(
        F.regexp_replace(cell, f"<{_TAG_BODY}>", ""), F.lit(_ASCII_WHITE_SPACE)
    )

"""Header names: map publisher spellings to stored column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.contracts import exact_header_names, harmonized_candidates
from pyspark.sql import DataFrame

from pricelake.functions.text import fold, match_folded, strip_bom_trim, with_match


def header_key(header: Column) -> Column:
    """A header as compared: byte-order mark removed, trimmed and folded."""
    return fold(strip_bom_trim(header))


def harmonized_name(header: Column) -> Column:
    """Stored name for any spelling (ASCII, accented, damaged, padded); NULL if unknown."""
    return match_folded(header_key(header), harmonized_candidates())


def with_harmonized_name(df: DataFrame, header: str, out: str = "stored_name") -> DataFrame:
    """Add ``out``: the stored name of column ``header`` under any spelling."""
    return with_match(df, F.col(header), out, harmonized_candidates(), header_key)


def exact_name(header: Column) -> Column:
    """Stored name for the publisher's exact spellings only; NULL otherwise."""
    mapping = exact_header_names()
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv]), header)


def unknown_header_text(header: Column) -> Column:
    """How an unrecognised header is reported: byte-order mark removed, trimmed."""
    return strip_bom_trim(header)

"""Unicode folding with Spark built-ins.

Header and month-label matching compares text after NFKD decomposition,
removal of combining marks and case folding.  Spark has no Unicode
normaliser, so the fold is precomputed here, from :mod:`unicodedata`, as a
code-point translation table and applied with ``F.translate``: every
character whose fold is a single character maps to it, and combining marks
(whose fold is empty) are deleted.  Characters that fold to several
characters (``ß``, ligatures) are left unchanged; none of them can occur in
a month name or a header prefix.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"
# What the pattern [\s\p{Z}] matches: ASCII white space and the Unicode separators.
WHITE_SPACE = "\t\n\x0b\f\r \xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
REPLACEMENT_CHAR = "�"


def _fold_char(ch: str) -> str:
    decomposed = unicodedata.normalize("NFKD", ch)
    stripped = "".join(c for c in decomposed if not unicodedata.combining(c))
    return stripped.casefold()


@functools.lru_cache(maxsize=1)
def fold_table() -> tuple[str, str]:
    """Return ``(matching, replace)`` strings for ``F.translate``.

    The table is derived from the Basic Multilingual Plane by rule; deleted
    characters come last in ``matching`` so that ``translate`` drops them.
    """
    mapped_from: list[str] = []
    mapped_to: list[str] = []
    deleted: list[str] = []
    for cp in range(0x41, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        folded = _fold_char(ch)
        if folded == ch:
            continue
        if len(folded) == 1:
            mapped_from.append(ch)
            mapped_to.append(folded)
        elif not folded:
            deleted.append(ch)
    return "".join(mapped_from) + "".join(deleted), "".join(mapped_to)


def fold(col: Column) -> Column:
    """NFKD, drop combining marks, case-fold; U+FFFD is kept as it is."""
    matching, replace = fold_table()
    return F.translate(col, matching, replace)


def fold_py(text: str) -> str:
    """The same fold in plain Python, for tests and small driver-side values."""
    return "".join(_fold_char(c) if len(_fold_char(c)) <= 1 else c for c in text)


def trim_space(col: Column) -> Column:
    """Trim white space (ASCII and Unicode separators) from both ends."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def strip_bom_trim(col: Column) -> Column:
    """Remove a leading byte-order mark, then trim white space."""
    return trim_space(F.regexp_replace(col, "^" + BOM, ""))


def nfc(col: Column) -> Column:
    """Unicode NFC normalisation, done on the JVM by ICU4J (shipped with Spark)."""
    return F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), col, F.lit(False))


def display_name(col: Column) -> Column:
    """A city's display name: NFC-normalised and trimmed."""
    return trim_space(nfc(col))


_SEP = "\n"


def wildcard_body(folded: Column) -> Column:
    """Java regex matching ``folded`` literally, U+FFFD as any one character."""
    quoted = F.regexp_replace(folded, r"\\E", r"\\E\\\\E\\Q")
    return F.concat(
        F.lit("\\Q"), F.regexp_replace(quoted, REPLACEMENT_CHAR, r"\\E[^\\n]\\Q"), F.lit("\\E")
    )


def match_folded(folded: Column, candidates: list[tuple[str, str]]) -> Column:
    """Map a folded text to the value of the first candidate it matches.

    ``candidates`` are ``(folded_key, value)`` pairs in priority order.  Text
    without U+FFFD is looked up exactly in a map literal.  Text with U+FFFD
    becomes a pattern (U+FFFD matching any one character) searched in the
    newline-separated list of keys; the leftmost hit is the first candidate
    in priority order.  ``folded`` is referenced more than once, so pass a
    column reference (see :func:`with_match`), not an expression.
    """
    values = F.create_map(*[F.lit(x) for pair in candidates for x in pair])
    keys = _SEP + _SEP.join(k for k, _ in candidates) + _SEP
    pattern = F.concat(F.lit("\\n("), wildcard_body(folded), F.lit(")\\n"))
    hit = F.call_function("regexp_extract", F.lit(keys), pattern, F.lit(1))
    return F.when(
        folded.contains(REPLACEMENT_CHAR), F.try_element_at(values, F.when(hit != "", hit))
    ).otherwise(F.try_element_at(values, folded))


def with_match(df, text: Column, out: str, candidates: list[tuple[str, str]], key: Callable[[Column], Column]):
    """Add column ``out``: the candidate value matching ``key(text)``.

    The key is computed once in its own projection, so the matcher's many
    references to it do not repeat the fold per row.
    """
    tmp = f"_{out}_key"
    keyed = df.withColumn(tmp, key(text))
    return keyed.withColumn(out, match_folded(F.col(tmp), candidates)).drop(tmp)

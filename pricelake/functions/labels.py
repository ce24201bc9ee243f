"""Month labels: splitting, repairing and parsing Portuguese month names.

A data line starts with a label such as ``março, 2008``, ``Marco/2008`` or the
damaged ``mar�o, 2008``.  :func:`parse_period` accepts any case, accents,
padding and separator and yields the canonical month name, the year digits
and the first day of the month; the smaller helpers reproduce the original
notebook recipe (split at comma-space, repair March, glue back together).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.text import REPLACEMENT_CHAR, WHITE_SPACE, fold, fold_py, with_match

# Canonical Portuguese month names, January to December.
MONTHS = (
    "janeiro", "fevereiro", "março", "abril", "maio", "junho",
    "julho", "agosto", "setembro", "outubro", "novembro", "dezembro",
)

# March as it reads after Latin-1 text was decoded as UTF-8.
DAMAGED_MARCH = "mar" + REPLACEMENT_CHAR + "o"

# A word of letters (with their combining marks) or U+FFFD, one or more
# separators (space, comma, dot, slash, hyphen), then exactly four digits.
LABEL_SEPARATORS = " ,./-"
LABEL_PATTERN = r"^([\p{L}\p{M}" + REPLACEMENT_CHAR + r"]+)[ ,./\-]+([0-9]{4})$"


def first_field(line: Column) -> Column:
    """The text before the first ``;``, or the whole line when it has none."""
    return F.substring_index(line, ";", 1)


def split_label(label: Column) -> Column:
    """Split at every comma-space, keeping empty and untrimmed parts."""
    return F.split(label, ", ", -1)


def part(parts: Column, index: int) -> Column:
    """0-based element of a split label; NULL when absent."""
    return F.get(parts, index)


def recode_month(mes: Column) -> Column:
    """Repair the damaged March spelling; every other value (and NULL) passes."""
    return F.when(mes == F.lit(DAMAGED_MARCH), F.lit("março")).otherwise(mes)


def concat_label(mes: Column, ano: Column) -> Column:
    """Month, one space, year; NULL when either is NULL."""
    return F.concat(mes, F.lit(" "), ano)


def month_candidates() -> list[tuple[str, str]]:
    return [(fold_py(m), m) for m in MONTHS]


def with_period(df: DataFrame, label: str, prefix: str = "") -> DataFrame:
    """Parse month label column ``label`` into ``mes``, ``ano`` and ``period``.

    Invalid labels give NULL in all three.  Each step is its own projection,
    so the regex and the fold run once per row, and the result leaves through
    a one-row generator: Catalyst never pushes a later filter on ``period``
    below a generator, so the parse is not repeated inside that filter.
    """
    found = F.when(F.col("_lbl") != "", F.col("_lbl"))
    step = df.withColumn("_lbl", F.regexp_extract(F.btrim(F.col(label), F.lit(WHITE_SPACE)), LABEL_PATTERN, 0))
    step = step.withColumn("_word", F.rtrim(F.substring(found, F.lit(1), F.length("_lbl") - 4), F.lit(LABEL_SEPARATORS)))
    step = step.withColumn("_digits", F.right(found, F.lit(4)))
    step = with_match(step, F.col("_word"), "_mes", month_candidates(), fold)
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.col("_mes")).cast("int")
    ok = F.col("_mes").isNotNull()
    parsed = F.struct(
        F.col("_mes").alias(prefix + "mes"),
        F.when(ok, F.col("_digits")).alias(prefix + "ano"),
        F.when(ok, F.make_date(F.col("_digits").cast("int"), month_no, F.lit(1))).alias(prefix + "period"),
    )
    return step.select(*df.columns, F.inline(F.array(parsed)))


def month_name(period: Column) -> Column:
    """The canonical month name of a date."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTHS]), F.month(period))


def year_text(period: Column) -> Column:
    """The year of a date in four digits."""
    return F.lpad(F.year(period).cast("string"), 4, "0")


def months_since_2008(period: Column) -> Column:
    """Whole months from 2008-01 to ``period``."""
    return (F.year(period) - 2008) * 12 + F.month(period) - 1

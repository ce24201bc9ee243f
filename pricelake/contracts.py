"""The feed data contract: measure families, bedroom segments and stored names.

A publisher header is a family prefix, one space and a segment.  Each
(family, segment) pair has one stored column name; the irregular names
(``variacao_total_mensal`` beside ``var_mensal_1D``) are the stored schema of
the wide bronze, silver and gold tables and are kept as they are.  The long
form (:mod:`pricelake.plans.series`) uses regular English names instead.
"""

from __future__ import annotations

from dataclasses import dataclass

SALE = "venda"
RENT = "aluguel"
MARKETS = (SALE, RENT)

# Bedroom segments: header suffix, long-form segment value, bedroom count.
SEGMENTS = (("Total", "total", None), ("1D", "1D", 1), ("2D", "2D", 2), ("3D", "3D", 3), ("4D", "4D", 4))


@dataclass(frozen=True)
class Family:
    key: str  # long-form measure name
    header_prefix: str  # folded header prefix (NFKD, no marks, case-folded)
    total_name: str  # stored name of the Total segment
    segment_stem: str  # stored name stem of the bedroom segments, + "1D" .. "4D"
    rent_only: bool = False
    in_silver: bool = True

    def stored_name(self, segment_suffix: str) -> str:
        return self.total_name if segment_suffix == "Total" else self.segment_stem + segment_suffix

    @property
    def stored_names(self) -> list[str]:
        return [self.stored_name(s) for s, _, _ in SEGMENTS]


# Measure families in stored column order.
FAMILIES = (
    Family("index_level", "numero-indice", "numero_indice_total", "numero_indice_", in_silver=False),
    Family("change_1m", "var. mensal (%)", "variacao_total_mensal", "var_mensal_"),
    Family("change_12m", "var. em 12 meses (%)", "variacao_total_anual", "variacao_anual_"),
    Family("price_m2", "preco medio (r$/m2)", "preco_medio_m2_total", "preco_medio_m2_"),
    Family("monthly_rate", "(% - mensalizada)", "var_mensalizada_total", "var_mensalizada_", rent_only=True),
)
FAMILY_BY_KEY = {f.key: f for f in FAMILIES}

DATA_COLUMN = "data"
# All 25 stored measure names, in bronze column order.
MEASURE_NAMES = [n for f in FAMILIES for n in f.stored_names]
RATE_NAMES = FAMILY_BY_KEY["monthly_rate"].stored_names


def required_names(market: str) -> list[str]:
    """Names a file header must provide exactly once for a feed of this market."""
    return [DATA_COLUMN] + [
        n for f in FAMILIES if not (f.rent_only and market != RENT) for n in f.stored_names
    ]


def silver_measures(market: str) -> list[str]:
    """Measures kept in silver and gold: changes and prices, plus rates for rent."""
    return [
        n
        for f in FAMILIES
        if f.in_silver and not (f.rent_only and market != RENT)
        for n in f.stored_names
    ]


def harmonized_candidates() -> list[tuple[str, str]]:
    """(folded header, stored name) pairs for every recognised header."""
    pairs = [("data", DATA_COLUMN)]
    for fam in FAMILIES:
        for suffix, _, _ in SEGMENTS:
            pairs.append((f"{fam.header_prefix} {suffix.lower()}", fam.stored_name(suffix)))
    return pairs


# Exact publisher spellings recognised by the strict renamer: plain ASCII and
# the two prefixes as they look after Latin-1 text was decoded as UTF-8.
EXACT_HEADER_PREFIXES = {
    "index_level": ["Numero-indice", "N�mero-�ndice"],
    "change_1m": ["Var. mensal (%)"],
    "change_12m": ["Var. em 12 meses (%)"],
    "price_m2": ["Preco medio (R$/m2)", "Pre�o m�dio (R$/m�)"],
    "monthly_rate": ["(% - mensalizada)"],
}


def exact_header_names() -> dict[str, str]:
    """Exact header spelling -> stored name, for the strict renamer."""
    mapping = {"Data": DATA_COLUMN}
    for key, prefixes in EXACT_HEADER_PREFIXES.items():
        fam = FAMILY_BY_KEY[key]
        for prefix in prefixes:
            for suffix, _, _ in SEGMENTS:
                mapping[f"{prefix} {suffix}"] = fam.stored_name(suffix)
    return mapping


def bronze_rate_name(stored: str) -> str:
    """The dotted bronze spelling of a rate column (``var.mensalizada_1D``)."""
    return stored.replace("var_mensalizada", "var.mensalizada", 1)

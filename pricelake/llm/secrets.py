"""Secrets in texts: known credential formats, and strings that pass a battery of randomness tests.

Every long unbroken string with at least one digit is a candidate.  Its encoding (hexadecimal, Base32 or Base64) is inferred from
its letters, and each letter becomes its place in that alphabet.  Three tests then ask whether the
places look drawn at random: chi-squared uniformity over eight parts of the alphabet, the number of
runs above and below its middle, and the correlation of neighbours.  Their sum gives a p-value, which is
uniform for random strings and near zero for words, paths and numbers.

How many strings of a length class are random follows from the upper half of its p-values, where hardly
anything else lies.  The lowest p-value still taken is set for each class so that at most a given share
of the strings taken is expected not to be random.

That needs many strings.  So that a single secret is found in any corpus, a string is also taken on its own
evidence: if it passes the tests and is far less likely as words, names and numbers than as random letters.
The evidence asked for grows with the logarithm of the number of strings tested, so that chance hits don't.

Everything is built from SQL functions; no text leaves the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Patterns of known kinds, the group whose length counts, and the least length, in order of precedence.
KINDS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
#: What must occur in a text for a kind to occur; cheaper to look for than the kind itself.
HINTS = {
    "assign": r"""(?i:word|passwd|secret|token|key)["']?\x20*[:=]""", "access": "AKIA", "hex": "[0-9a-f]{16}",
    "random": "[A-Za-z0-9+/_=-]{20}",
}
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABETS = {
    "hex": ("^[0-9a-fA-F]+$", "0123456789abcdef"),
    "base32": ("^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    "base64": ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
}
PARTS = 8  # of an alphabet, for chi-squared
LEVELS = 50  # steps in which p-values are counted
#: Bits by which random letters must explain a lone string better, in a small corpus.  Of n strings drawn from the model
#: of ordinary ones, fewer than n / 2**bits reach that many bits.
LEAST_EVIDENCE = 20.0
#: Bits asked for beyond log2(n): all strings tested together give one such chance hit in 2**10 corpora.
SPARE_EVIDENCE = 10.0
COMMON, RARE = "etaoinsrhldcum", "bfgjkpqvwxyz"  # nine of ten letters in ordinary strings are common ones
SPAN = "array<struct<start: int, kind_no: int, end: int, kind: string>>"


def _spans(text: Column, pattern: str, kind: str, number: int, group: int = 0, least: int = 0) -> Column:
    """Matches of a pattern with their places, leftmost first and not overlapping.

    ``split`` gives what lies between the matches, so summed lengths give the places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sized = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    pairs = F.zip_with(
        F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found, lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m).alias("size"))),
        sized,
        lambda place, m: F.struct(place["gap"].alias("gap"), place["size"].alias("size"), F.length(m).alias("counted")),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(done: Column, m: Column) -> Column:
        begin = done["at"] + m["gap"]
        span = F.struct(begin.alias("start"), F.lit(number).alias("kind_no"), (begin + m["size"]).alias("end"), F.lit(kind).alias("kind"))
        return F.struct(
            (begin + m["size"]).alias("at"),
            F.when(m["counted"] >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"),
        )

    return F.aggregate(pairs, start, step, lambda done: done["spans"])


def _where(text: Column, kind: str, spans: Column) -> Column:
    return F.when(text.rlike(HINTS[kind]), spans).otherwise(F.array().cast(SPAN))


def known_spans(text: Column) -> Column:
    """Spans of the known kinds, by start and then by kind; ends are exclusive, in code points."""
    each = [
        _where(text, kind, _spans(text, pattern, kind, number, group, least))
        for number, (kind, (pattern, group, least)) in enumerate(KINDS.items())
    ]
    return F.array_sort(F.concat(*each))


def _normal_tail(z: Column) -> Column:
    """The share of a normal distribution above z, by a logistic curve that is right within 0.0002."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.07056 * z * z * z)))


def randomness(token: Column) -> Column:
    """The p-value of a string against being random in its encoding."""
    core = F.rtrim(F.translate(token, "-_=", "+/ "))
    places = lambda letters, s: F.transform(F.split(s, ""), lambda c: F.instr(F.lit(letters), c) - 1)
    coded = (
        F.when(core.rlike(ALPHABETS["hex"][0]), F.struct(places(ALPHABETS["hex"][1], F.lower(core)).alias("at"), F.lit(16.0).alias("letters")))
        .when(core.rlike(ALPHABETS["base32"][0]), F.struct(places(ALPHABETS["base32"][1], core).alias("at"), F.lit(32.0).alias("letters")))
        .otherwise(F.struct(places(ALPHABETS["base64"][1], core).alias("at"), F.lit(64.0).alias("letters")))
    )

    def battery(c: Column) -> Column:
        at, letters = F.filter(c["at"], lambda x: x >= 0), c["letters"]
        n = F.greatest(F.size(at), F.lit(2)).cast("double")
        middle = (letters - 1) / 2
        part = lambda k: F.size(F.filter(at, lambda x: F.floor(x * PARTS / letters) == k)).cast("double")
        expected = n / PARTS
        chi = sum(((part(k) - expected) * (part(k) - expected) / expected for k in range(PARTS)), F.lit(0.0))
        third = 2 / (9 * (PARTS - 1))
        uniform = (F.pow(chi / (PARTS - 1), F.lit(1 / 3)) - (1 - third)) / third**0.5
        neighbours = F.zip_with(F.slice(at, F.lit(1), F.greatest(F.size(at) - 1, F.lit(0))), F.slice(at, 2, F.greatest(F.size(at) - 1, F.lit(0))), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        turns = F.size(F.filter(neighbours, lambda p: (p["a"] > middle) != (p["b"] > middle)))
        runs = (turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        variance = (letters * letters - 1) / 12
        serial = F.aggregate(neighbours, F.lit(0.0), lambda s, p: s + (p["a"] - middle) * (p["b"] - middle)) / (variance * F.sqrt(n - 1))
        # Three squared normal values add up to chi-squared with 3 degrees of freedom.
        above = F.greatest(uniform, F.lit(0.0))
        total = above * above + runs * runs + serial * serial
        return _normal_tail((F.pow(total / 3, F.lit(1 / 3)) - (1 - 2 / 27)) / (2 / 27) ** 0.5)

    return F.get(F.transform(F.array(coded), battery), F.lit(0))


def evidence(token: Column) -> Column:
    """Bits by which a string is likelier as random letters of its encoding than as an ordinary string.

    Ordinary strings mostly stay among small letters, capitals, digits or signs: a change costs log2(20) bits,
    one from a capital to a small letter log2(5).  Within its kind each letter costs what its frequency says.
    """
    core = F.rtrim(F.translate(token, "-_=", "+/ "))
    bits = F.when(core.rlike(ALPHABETS["hex"][0]), 4).when(core.rlike(ALPHABETS["base32"][0]), 5).otherwise(6)
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(core, "[a-z]", "l"), "[A-Z]", "U"), "[0-9]", "d"), "[+/]", "s")
    times = lambda s, pattern: F.regexp_count(s, F.lit(pattern))
    cost = lambda share: -math.log2(share)
    capitals, named = times(kinds, "U(?=U)"), times(kinds, "U(?=l)")
    stays = times(kinds, "l(?=l)|d(?=d)|s(?=s)")
    changes = F.length(core) - 1 - capitals - named - stays
    ordinary = (
        cost(1 / 4) + capitals * cost(0.7) + named * cost(0.2) + stays * cost(0.85) + changes * cost(0.05)
        + times(core, f"(?i)[{COMMON}]") * cost(0.9 / len(COMMON)) + times(core, f"(?i)[{RARE}]") * cost(0.1 / len(RARE))
        + times(kinds, "d") * cost(1 / 10) + times(kinds, "s") * cost(1 / 2)
    )
    return ordinary - bits * F.length(core)


def _length_class(token: Column) -> Column:
    return F.least(F.floor(F.length(token) / 8), F.lit(16)).cast("int")


def _level(p: Column) -> Column:
    return F.least(F.floor(p * LEVELS), F.lit(LEVELS - 1)).cast("int")


def random_levels(candidates: DataFrame, false_share: float) -> DataFrame:
    """For each length class its number of strings ``n`` and the lowest level of p-values taken, null if none is.

    ``candidates`` holds each string's ``length_class`` and ``level``.

    Above a level lie N strings, of which R are expected to be random; the level is taken if (N - R) / N
    stays within ``false_share``.  Small classes get no benefit of the doubt: one more is added to N - R.
    Ordinary strings gather in the lowest level, so that one is taken only if half of its own are expected to be random.
    """
    counts = candidates.groupBy("length_class", "level").agg(F.count("*").alias("n"))
    above = Window.partitionBy("length_class").orderBy(F.desc("level"))
    upper = F.sum(F.when(F.col("level") >= LEVELS // 2, F.col("n"))).over(Window.partitionBy("length_class"))
    rated = counts.select(
        "length_class", "level", "n", F.sum("n").over(above).alias("taken"), (F.coalesce(upper, F.lit(0)) * 2 / LEVELS).alias("own_random"),
        (F.coalesce(upper, F.lit(0)) * 2 * (1 - F.col("level") / LEVELS)).alias("random"),
    )
    within = (F.col("taken") - F.col("random") + 1) / F.col("taken") <= false_share
    sound = (F.col("level") > 0) | (F.col("n") <= 2 * F.col("own_random"))
    return rated.groupBy("length_class").agg(F.min(F.when(within & sound, F.col("level"))).alias("least_level"), F.sum("n").alias("n"))


def find_secrets(docs: DataFrame, text: str = "text", false_share: float = 0.1, name: str = "secrets") -> DataFrame:
    """``docs`` with one more column ``name``: spans (start, kind_no, end, kind) sorted by start.

    Null and empty texts give an empty list.  Rows are kept as they are, repeated ones and those with null
    keys too.  Kinds are those of :data:`KINDS` and ``random``; random strings that overlap a known span
    are left out.  Texts of any length are searched whole, and an empty table gives an empty one.  ``docs`` is read
    twice: once to count p-values by length over all texts.
    """
    body = F.coalesce(docs[text], F.lit(""))
    strings = lambda t: F.filter(F.regexp_extract_all(t, F.lit(CANDIDATE), F.lit(0)), lambda s: s.rlike("[0-9]"))
    candidates = (
        docs.select(body.alias("body")).where(F.col("body").rlike(HINTS["random"]))
        .select(F.explode(strings(F.col("body"))).alias("token"))
        .select(_length_class(F.col("token")).alias("length_class"), _level(randomness(F.col("token"))).alias("level"))
    )
    # At most one row per length class, so a map of them goes along with every row.
    evidence_asked = F.greatest(F.lit(LEAST_EVIDENCE), F.log2(F.sum("n")) + SPARE_EVIDENCE)
    tested = random_levels(candidates, false_share).agg(
        F.struct(F.map_from_entries(F.collect_list(F.struct("length_class", "least_level"))).alias("levels"), evidence_asked.alias("evidence"))
    )
    number = len(KINDS)
    places = _spans(body, CANDIDATE, "random", number)
    token = lambda s: F.substring(body, s["start"] + 1, s["end"] - s["start"])
    among_many = lambda s: F.coalesce(F.element_at(F.col("__tested")["levels"], _length_class(token(s))), F.lit(LEVELS))
    alone = lambda s: F.when(evidence(token(s)) >= F.col("__tested")["evidence"], 1).otherwise(LEVELS)
    passes = lambda s: token(s).rlike("[0-9]") & (_level(randomness(token(s))) >= F.least(among_many(s), alone(s)))
    clear = lambda s: ~F.exists(F.col("__known"), lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    return (
        docs.withColumn("__tested", tested.scalar())
        .withColumn("__known", known_spans(body))
        .withColumn(name, F.array_sort(F.concat("__known", _where(body, "random", F.filter(places, lambda s: clear(s) & passes(s))))))
        .drop("__known", "__tested")
    )


def written_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; texts without secrets stay untouched.

    Overlapping spans are masked as one.  Null texts stay null.
    """
    found = find_secrets(docs, text, name="__secrets")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        new = s["start"] >= done["at"]
        kept = F.substring(found[text], done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(new, F.concat(done["out"], kept, F.lit(mask))).otherwise(done["out"]).alias("out"),
        )

    masked = F.aggregate(
        "__secrets", start, step,
        lambda done: F.concat(done["out"], F.substring(found[text], done["at"] + 1, F.length(found[text]))),
    )
    return found.withColumn(text, F.when(F.size("__secrets") > 0, masked).otherwise(found[text])).drop("__secrets")

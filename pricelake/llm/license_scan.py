"""Licenses in texts: stated phrases, and text blocks that hold most words of a license notice.

Notices are matched by an exact set-similarity join.  A sentence *contains* a notice's sentence if it has at least a given share of
its distinct words, in any order.  The notices' words are ordered by the number of texts they occur in, rarest first.  A block that
misses all of a notice's rarest words (its *prefix*) can't reach the share, so only blocks with such a word are looked at.  Of these, the
number of known words (length) and the places of the first common word in both orders (position) rule out most
pairs before the words in common are counted.

The notices are a small parameter, so they go along with every row as constants.  Everything is built from SQL functions.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters of words: digits, A-Z in either case, and everything beyond ASCII.
LETTERS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = f"[^{LETTERS}]+"
SENTENCE_END = r"[.!?;:]\s+|\n\s*\n"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Sentences are looked at in windows that overlap by half, so that any passage of so many words lies in one of them.
#: Each notice has the shortest that hold it, which keeps scattered words from looking like a notice.
PASSAGES = (8, 16, 32)

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Sentences by which texts usually state a license, as the licenses' own notices or their users write them.
NOTICES = {
    "mit": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "apache-2": [
        "Licensed under the Apache License, Version 2.0",
        "You may not use this file except in compliance with the License",
    ],
    "gpl-3": [
        "This work is licensed under the GNU General Public License, version 3",
        "either version 3 of the License, or (at your option) any later version",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "cc-by-sa": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
}


def words_of(text: str) -> list[str]:
    return re.findall(WORD, text.translate(str.maketrans(UPPER, LOWER)))


def _lower(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def _phrase(words: list[str]) -> str:
    """A pattern for words that stand consecutively, in either case."""
    return f"(?i)(?<![^{LETTERS}])" + f"[{LETTERS}]+".join(words) + f"(?![^{LETTERS}])"


def _n_words(text: Column) -> Column:
    """The number of words.  Cutting at what lies between words is much faster than looking for words."""
    parts = F.split(text, f"[{LETTERS}]+", -1)
    empty = lambda part: F.when(part == "", 1).otherwise(0)
    return F.when(F.size(parts) < 2, 1 - empty(F.get(parts, F.lit(0)))).otherwise(
        F.size(parts) - empty(F.get(parts, F.lit(0))) - empty(F.element_at(parts, -1))
    )


def _may_hold(lower: Column, words: list[str]) -> Column:
    """Whether all words may occur in a text in small letters; a cheap test before looking for them as whole words."""
    return reduce(lambda a, b: a & b, [lower.contains(w) for w in sorted(words, key=lambda w: -len(w))])


def word_frequencies(text: Column, docs: DataFrame, words: list[str]) -> dict[str, int]:
    """The number of texts that each of some words occurs in; one row per given word reaches the driver."""
    known = F.array(*map(F.lit, words))
    found = docs.select(F.explode(F.array_intersect(F.split(F.lower(text), f"[{LETTERS}]+", -1), known)).alias("word"))
    return {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def _literal_notice(label: str, ranks: list[int], share: float) -> Column:
    needed = math.ceil(share * len(ranks) - 1e-9)
    return F.struct(
        F.lit(label).alias("label"), F.array(*map(F.lit, ranks)).alias("ranks"), F.lit(needed).alias("needed"),
        F.array(*map(F.lit, ranks[: len(ranks) - needed + 1])).alias("prefix"),
    )


def find_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, list[str]] = NOTICES, text: str = "text", share: float = 0.9
) -> DataFrame:
    """``docs`` with one more column ``licenses``: n_words, n_phrases, first_word, last_word, phrase_labels, labels and score.

    ``n_phrases`` counts the places of all phrases; ``first_word`` and ``last_word`` are the places of the first and last one, in words from
    0, or null.  ``phrase_labels`` and ``labels`` are sorted and distinct; the latter also name the notices of which a sentence has
    at least ``share`` of the distinct words.  ``score`` is the greatest such share, 1 where a phrase stands and 0 without any finding.

    Null and empty texts have no words and no license.  Rows are kept as they are, repeated ones and those with null keys too; an empty
    table gives no rows.  Whole texts are read, however long.  ``docs`` is read twice: once to count in how many texts each notice word occurs.
    """
    body = F.coalesce(docs[text], F.lit(""))
    sets = [(label, len(words_of(n)), sorted(set(words_of(n)))) for label, sentences in notices.items() for n in sentences]
    if any(length > PASSAGES[-1] for _, length, _ in sets):
        raise ValueError(f"a notice may have at most {PASSAGES[-1]} words; cut it into sentences")
    vocabulary = sorted({w for _, _, words in sets for w in words})
    seen = word_frequencies(body, docs, vocabulary)
    rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (seen.get(w, 0), w)))}
    known = {length: [] for length in PASSAGES}
    for label, length, words in sets:
        known[next(p for p in PASSAGES if p >= length)].append(_literal_notice(label, sorted(rank[w] for w in words), share))
    rarest = sorted({w for _, _, words in sets for w in sorted(words, key=rank.get)[: len(words) - math.ceil(share * len(words) - 1e-9) + 1]})

    ranks = F.create_map(*[F.lit(x) for pair in rank.items() for x in pair])
    any_rare = f"(?i)(?<![^{LETTERS}])(?:{'|'.join(rarest)})(?![^{LETTERS}])"

    def windows(words: Column, length: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - length, F.lit(1)), F.lit(length))
        return F.transform(starts, lambda i: F.slice(words, i, 2 * length))

    def ranked(words: Column) -> Column:
        return F.array_sort(F.array_distinct(F.array_compact(F.transform(words, lambda w: F.try_element_at(ranks, w)))))

    def contained(block: Column, notice: Column) -> Column:
        """How many of the notice's words the block has, or null if the filters rule out that they are enough."""
        size, needed = F.size(block), notice["needed"]
        shared = F.array_intersect(notice["prefix"], F.slice(block, F.lit(1), F.greatest(size - needed + 1, F.lit(0))))
        first = F.get(shared, F.lit(0))
        left = F.least(F.size(notice["ranks"]) - F.array_position(notice["ranks"], first), size - F.array_position(block, first)) + 1
        common = F.size(F.array_intersect(notice["ranks"], block))
        return F.when((size >= needed) & first.isNotNull(), F.when(left >= needed, F.when(common >= needed, common / F.size(notice["ranks"]))))

    def matches(block: Column, notices: list[Column]) -> Column:
        rated = F.transform(F.array(*notices), lambda n: F.struct(n["label"].alias("label"), contained(block, n).alias("share")))
        return F.filter(rated, lambda m: m["share"].isNotNull())

    sentences = F.filter(F.split(body, SENTENCE_END, -1), lambda s: s.rlike(any_rare))
    words = F.transform(sentences, lambda s: F.regexp_extract_all(_lower(s), F.lit(WORD), F.lit(0)))
    nothing = F.array().cast("array<struct<label: string, share: double>>")
    in_passages = lambda length, notices: F.flatten(
        F.transform(F.flatten(F.transform(words, lambda w: windows(w, length))), lambda block: matches(ranked(block), notices))
    )
    may_match = reduce(lambda a, b: a | b, [F.col("__lower").contains(w) for w in rarest], F.lit(False))
    found = F.when(may_match, F.concat(*[in_passages(length, notices) for length, notices in known.items() if notices])).otherwise(nothing)

    patterns = {_phrase(words_of(phrase)): label for phrase, label in phrases.items()}
    any_phrase = "|".join(patterns)
    lower = F.col("__lower")
    places = [F.when(_may_hold(lower, words_of(phrase)), F.regexp_count(body, F.lit(p))).otherwise(0) for phrase, p in zip(phrases, patterns)]
    counts, n_phrases = F.col("__counts"), F.aggregate("__counts", F.lit(0), lambda a, b: a + b)
    first = F.when(n_phrases > 0, _n_words(F.get(F.split(body, any_phrase, 2), F.lit(0))))
    last = F.when(n_phrases > 0, _n_words(F.regexp_extract(body, f"(?s)^(.*)(?:{any_phrase})", 1)))
    stated = F.array_sort(F.array_distinct(F.array_compact(F.array(*[F.when(counts[i] > 0, F.lit(label)) for i, label in enumerate(patterns.values())]))))
    return (
        docs.withColumn("__lower", F.lower(body))
        .withColumn("__counts", F.array(*places))
        .withColumn("__found", found)
        .withColumn("__stated", stated)
        .withColumn(
            "licenses",
            F.struct(
                _n_words(body).cast("long").alias("n_words"), n_phrases.cast("long").alias("n_phrases"),
                first.cast("long").alias("first_word"), last.cast("long").alias("last_word"), F.col("__stated").alias("phrase_labels"),
                F.array_sort(F.array_union("__stated", F.transform("__found", lambda m: m["label"]))).alias("labels"),
                F.when(n_phrases > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("__found", lambda m: m["share"])), F.lit(0.0))).alias("score"),
            ),
        )
        .drop("__lower", "__counts", "__found", "__stated")
    )

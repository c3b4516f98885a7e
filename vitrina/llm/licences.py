"""Finds licence notices through an index of their rare words, in column expressions only.

The index lists, for the words of each notice's key phrase that the fewest
documents hold, the notice and the word's place in it.  Every such word in a text
proposes where a notice would start.  Starts that all indexed words of a notice
agree on remain, and the whole key phrase must stand there word by word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
INDEXED_WORDS = 2


@dataclass(frozen=True)
class Notice:
    """The words of a notice; ``key`` must occur in full, the rest may differ in part."""

    label: str
    text: str
    key: str
    base: bool = False


#: Common notices in lower case without signs.  Base phrases are reported with all their places.
NOTICES = [
    Notice("cc-by", "cc by", "cc by", base=True),
    Notice("gpl", "general public license", "general public license", base=True),
    Notice("reserved", "all rights reserved", "all rights reserved", base=True),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    Notice("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Notice("bsd", "redistribution and use in source and binary forms", "source and binary forms"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("agpl-3.0", "licensed under the gnu affero general public license version 3", "affero general public license"),
    Notice("artistic-2.0", "licensed under the artistic license 2 0", "artistic license 2 0"),
    Notice("bsd-3-clause", "endorse or promote products derived from this software without specific prior written permission",
           "endorse or promote products derived from this software"),
    Notice("bsl-1.0", "distributed under the boost software license version 1 0", "boost software license"),
    Notice("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    Notice("cc-by-nc", "licensed under a creative commons attribution noncommercial license", "commons attribution noncommercial"),
    Notice("cc-by-sa", "licensed under a creative commons attribution sharealike license", "commons attribution sharealike"),
    Notice("cc0-1.0", "cc0 1 0 universal public domain dedication", "cc0 1 0"),
    Notice("cddl-1.0", "subject to the terms of the common development and distribution license", "common development and distribution license"),
    Notice("epl-2.0", "made available under the terms of the eclipse public license 2 0", "eclipse public license"),
    Notice("eupl", "licensed under the european union public licence", "european union public licence"),
    Notice("gfdl", "under the terms of the gnu free documentation license", "gnu free documentation license"),
    Notice("gpl-2.0", "published by the free software foundation either version 2 of the license", "foundation either version 2 of the license"),
    Notice("gpl-3.0", "published by the free software foundation either version 3 of the license", "foundation either version 3 of the license"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
           "for any purpose with or without fee"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "free of charge to any person obtaining a copy"),
    Notice("odbl", "made available under the open database license", "open database license"),
    Notice("ofl-1.1", "licensed under the sil open font license version 1 1", "sil open font license"),
    Notice("public-domain", "released into the public domain", "into the public domain"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Notice("zlib", "this software is provided as is without any express or implied warranty", "as is without any express or implied warranty"),
]


def _with_words(docs: DataFrame) -> DataFrame:
    """Adds ``words``, the lower-cased words of each text; empty for a NULL text."""
    plain = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), UPPER, LOWER)
    return docs.withColumn("words", F.filter(F.split(plain, NO_WORD), lambda word: word != ""))


def word_frequencies(words: DataFrame, notices: list[Notice]) -> dict[str, int]:
    """In how many texts each notice word occurs; as many numbers as the notices have words."""
    known = sorted({word for notice in notices for word in notice.text.split()})
    held = words.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, known)))).alias("word"))
    found = {row.word: row.n for row in held.groupBy("word").agg(F.count("*").alias("n")).collect()}
    return {word: found.get(word, 0) for word in known}


def _key_offset(notice: Notice) -> int:
    """Where the key phrase stands in the notice."""
    words, key = notice.text.split(), notice.key.split()
    return next(i for i in range(len(words)) if words[i:i + len(key)] == key)


def _postings(notices: list[Notice], common: dict[str, int], rank: int) -> dict[str, list[tuple[int, int]]]:
    """For the word of each key phrase that is rarest but for ``rank`` others: the notice and the word's place in the phrase."""
    index: dict[str, list[tuple[int, int]]] = {}
    for number, notice in enumerate(notices):
        key = notice.key.split()
        place = sorted(range(len(key)), key=lambda i: (common[key[i]], i))[min(rank, len(key) - 1)]
        index.setdefault(key[place], []).append((number, place))
    return index


def _proposed(index: dict[str, list[tuple[int, int]]]) -> Column:
    """The starts that the indexed words among ``hits`` propose, each as notice * 2^32 + start."""
    lists = F.create_map(*[x for word, postings in index.items() for x in (
        F.lit(word), F.array(*[F.struct(F.lit(n).cast("long").alias("notice"), F.lit(i).alias("place")) for n, i in postings]))])
    known = F.filter("hits", lambda hit: hit["word"].isin(*index))
    return F.flatten(F.transform(known, lambda hit: F.transform(
        F.filter(F.try_element_at(lists, hit["word"]), lambda posting: posting["place"] <= hit["place"]),
        lambda posting: posting["notice"] * (1 << 32) + hit["place"] - posting["place"])))


def _place(notices: list[Notice], start: Column) -> Column:
    """Describes the notice at an encoded start; NULL unless its key phrase stands there."""
    table = F.array(*[F.struct(
        F.lit(n.label).alias("label"), F.lit(n.base).alias("base"), F.lit(_key_offset(n)).alias("offset"),
        F.array(*map(F.lit, n.key.split())).alias("key"), F.array(*map(F.lit, n.text.split())).alias("text")) for n in notices])
    notice, first = F.get(table, F.shiftright(start, 32).cast("int")), (start % (1 << 32)).cast("int")
    same = F.filter(notice["text"], lambda word, i: F.get("words", first - notice["offset"] + i) == word)
    return F.when(F.slice("words", first + 1, F.size(notice["key"])) == notice["key"], F.struct(
        first.alias("start"), (F.size(same) / F.size(notice["text"])).alias("share"), notice["label"].alias("label"),
        notice["base"].alias("base")))


def find_licences(docs: DataFrame, notices: list[Notice] | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and ``places``: start word, share of the notice, label and base of each notice found.

    NULL and empty texts have no words and no places; repeated rows have the same; other columns are ignored.
    """
    notices = notices or NOTICES
    words = _with_words(docs.select("doc_id", "text")).drop("text")
    common = word_frequencies(words, notices)
    indexes = [_postings(notices, common, rank) for rank in range(INDEXED_WORDS)]
    indexed = sorted({word for index in indexes for word in index})
    hits = F.filter(F.transform("words", lambda word, place: F.when(word.isin(indexed), F.struct(
        place.alias("place"), word.alias("word")))), lambda hit: hit.isNotNull())
    found = words.withColumn("hits", F.when(F.arrays_overlap("words", F.array(*map(F.lit, indexes[0]))), hits).otherwise(
        F.array().cast("array<struct<place:int,word:string>>")))
    agreed = _proposed(indexes[0])
    for index in indexes[1:]:
        agreed = F.array_intersect(agreed, _proposed(index))
    return found.withColumn("starts", agreed).select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.array_compact(F.transform("starts", lambda start: _place(notices, start))).alias("places"))


def digest(found: DataFrame) -> DataFrame:
    """Counts and labels per document; the score is the best notice's share of matching words."""
    base = F.filter("places", lambda p: p["base"])
    starts = F.transform(base, lambda p: p["start"].cast("long"))
    labels = [F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
              for places in (base, F.col("places"))]
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels[0].alias("base_labels"), labels[1].alias("labels"),
                        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).cast("double").alias("score"))

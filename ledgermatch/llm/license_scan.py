"""Finding licence notices with a positional index of rare words.

The index is built from passages of licence texts. Of each it keeps the three words
that the fewest documents contain, each with its position. A document's words
are looked up there; a hit at position i of a word that stands at position p in
a licence text says that the text would start at i - p. Where two hits agree on
the start, the notice's key phrase is checked word by word at its place. All of
it works within a row, by sorting the hits, so time grows in line with a
document's length (up to the sort) and nothing but word counts is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.text import ascii_lower, computed_once, fresh, text_or_empty

#: Runs of ASCII letters, digits and all other characters beyond ASCII are words.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANCHORS = 3

#: (label, licence text, key phrase that must be found). The first three are
#: the names of licences; the others are passages of notices. Labels with a version
#: or variant come from passages whose key phrase tells it from its relatives, and
#: stand beside the label of the family.
NOTICES = (
    ("mit", "mit license", "mit license"),
    ("apache", "apache license", "apache license"),
    ("gpl", "general public license", "general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "may not use this file except in compliance"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "you can redistribute it and or modify it"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee is hereby granted"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("apache-2.0", "apache license version 2 0", "apache license version 2 0"),
    ("gpl-2.0-or-later", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version", "gnu general public license as published by the free software foundation either version 2 of the license"),
    ("gpl-3.0-or-later", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version", "gnu general public license as published by the free software foundation either version 3 of the license"),
    ("lgpl-2.1-or-later", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version", "gnu lesser general public license as published by the free software foundation either version 2 1 of the license"),
    ("lgpl-3.0-or-later", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version", "gnu lesser general public license as published by the free software foundation either version 3 of the license"),
    ("agpl-3.0-or-later", "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version", "gnu affero general public license as published by the free software foundation either version 3 of the license"),
    ("bsd-3-clause", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission", "may be used to endorse or promote products derived from this software"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("epl-1.0", "this program and the accompanying materials are made available under the terms of the eclipse public license v1 0", "eclipse public license v1 0"),
    ("epl-2.0", "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0", "eclipse public license 2 0"),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software", "will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software released into the public domain"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work", "waived all copyright and related or neighboring rights"),
)
N_NAMES = 3


def _literal(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def document_counts(documents: DataFrame, vocabulary: list[str]) -> tuple[int, dict[str, int]]:
    """How many documents there are, and how many have each word of the vocabulary.

    The driver gets at most one row per word of the vocabulary.
    """
    found = F.array_intersect(F.split(ascii_lower(text_or_empty()), NOT_WORD), _literal(vocabulary))
    marked = F.array_append(found, F.lit(""))
    counts = documents.select(F.explode(marked).alias("word")).groupBy("word").count().collect()
    by_word = {r["word"]: r["count"] for r in counts}
    return by_word.pop("", 0), by_word


def scan_licenses(documents: DataFrame, out: str = "licenses", min_score: float = 0.5) -> DataFrame:
    """``documents`` with a struct column ``out``: ``n_words`` and ``matches``.

    ``matches`` has ``notice`` (index in ``NOTICES``), ``start`` (word, from 0)
    and ``score``, the share of the notice's words found in place, weighted by
    inverse document frequency. Matches score at least ``min_score``. Null and
    empty texts have no words and no matches. An input column called ``out`` is
    replaced.
    """
    notices = [(label, text.split(), key.split()) for label, text, key in NOTICES]
    total, seen = document_counts(documents, sorted({w for _, text, _ in notices for w in text}))
    idf = lambda word: math.log((total + 1) / (seen.get(word, 0) + 0.5))
    postings: dict[str, list[tuple[int, int]]] = {}
    details = []
    for n, (_, text, key) in enumerate(notices):
        for at in sorted(range(len(text)), key=lambda p: (-idf(text[p]), p))[:ANCHORS]:
            postings.setdefault(text[at], []).append((n, at))
        key_at = next(i for i in range(len(text)) if text[i : i + len(key)] == key)
        weights = [max(idf(word), 1e-6) for word in text]
        details.append(F.struct(
            _literal(text).alias("text"),
            F.array(*(F.lit(x / sum(weights)) for x in weights)).alias("weights"),
            _literal(key).alias("key"),
            F.lit(key_at).alias("key_at"),
        ))
    by_word = F.create_map(*(
        x for word, places in sorted(postings.items())
        for x in (F.lit(word), F.array(*(F.struct(F.lit(n).alias("n"), F.lit(p).alias("p")) for n, p in places)))
    ))

    w, hits, starts, info = fresh(documents, "_words", "_hits", "_starts", "_info")
    df = documents.withColumn(w, F.array_remove(F.split(ascii_lower(text_or_empty()), NOT_WORD), ""))
    df = df.withColumn(hits, F.filter(
        F.transform(w, lambda x, i: F.when(x.isin(*postings), i)), lambda i: i.isNotNull()
    ))
    # Only the few texts with a rare licence word go on; `info` is built for them alone.
    would_start = F.flatten(F.transform(hits, lambda i: F.transform(
        F.element_at(by_word, F.get(w, i)), lambda q: F.struct(q["n"].alias("n"), (i - q["p"]).alias("start"))
    )))
    df = df.withColumn(starts, F.when(F.size(hits) > 1, F.sort_array(would_start)))
    df = df.withColumn(info, F.when(F.size(starts) > 1, F.array(*details)))

    def agreed(x: Column, i: Column) -> Column:
        again = F.coalesce(F.get(starts, i + 1) == x, F.lit(False))
        counted = F.coalesce(F.get(starts, i - 1) == x, F.lit(False))
        return again & ~counted

    def verified(x: Column) -> Column:
        notice = F.get(info, x["n"])
        at = x["start"] + notice["key_at"]
        return (at >= 0) & (F.slice(w, F.greatest(at, F.lit(0)) + 1, F.size(notice["key"])) == notice["key"])

    def scored(x: Column) -> Column:
        notice = F.get(info, x["n"])
        in_place = F.zip_with(notice["weights"], F.transform(
            notice["text"], lambda word, k: F.coalesce(F.get(w, x["start"] + k) == word, F.lit(False))
        ), lambda weight, same: F.when(same, weight).otherwise(0.0))
        score = F.least(F.lit(1.0), F.aggregate(in_place, F.lit(0.0), lambda a, b: a + b))
        return F.struct(x["n"].alias("notice"), x["start"].alias("start"), score.alias("score"))

    matches = F.filter(
        F.transform(F.filter(F.filter(starts, agreed), verified), scored), lambda x: x["score"] >= min_score
    )
    none = F.array().cast("array<struct<notice:int,start:int,score:double>>")
    found = F.struct(F.size(w).cast("long").alias("n_words"), F.coalesce(matches, none).alias("matches"))
    return df.drop(out).select("*", computed_once(found, out)).drop(w, hits, starts, info)

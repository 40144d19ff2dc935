"""Finding licence notices in files, in built-in Spark expressions.

A small index holds, for each notice, its two rarest words and where they
stand. A file's words are looked up in it; where both words stand at the same
distance as in the notice, the notice's key phrase is verified word by word.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (label, notice, key phrase that must stand in the text). A notice's other
# words only raise the score.
NOTICES = (
    ("mit", "released under the mit license", "under the mit license"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3",
     "gnu general public license version 3"),
    ("gpl-2", "this work is licensed under the gnu general public license version 2",
     "gnu general public license version 2"),
    ("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "granted free of charge to any person obtaining a copy"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
     "distribute this software for any purpose with or without fee"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software released into the public domain"),
    # Headers of source files. Some grant one version only, without "either".
    ("gpl-3", "under the terms of the gnu general public license as published by the free software foundation "
     "either version 3 of the license or at your option any later version",
     "gnu general public license as published by the free software foundation either version 3"),
    ("gpl-3", "under the terms of the gnu general public license as published by the free software foundation "
     "version 3 of the license", "gnu general public license as published by the free software foundation version 3"),
    ("gpl-2", "under the terms of the gnu general public license as published by the free software foundation "
     "either version 2 of the license or at your option any later version",
     "gnu general public license as published by the free software foundation either version 2"),
    ("gpl-2", "under the terms of the gnu general public license as published by the free software foundation "
     "version 2 of the license", "gnu general public license as published by the free software foundation version 2"),
    ("lgpl", "under the terms of the gnu library general public license as published by the free software foundation",
     "gnu library general public license"),
    ("agpl-3", "under the terms of the gnu affero general public license as published by the free software foundation "
     "either version 3 of the license or at your option any later version",
     "gnu affero general public license as published by the free software foundation either version 3"),
    # Versions of the lesser licence, as headers and titles name them; each also has the family's label.
    ("lgpl-2.1", "gnu lesser general public license as published by the free software foundation either version 2 1 of "
     "the license",
     "gnu lesser general public license as published by the free software foundation either version 2 1"),
    ("lgpl-3", "gnu lesser general public license as published by the free software foundation either version 3 of the "
     "license", "gnu lesser general public license as published by the free software foundation either version 3"),
    ("lgpl-2.1", "gnu lesser general public license version 2 1 february 1999",
     "gnu lesser general public license version 2 1"),
    ("lgpl-3", "gnu lesser general public license version 3 29 june 2007",
     "gnu lesser general public license version 3"),
    ("agpl-3", "gnu affero general public license version 3 19 november 2007",
     "gnu affero general public license version 3"),
    # Clauses that tell the BSD licences apart. A text with the last one mostly has the other too.
    ("bsd-3", "nor the names of its contributors may be used to endorse or promote products derived from this software "
     "without specific prior written permission",
     "names of its contributors may be used to endorse or promote products derived from this software"),
    ("bsd-4", "all advertising materials mentioning features or use of this software must display the following "
     "acknowledgement", "advertising materials mentioning features or use of this software must display"),
    ("mpl-2", "mozilla public license version 2 0", "mozilla public license version 2"),
    ("epl-2", "made available under the terms of the eclipse public license v 2 0", "eclipse public license v 2"),
    ("epl-2", "eclipse public license version 2 0", "eclipse public license version 2"),
    ("boost", "distributed under the boost software license version 1 0", "boost software license version 1"),
    ("zlib", "altered source versions must be plainly marked as such and must not be misrepresented as being the "
     "original software", "altered source versions must be plainly marked as such"),
    ("cc0", "creative commons cc0 1 0 universal", "cc0 1 0"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by", "creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    ("cc-by-sa", "creative commons attribution sharealike 4 0 international license",
     "creative commons attribution sharealike"),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0 international license",
     "creative commons attribution noncommercial"),
)
# Labels of the identifiers in "SPDX-License-Identifier" lines of source files.
# Endings such as "-only" may follow.
IDENTIFIERS = {
    "AGPL-3.0": "agpl-3", "Apache-2.0": "apache-2", "BSD-2-Clause": "bsd-2", "BSD-3-Clause": "bsd-3",
    "BSD-4-Clause": "bsd-4", "BSL-1.0": "boost", "CC-BY-4.0": "cc-by", "CC-BY-NC": "cc-by-nc", "CC-BY-SA": "cc-by-sa",
    "CC0-1.0": "cc0", "EPL-2.0": "epl-2", "GPL-2.0": "gpl-2", "GPL-3.0": "gpl-3", "ISC": "isc", "LGPL-2.1": "lgpl-2.1",
    "LGPL-3.0": "lgpl-3", "MIT": "mit", "MPL-2.0": "mpl-2", "Unlicense": "unlicense", "Zlib": "zlib",
}
# The notices whose places are reported one by one.
BASE = ("under the mit license", "apache license version 2", "cc by nc")


def _identifier_lines() -> list[tuple[str, str, str]]:
    """A notice for each of the identifiers."""
    lines = {f"spdx license identifier {' '.join(re.split(BREAK, name.lower()))}": label
             for name, label in IDENTIFIERS.items()}
    return [(label, line, line) for line, label in lines.items()]


def _index(notices) -> list[tuple]:
    """(label, notice words, phrase words, place of the phrase, the rarest two
    words of the phrase and their places in it) of each notice."""
    seen = Counter(word for _, notice, _ in notices for word in set(notice.split()))
    out = []
    for label, notice, phrase in notices:
        words, key = notice.split(), phrase.split()
        at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        # A word's rarity is its inverse document frequency among the notices. Numbers are common in any text.
        rarity = {word: math.log(len(notices) / seen[word]) for word in key}
        rare = sorted(range(len(key)), key=lambda i: (key[i].isdigit(), -rarity[key[i]], -len(key[i]), i))[:2]
        out.append((label, words, key, at, key[rare[0]], rare[0], key[rare[1]], rare[1]))
    return out


def _literal(entry: tuple) -> Column:
    label, words, key, at, first, first_at, second, second_at = entry
    return F.struct(
        F.lit(label).alias("label"), F.array(*map(F.lit, words)).alias("words"), F.array(*map(F.lit, key)).alias("key"),
        F.lit(at).alias("at"), F.lit(first).alias("first"), F.lit(first_at).alias("first_at"),
        F.lit(second).alias("second"), F.lit(second_at).alias("second_at"),
        F.lit(" ".join(key) in BASE).alias("base"))


def find_licenses(docs: DataFrame, text: str = "text", notices=(*NOTICES, *_identifier_lines())) -> DataFrame:
    """Add ``n_words`` and ``licenses``, the licence notices in each text.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case. A notice found has ``label``, ``base`` (one of the short
    standard phrases), ``start`` (place of its key phrase in words, from 0) and
    ``score`` (share of the notice's words that stand where the notice has
    them). Every place of every phrase is listed. A NULL or empty text has no
    words. Columns named like the added ones are replaced.
    """
    index = _index(notices)
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    split = docs.withColumn("_words", F.array_remove(F.split(lower, BREAK), ""))
    rare = sorted({entry[4] for entry in index})
    words = F.col("_words")
    looked_up = split.withColumn("_hits", F.array_compact(F.transform(
        words, lambda w, i: F.when(w.isin(rare), i))))

    def notices_at(hit: Column) -> Column:
        def stands(entry: Column) -> Column:
            start = hit - entry["first_at"]
            return ((F.get(words, hit) == entry["first"]) & (start >= 0)
                    & (F.get(words, start + entry["second_at"]) == entry["second"])
                    & (F.slice(words, F.greatest(start, F.lit(0)) + 1, F.size(entry["key"])) == entry["key"]))

        def found(entry: Column) -> Column:
            start = hit - entry["first_at"]
            same = F.size(F.filter(entry["words"], lambda w: w.isNotNull()))
            agree = F.aggregate(F.transform(entry["words"], lambda w, i: F.when(
                F.get(words, start - entry["at"] + i) == w, 1).otherwise(0)), F.lit(0), lambda a, b: a + b)
            return F.struct(entry["label"].alias("label"), entry["base"].alias("base"),
                            start.cast("long").alias("start"), (agree / same).alias("score"))

        return F.transform(F.filter(F.array(*map(_literal, index)), stands), found)

    found = F.flatten(F.transform("_hits", notices_at))
    kind = "array<struct<label: string, base: boolean, start: bigint, score: double>>"
    return (looked_up.withColumn("n_words", F.size(words).cast("long"))
            .withColumn("licenses", F.when(F.size("_hits") > 0, found).otherwise(F.array().cast(kind)))
            .drop("_words", "_hits"))

"""Find licences by their sentences.

A text is cut into sentences, each is normalised (lower case, one space between
runs of letters and digits) and looked up among known licence sentences.  The
identifiers found, in order and without the sentences between them, are matched
with the sequences that licences consist of.  Everything is built-in functions on
one row at a time: no shuffle, no Python.

Licence texts are often wrapped, while short notices end with their line, so a
text is read twice: once with line ends as sentence ends and once as white space.  In
the second reading a sentence also ends at a blank line and before a line that opens
like a known sentence, so that titles and copyright lines stay apart from what follows.

In a known sentence ``<name>`` stands for the words that name an owner.  Callers can pass
sentences and rules of their own.

Null and empty texts hold no licence.  Rows are judged one by one, so repeated
rows repeat their findings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stands for any words in a known sentence.
NAME = "<name>"

# Sentences of licence notices and texts, normalised; a sentence's identifier is its key.
SENTENCES = {
    "mit notice": "released under the mit license",
    "mit notice, licensed": "licensed under the mit license",
    "mit grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
        " documentation files the software to deal in the software without restriction including without limitation the"
        " rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit"
        " persons to whom the software is furnished to do so subject to the following conditions"
    ),
    "mit condition": (
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of"
        " the software"
    ),
    "mit warranty": (
        "the software is provided as is without warranty of any kind express or implied including but not limited to the"
        " warranties of merchantability fitness for a particular purpose and noninfringement"
    ),
    "apache 2 notice": "licensed under the apache license version 2 0",
    "apache 2 header": "licensed under the apache license version 2 0 the license",
    "apache 2 compliance": "you may not use this file except in compliance with the license",
    "apache 2 copy": "you may obtain a copy of the license at http www apache org licenses license 2 0",
    "gpl 2 notice": "this work is licensed under the gnu general public license version 2",
    "gpl 3 notice": "this work is licensed under the gnu general public license version 3",
    "gpl 2 or later": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public"
        " license as published by the free software foundation either version 2 of the license or at your option any later"
        " version"
    ),
    "gpl 3 or later": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public"
        " license as published by the free software foundation either version 3 of the license or at your option any later"
        " version"
    ),
    "gpl terms": (
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free"
        " software foundation"
    ),
    "gpl 2 or later choice": "either version 2 of the license or at your option any later version",
    "gpl 3 or later choice": "either version 3 of the license or at your option any later version",
    "gpl 2 choice": "version 2",
    "gpl 2 choice, long": "version 2 of the license",
    "gpl 3 choice": "version 3",
    "gpl 3 choice, long": "version 3 of the license",
    "gpl warranty": (
        "this program is distributed in the hope that it will be useful but without any warranty without even the implied"
        " warranty of merchantability or fitness for a particular purpose"
    ),
    "bsd grant": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the"
        " following conditions are met"
    ),
    "bsd source": (
        "redistributions of source code must retain the above copyright notice this list of conditions and the following"
        " disclaimer"
    ),
    "bsd binary": (
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following"
        " disclaimer in the documentation and or other materials provided with the distribution"
    ),
    "bsd endorsement": (
        "neither the name of <name> nor the names of its contributors may be used to endorse or promote products derived"
        " from this software without specific prior written permission"
    ),
    "bsd warranty": (
        "this software is provided by <name> as is and any express or implied warranties including but not limited to the"
        " implied warranties of merchantability and fitness for a particular purpose are disclaimed"
    ),
    "isc grant": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"
        " provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "mpl 2 notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc by notice": "licensed under cc by 4 0",
    "cc by-sa notice": "licensed under cc by sa 4 0",
    "cc by-nc notice": "licensed under cc by nc 4 0",
    "cc by-nd notice": "licensed under cc by nd 4 0",
    "cc by notice, long": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc by-sa notice, long": "this work is licensed under a creative commons attribution sharealike 4 0 international license",
    "cc by-nc notice, long": "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    "cc by-nd notice, long": "this work is licensed under a creative commons attribution noderivatives 4 0 international license",
    "unlicense grant": "this is free and unencumbered software released into the public domain",
    "reserved": "all rights reserved",
}
SENTENCES |= {
    "lgpl terms": SENTENCES["gpl terms"].replace("gnu general", "gnu lesser general"),
    "agpl terms": SENTENCES["gpl terms"].replace("gnu general", "gnu affero general"),
    "gpl 2.1 or later choice": "either version 2 1 of the license or at your option any later version",
}
# A comma or a semicolon may stand before the choice of a version.
SENTENCES |= {
    f"{family} terms, {name[4:]}": f"{SENTENCES[f'{family} terms']} {sentence}"
    for family in ("gpl", "lgpl", "agpl")
    for name, sentence in SENTENCES.items()
    if name.startswith("gpl") and "choice" in name
}

# Licences and the sentences, in order, that state each.
RULES = [
    ("MIT", ["mit notice"]),
    ("MIT", ["mit notice, licensed"]),
    ("MIT", ["mit grant", "mit condition"]),
    ("Apache-2.0", ["apache 2 notice"]),
    ("Apache-2.0", ["apache 2 header", "apache 2 compliance"]),
    ("GPL-2.0-only", ["gpl 2 notice"]),
    ("GPL-3.0-only", ["gpl 3 notice"]),
    ("GPL-2.0-or-later", ["gpl 2 or later"]),
    ("GPL-3.0-or-later", ["gpl 3 or later"]),
    *[
        (licence, sequence)
        for licence, family, choice in [
            ("GPL-2.0-only", "gpl", "2 choice"),
            ("GPL-2.0-only", "gpl", "2 choice, long"),
            ("GPL-3.0-only", "gpl", "3 choice"),
            ("GPL-3.0-only", "gpl", "3 choice, long"),
            ("GPL-2.0-or-later", "gpl", "2 or later choice"),
            ("GPL-3.0-or-later", "gpl", "3 or later choice"),
            ("LGPL-2.1-or-later", "lgpl", "2.1 or later choice"),
            ("LGPL-3.0-or-later", "lgpl", "3 or later choice"),
            ("AGPL-3.0-or-later", "agpl", "3 or later choice"),
        ]
        for sequence in ([f"{family} terms", f"gpl {choice}"], [f"{family} terms, {choice}"])
    ],
    ("BSD-3-Clause", ["bsd grant", "bsd source", "bsd binary", "bsd endorsement"]),
    ("BSD-2-Clause", ["bsd grant", "bsd source", "bsd binary", "bsd warranty"]),
    ("ISC", ["isc grant"]),
    ("Unlicense", ["unlicense grant"]),
    ("MPL-2.0", ["mpl 2 notice"]),
    ("CC-BY-4.0", ["cc by notice"]),
    ("CC-BY-SA-4.0", ["cc by-sa notice"]),
    ("CC-BY-NC-4.0", ["cc by-nc notice"]),
    ("CC-BY-ND-4.0", ["cc by-nd notice"]),
    ("CC-BY-4.0", ["cc by notice, long"]),
    ("CC-BY-SA-4.0", ["cc by-sa notice, long"]),
    ("CC-BY-NC-4.0", ["cc by-nc notice, long"]),
    ("CC-BY-ND-4.0", ["cc by-nd notice, long"]),
    ("all rights reserved", ["reserved"]),
]

#: Every known sentence holds one of these, so texts without any need not be cut up.
#: Single words only: between words a text may have any white space or punctuation.
MARKERS = ["licens", "permission", "permitted", "redistributions", "warranty", "reserved", "version", "contributors", "warranties", "unencumbered"]

#: The full stop of "v. 2.0" ends no sentence.
SENTENCE_END = r"(?<=[.!?:;])(?<!\bv\.)\s+"
BLANK_LINE = r"\n[^\p{L}\p{N}\n]*\n"
#: So many first words tell a known sentence from the middle of all others.
OPENING_WORDS = 9


def opening_line(sentences: dict[str, str]) -> str:
    """Pattern of a line end before the opening of a known sentence."""
    openings = set()
    for sentence in sentences.values():
        words = sentence.split(NAME)[0].split()
        if len(words) >= OPENING_WORDS or NAME in sentence:
            openings.add(r"[^\p{L}\p{N}]+".join(words[:OPENING_WORDS]))
    return rf"\n(?=[^\p{{L}}\p{{N}}\n]*(?:{'|'.join(sorted(openings))})\b)" if openings else BLANK_LINE


def sentence_ids(text: Column, boundary: str, sentences: dict[str, str] = SENTENCES) -> Column:
    """Identifiers of the known sentences of a text, in order."""
    exact = [(name, sentence) for name, sentence in sentences.items() if NAME not in sentence]
    known = F.create_map(*[F.lit(part) for name, sentence in exact for part in (sentence, name)]) if exact else F.lit(None).cast("map<string, string>")
    named = [(name, f"^{sentence.replace(NAME, '.+')}$") for name, sentence in sentences.items() if NAME in sentence]
    normalised = F.transform(
        F.split(F.lower(text), boundary), lambda s: F.trim(F.regexp_replace(s, r"[^\p{L}\p{N}]+", " "))
    )

    def identified(sentence: Column) -> Column:
        return F.coalesce(F.try_element_at(known, sentence), *[F.when(sentence.rlike(pattern), name) for name, pattern in named])

    return F.filter(F.transform(normalised, identified), lambda name: name.isNotNull())


def stated_licences(ids: Column, rules: list[tuple[str, list[str]]] = RULES) -> Column:
    """Structs ``licence, sentences`` of the rules whose sequence occurs in the identifiers."""
    joined = F.concat(F.lit("|"), F.array_join(ids, "|"), F.lit("|"))
    found = [
        F.when(
            F.contains(joined, F.lit(f"|{'|'.join(sequence)}|")),
            F.struct(F.lit(licence).alias("licence"), F.array(*map(F.lit, sequence)).alias("sentences")),
        )
        for licence, sequence in rules
    ]
    return F.filter(F.array(*found), lambda rule: rule.isNotNull())


def find_licences(text: Column, sentences: dict[str, str] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES) -> Column:
    """All licences that a text states, each rule once, in the order of their names.

    ``sentences`` maps identifiers to normalised sentences, ``rules`` lists licences with the
    identifiers that state them in order.
    """
    ends = rf"{SENTENCE_END}|\n", f"{SENTENCE_END}|{BLANK_LINE}|{opening_line(sentences)}"
    return F.array_sort(reduce(F.array_union, [stated_licences(sentence_ids(text, end, sentences), rules) for end in ends]))


def may_state_licence(text: Column) -> Column:
    """Whether a text holds a word that every known sentence needs."""
    spaced = F.lower(text)
    return reduce(Column.__or__, [F.contains(spaced, F.lit(marker)) for marker in MARKERS])


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences stated in documents: a row for each document and matched rule."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    stated = docs.where(may_state_licence(F.col("text"))).select("doc_id", F.inline(find_licences(F.col("text"))))
    return stated.select("doc_id", "licence", "sentences")

"""Recognise licences from their sentences.

A text is normalised, and known licence sentences are looked up in it, over line breaks.
What remains is a short sequence of sentence identifiers, and ordered rules say which
sequences make up which licence. The steps are column expressions, so the scan is a single
pass without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known sentences: identifier and a pattern for the whole normalised sentence. A space also stands for a break.
SENTENCES = (
    ("apache2-under", r"(this (work|file|software|project|document) is )?licensed under the apache license version 2(\.0)?( the license)?"),
    ("apache2-compliance", r"you may not use this file except in compliance with the license"),
    ("apache2-asis", r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis.*"),
    ("mit-under", r"((this (work|file|software|project|document) is )?(released|licensed|distributed) under )?the mit license( mit)?"),
    ("mit-grant", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files.*"),
    ("mit-notice", r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("mit-asis", r"the software is provided as is without warranty of any kind.*"),
    ("gpl3-under", r"(this (work|file|software|program|project|document) is )?licensed under the gnu general public license version 3(\.0)?( or later)?"),
    ("gpl2-under", r"(this (work|file|software|program|project|document) is )?licensed under the gnu general public license version 2(\.0)?( or later)?"),
    ("gpl-free", r"this program is free software you can redistribute it and/or modify it under the terms of the gnu general public license as published by the free software foundation either version (2|3) of the license or at your option any later version"),
    ("lgpl-under", r"(this (work|file|software|library|project) is )?licensed under the gnu lesser general public license version (2\.1|3)(\.0)?( or later)?"),
    ("bsd-grant", r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd-source", r"(1\.? )?redistributions of source code must retain the above copyright notice.*"),
    ("bsd-binary", r"(2\.? )?redistributions in binary form must reproduce the above copyright notice.*"),
    ("bsd-names", r"(3\.? )?neither the name of [^|]{1,400}? may be used to endorse or promote products derived from this software.*"),
    ("mpl2-under", r"this source code form is subject to the terms of the mozilla public license v(ersion)? ?2\.0"),
    ("cc-by-nc", r"(this (work|text|document|article) is )?licensed under (a )?(cc by-nc|creative commons attribution-noncommercial) ?[1-4]\.0( international)?( license)?"),
    ("cc-by-sa", r"(this (work|text|document|article) is )?licensed under (a )?(cc by-sa|creative commons attribution-sharealike) ?[1-4]\.0( international)?( license)?"),
    ("cc-by", r"(this (work|text|document|article) is )?licensed under (a )?(cc by|creative commons attribution) ?[1-4]\.0( international)?( license)?"),
    ("cc0", r"(this (work|text|document|article) is )?(licensed under|dedicated to the public domain under) (cc0|creative commons zero)( 1\.0)?"),
    ("reserved", r".*all rights reserved"),
)

#: Ordered rules: licence and the sentence identifiers it needs, one after the other.
#: A rule takes its sentences away, so longer rules stand before their parts.
RULES = (
    ("Apache-2.0", ("apache2-under", "apache2-compliance", "apache2-asis")),
    ("Apache-2.0", ("apache2-under", "apache2-compliance")),
    ("Apache-2.0", ("apache2-under",)),
    ("MIT", ("mit-under", "mit-grant", "mit-notice", "mit-asis")),
    ("MIT", ("mit-grant", "mit-notice", "mit-asis")),
    ("MIT", ("mit-under",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("GPL-3.0", ("gpl3-under",)),
    ("GPL-2.0", ("gpl2-under",)),
    ("GPL", ("gpl-free",)),
    ("LGPL", ("lgpl-under",)),
    ("MPL-2.0", ("mpl2-under",)),
    ("CC-BY-NC", ("cc-by-nc",)),
    ("CC-BY-SA", ("cc-by-sa",)),
    ("CC-BY", ("cc-by",)),
    ("CC0", ("cc0",)),
    ("proprietary", ("reserved",)),
)

#: A text without any of these words holds no known sentence and is not cut up.
_HINTS = r"(?i)licen[cs]e|permission|redistribut|warranty|copyright|rights reserved|free software|CC0|creative commons"
#: Addresses, quotes, brackets, commas, and the marks of comments and lists.
_MARKS = r"https?://\S+|//+|/\*+|\*+/|(?m:^[ \t]*(?:--+|;+|%+|>+|<!--|dnl |rem ))|-->|[\"'“”‘’(),*#|]"


def normalised(text: Column) -> Column:
    """Lower case, without marks, with single spaces and one line break for every place where a sentence may begin or end.

    These are line breaks, and spaces after an end mark, a colon or a semicolon.
    """
    bare = F.regexp_replace(F.regexp_replace(F.lower(text), _MARKS, " "), r"[ \t\r\f\x0B]+", " ")
    broken = F.regexp_replace(F.concat(F.lit("\n"), bare, F.lit("\n")), r"(?: ?[.!?;:]+ |[ .!?;:]*\n)[ \n]*", "\n")
    return F.translate(broken, ":;", "  ")


def _identifiers(text: Column) -> Column:
    """Identifiers of the known sentences in order. A sentence that is found gives way to its identifier between bars."""
    for name, pattern in SENTENCES:
        words = pattern.replace(".*", r"[^\n|]*").replace(" ", r"[ \n]")
        text = F.regexp_replace(text, rf"(?<=\n)(?:{words})(?=\n)", f"|{name}|")
    return F.regexp_extract_all(text, F.lit(r"\|([a-z0-9-]+)\|"), 1)


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences stated in every whole text.

    Returns one row per input row: ``id_col``, ``sentence_ids`` (known licence
    sentences in order), ``licences`` (distinct, sorted) and ``unmatched`` (known
    sentences that no rule took). A null or empty text has empty lists. Notices may be wrapped over
    lines and stand in comments.
    """
    text = F.col(text_col).cast("string")
    ids = _identifiers(normalised(text))
    none = F.array().cast("array<string>")
    scanned = docs.select(F.col(id_col).alias("id"), F.when(text.rlike(_HINTS), ids).otherwise(none).alias("sentence_ids"))
    # Identifiers stand between bars: |a||b||c|. A taken rule leaves a gap, so later
    # rules cannot join sentences over it.
    left = F.when(F.size("sentence_ids") > 0, F.concat(F.lit("|"), F.array_join("sentence_ids", "||"), F.lit("|"))).otherwise("")
    state = scanned.select("id", "sentence_ids", left.alias("left"), none.alias("licences"))
    for licence, needed in RULES:
        sequence = "".join(f"|{n}|" for n in needed)
        met = F.col("left").contains(sequence)
        state = state.select("id", "sentence_ids", F.when(met, F.replace("left", F.lit(sequence), F.lit(" "))).otherwise(F.col("left")).alias("left"),
                             F.when(met, F.array_append("licences", F.lit(licence))).otherwise(F.col("licences")).alias("licences"))
    unmatched = F.filter(F.split("left", r"[| ]+"), lambda s: s != "")
    return state.select(F.col("id").alias(id_col), "sentence_ids", F.array_sort(F.array_distinct("licences")).alias("licences"),
                        unmatched.alias("unmatched"))

"""Find licence notices by their likeness to known texts.

Texts are normalised to lower-case letters and digits.  Every line, and every
paragraph of several lines, is compared with the licence templates by the Dice
coefficient of their word bigrams: twice the shared bigrams over the bigrams of
both.  Within longer lines and paragraphs, windows of a template's length are
compared too, so a notice is also found inside a sentence or a comment block.

A text that reaches a coefficient d lacks at most n * (2 - 2d) / (2 - d) of a
template's n bigrams.  So of any larger number of them, the template's anchors,
it holds at least one, and text without an anchor is passed over.  The longest
bigrams are the anchors, as they are rare in other text.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_DICE = 0.8

# The GNU licences by name and version.  A name covers notices with and without "any later version".
GNU_LICENCES = [
    ("GPL-1.0", "GNU General Public License", "1"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ("GFDL-1.1", "GNU Free Documentation License", "1.1"),
    ("GFDL-1.2", "GNU Free Documentation License", "1.2"),
    ("GFDL-1.3", "GNU Free Documentation License", "1.3"),
]
GNU_NOTICES = [
    "This work is licensed under the {name}, version {version}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
    "later version.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, version {version} of the License.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} version "
    "{version} as published by the Free Software Foundation.",
]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def family_templates() -> list[tuple[str, str]]:
    """Notices of every version and variant of the GNU and Creative Commons licences, which differ in few words."""
    found = [(licence, notice.format(name=name, version=version))
             for licence, name, version in GNU_LICENCES for notice in GNU_NOTICES]
    for version, scope in CREATIVE_COMMONS_VERSIONS.items():
        for code, name in CREATIVE_COMMONS.items():
            # Before 4.0 the licences said NoDerivs.
            name = name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")
            found += [(f"CC-{code}-{version}", f"This work is licensed under a Creative Commons {name} {version} {scope} License."),
                      (f"CC-{code}-{version}", f"Licensed under CC {code} {version}.")]
    return found


# Notices under which works are released, one paragraph each; several may stand for one licence.
TEMPLATES = [
    *family_templates(),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD", "Released under the BSD License."),
    # All variants begin so; the clauses after it tell which one it is.
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-4-Clause", "Licensed under the BSD 4-Clause License."),
    ("BSD-4-Clause", "All advertising materials mentioning features or use of this software must display the "
                     "following acknowledgement:"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License v1.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely, subject to the following restrictions:"),
]

NOT_WORD = r"[^\p{L}\p{N}]+"
# Lines that are blank but for comment markers end a paragraph, as blank lines do.
PARAGRAPH_END = r"\n(?:[ \t\r]*(?:[#;%*]+|//+|/\*+|\*+/|--+|<!--|-->)?[ \t\r]*\n)+"


def template_bigrams(text: str) -> list[str]:
    """Distinct word bigrams of a template, in order."""
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return list(dict.fromkeys(map(" ".join, zip(words, words[1:]))))


def anchors(bigrams: list[str], min_dice: float) -> list[str]:
    """Bigrams of a template of which every text that is like it holds at least one."""
    missing = int(len(bigrams) * (2 - 2 * min_dice) / (2 - min_dice) + 1e-9)
    return sorted(bigrams, key=lambda b: (-len(b), b))[:missing + 1]


def words_of(text: Column) -> Column:
    """Lower-case words of a text."""
    return F.split(F.btrim(F.regexp_replace(F.lower(text), NOT_WORD, " ")), " ")


def bigrams(text: Column) -> Column:
    """Word bigrams of a text in order, with repeats; none if it has fewer than two words."""
    return F.transform(F.array(words_of(text)), lambda w: F.zip_with(
        F.slice(w, F.lit(1), F.size(w) - 1), F.slice(w, F.lit(2), F.size(w) - 1),
        lambda first, second: F.concat(first, F.lit(" "), second)))[0]


def _apart(windows: Column) -> Column:
    """Of ``windows`` in order of their start, the best of each run of overlapping ones."""
    rank = lambda w: F.struct(w["dice"], w["end"] - w["start"], w["licence"])

    def add(kept: Column, window: Column) -> Column:
        last = F.try_element_at(kept, F.lit(-1))
        return F.when(F.coalesce(last["end"] <= window["start"], F.lit(True)), F.concat(kept, F.array(window))) \
            .when(rank(window) > rank(last), F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(window))) \
            .otherwise(kept)

    return F.aggregate(windows, F.slice(windows, 1, 0), add)


def find_licences(documents: DataFrame, templates: list[tuple[str, str]] | None = None,
                  min_dice: float = MIN_DICE) -> DataFrame:
    """(doc_id, unit, number, licence, dice, notice): every line or paragraph that is or holds a licence notice.

    ``unit`` is ``line`` or ``paragraph`` (two or more lines between blank
    ones; comment markers alone leave a line blank) and ``number`` counts such
    units of the text from 0.  The most similar template names the licence; on
    a tie, the name that comes last in the alphabet.  A unit that is not like a
    template as a whole, or holds several notices, has one row for each notice
    in it, all with the whole unit as ``notice``.  Documents without a notice,
    and null texts, have no rows; repeated rows are searched each for itself.
    ``templates`` lists (licence, text), TEMPLATES by default.
    """
    known = []
    for licence, text in templates or TEMPLATES:
        own = template_bigrams(text)
        known.append({"licence": licence, "bigrams": own, "anchors": anchors(own, min_dice)})
    constant = F.from_json(F.lit(json.dumps(known)), "array<struct<licence:string,bigrams:array<string>,anchors:array<string>>>")
    every_anchor = F.from_json(F.lit(json.dumps(sorted({a for t in known for a in t["anchors"]}))), "array<string>")
    most_times = 2 / min_dice - 1

    lines = F.split("text", "\n", -1)
    paragraphs = F.split("text", PARAGRAPH_END, -1)
    units = documents.select("doc_id", "text").where(F.arrays_overlap(bigrams(F.col("text")), every_anchor)) \
        .select("doc_id", F.explode(F.array(
            F.struct(F.lit("line").alias("unit"), lines.alias("pieces")),
            F.struct(F.lit("paragraph").alias("unit"), paragraphs.alias("pieces")))).alias("cut")) \
        .select("doc_id", "cut.unit", F.posexplode("cut.pieces").alias("number", "notice")) \
        .where((F.col("unit") == "line") | F.col("notice").contains("\n"))
    # Exploding a list of one value keeps Spark from repeating the work wherever the value is used.
    once = lambda value, name: F.explode(F.array(value)).alias(name)
    anchored = units.select("*", once(bigrams(F.col("notice")), "bigrams")) \
        .select("*", once(F.array_intersect("bigrams", every_anchor), "anchors")).where(F.size("anchors") > 0) \
        .select("*", once(F.array_distinct("bigrams"), "distinct")) \
        .select("*", once(F.filter(constant, lambda t: F.arrays_overlap(t["anchors"], F.col("anchors"))), "near")) \
        .select("*", once(F.filter(F.transform("bigrams", lambda b, at: F.struct(b.alias("bigram"), at.alias("at"))),
                                   lambda b: F.array_contains("anchors", b["bigram"])), "hits"))

    def dice(own: Column, template: Column) -> Column:
        return 2.0 * F.size(F.array_intersect(own, template["bigrams"])) / (F.size(own) + F.size(template["bigrams"]))

    def fits(template: Column) -> Column:
        own, other = F.size("distinct"), F.size(template["bigrams"])
        return (own <= other * most_times) & (other <= own * most_times)

    whole = F.array_max(F.transform(F.filter("near", fits), lambda t: F.struct(
        dice(F.col("distinct"), t).alias("dice"), t["licence"].alias("licence"))))

    def windows(template: Column) -> Column:
        """Windows of the template's length, placed so that an anchor lies where the template has it."""
        length = F.size(template["bigrams"])
        placed = F.transform(F.filter("hits", lambda h: F.array_contains(template["anchors"], h["bigram"])), lambda h: F.greatest(
            F.lit(0), h["at"] + 1 - F.array_position(template["bigrams"], h["bigram"]).cast("int")))
        return F.transform(F.array_distinct(placed), lambda start: F.struct(
            start.alias("start"), (start + length).alias("end"), template["licence"].alias("licence"),
            dice(F.array_distinct(F.slice("bigrams", start + 1, length)), template).alias("dice")))

    longer = F.filter("near", lambda t: F.size(t["bigrams"]) < F.size("bigrams"))
    inside = F.array_sort(F.filter(F.flatten(F.transform(longer, windows)), lambda w: w["dice"] >= min_dice))
    compared = anchored.select("*", once(whole, "whole")).select("*", once(inside, "inside")) \
        .select("doc_id", "unit", "number", "notice", "whole", once(_apart(F.col("inside")), "inside"))
    as_whole = F.coalesce(F.col("whole.dice") >= min_dice, F.lit(False)) & (F.size("inside") < 2)
    found = F.when(as_whole, F.array("whole")).otherwise(F.transform("inside", lambda w: F.struct(
        w["dice"].alias("dice"), w["licence"].alias("licence"))))
    return compared.select("doc_id", "unit", "number", F.explode(found).alias("best"), "notice") \
        .select("doc_id", "unit", "number", "best.licence", "best.dice", "notice")

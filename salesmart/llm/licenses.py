"""Licences recognised from their sentences.

A text is cut into sentences, each is normalised and mapped to the identifiers of
the known licence sentences and names in it, and the sequence of identifiers is
matched against ordered rules. Rules with more sentences come first and use up
what they match, so a full licence text counts once and not as its parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import bind, text_or_empty

# Only sentences with one of these words are looked at: every known sentence has one.
# Any run of other characters may part two words, a line break for example.
_GAP = r"[^\p{L}\p{N}]+"
LICENCE_WORDS = (r"(?i)licen[cs]|copyright|copying|permission|warrant|redistribut|endorse|attribution|[al]?gpl"
                 rf"|\b(bsd|mpl|cc0|epl|cddl)\b|\bcc{_GAP}by\b|rights{_GAP}reserved|public{_GAP}domain|creative{_GAP}commons"
                 rf"|as{_GAP}is\b")

# Version numbers as they follow a licence's name.
_V2, _V3 = r" ?(version |v ?)?2\b", r" ?(version |v ?)?3\b"
_FSF = r"( as published by the free software foundation)?( either)?"
# Names that a licence text leaves open, up to 60 words.
_NAMES = r"(?:[^ ]+ ){1,60}?"
_GNU = rf"gnu general public license{_FSF}"
_LESSER = r"(\b(lesser|library) (general public license|gpl\b)|\blgpl)"
_AFFERO = r"(\baffero (general public license|gpl\b)|\bagpl)"
# Licence sentences: identifier, and a pattern of the normalised sentence. What an
# entry matches is used up for the entries after it.
SENTENCES = (
    ("apache-2-as-is", r"distributed under the license is distributed on an as is basis"),
    ("apache-2-obey", r"you may not use this file except in compliance with the license"),
    ("apache-2-reference", rf"\bapache (software )?license{_V2}( 0\b)?"),
    ("lgpl-2-1-reference", rf"{_LESSER}{_FSF}{_V2} 1\b"),
    ("lgpl-2-reference", rf"{_LESSER}{_FSF}{_V2}"),
    ("lgpl-3-reference", rf"{_LESSER}{_FSF}{_V3}"),
    ("lgpl-reference", r"\b(lesser|library) (general public license|gpl\b)|\blgpl(?![a-uw-z-])"),
    ("agpl-3-reference", rf"{_AFFERO}{_FSF}{_V3}"),
    ("agpl-reference", r"\baffero (general public license|gpl\b)|\bagpl(?![a-uw-z-])"),
    ("gpl-3-reference", rf"{_GNU}{_V3}|\bgpl{_V3}"),
    ("gpl-2-reference", rf"{_GNU}{_V2}|\bgpl{_V2}"),
    ("gpl-no-warranty", r"distributed in the hope that it will be useful but without any warranty"),
    ("mit-reference", r"\bmit license\b"),
    ("isc-reference", r"\bisc license\b"),
    ("mit-grant", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit-notice", r"the above copyright notice and this permission notice shall be included in all copies"),
    ("as-is-provided", r"the software is provided as is without warranty of any kind"),
    ("isc-grant", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd-3-reference", r"\bbsd 3 clause\b|\b(3|three) clause bsd\b"),
    ("bsd-2-reference", r"\bbsd 2 clause\b|\b(2|two) clause bsd\b"),
    ("bsd-grant", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-source", r"redistributions of source code must retain the above copyright notice"),
    ("bsd-binary", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-endorse", rf"neither the name of {_NAMES}may be used to endorse or promote products"),
    ("bsd-as-is", rf"this software is provided by {_NAMES}as is and any express or implied warranties"),
    ("mpl-2-reference", rf"mozilla public license{_V2}|\bmpl{_V2}"),
    ("epl-2-reference", rf"eclipse public license{_V2}|\bepl{_V2}"),
    ("epl-1-reference", r"eclipse public license|\bepl ?v?1\b"),
    ("cddl-reference", r"common development and distribution license|\bcddl\b"),
    ("artistic-2-reference", rf"\bartistic license{_V2}"),
    ("boost-reference", r"\bboost software license\b|\bbsl 1 0\b"),
    ("zlib-reference", r"\bzlib license\b"),
    ("zlib-grant", r"permission is granted to anyone to use this software for any purpose"),
    ("zlib-origin", r"the origin of this software must not be misrepresented"),
    ("unlicense-reference", r"\bthe unlicense\b|\bunlicense org\b"),
    ("unlicense-grant", r"this is free and unencumbered software released into the public domain"),
    ("cc0-reference", r"\bcc0\b|creative commons zero|dedicated to the public domain"),
    ("cc-by-nc-nd-reference", r"\bcc by nc nd\b|attribution non ?commercial no ?deriv"),
    ("cc-by-nc-sa-reference", r"\bcc by nc sa\b|attribution non ?commercial share ?alike"),
    ("cc-by-nc-reference", r"\bcc by nc\b|creative commons attribution non ?commercial"),
    ("cc-by-sa-reference", r"\bcc by sa\b|creative commons attribution share ?alike"),
    ("cc-by-nd-reference", r"\bcc by nd\b|creative commons attribution no ?deriv"),
    ("cc-by-reference", r"\bcc by\b|creative commons attribution"),
    ("all-rights-reserved", r"all rights reserved"),
)

# Names too short to stand alone. They count in a licence tag or after "licensed under",
# also as a later part of a list, in which names already found are marked as |identifier|.
SHORT_NAMES = (("apache-2-reference", rf"apache{_V2}( 0\b)?"), ("mit-reference", "mit"), ("isc-reference", "isc"))
_LIST = (r"\b((?:license identifier|(?:licensed|released|distributed|available) under)"
         r"(?: (?:or|and|the|either|both|terms|of|with|only|later|license|version|clause|mit|isc|apache|v?[0-9]{1,2}"
         r"|\|[a-z0-9-]+\|)){0,99}?)")

# Ordered rules: licence, and the identifiers that follow one another.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "bsd-as-is")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-as-is")),
    ("Apache-2.0", ("apache-2-reference", "apache-2-obey", "apache-2-as-is")),
    ("MIT", ("mit-grant", "mit-notice", "as-is-provided")),
    ("MIT", ("mit-reference", "mit-grant", "mit-notice", "as-is-provided")),
    ("GPL-3.0", ("gpl-3-reference", "gpl-no-warranty")),
    ("GPL-2.0", ("gpl-2-reference", "gpl-no-warranty")),
    ("ISC", ("isc-grant", "as-is-provided")),
    ("Zlib", ("zlib-grant", "zlib-origin")),
    ("Unlicense", ("unlicense-grant", "unlicense-reference")),
    ("ISC", ("isc-grant",)),
    ("MIT", ("mit-grant",)),
    ("Apache-2.0", ("apache-2-reference",)),
    ("GPL-3.0", ("gpl-3-reference",)),
    ("GPL-2.0", ("gpl-2-reference",)),
    ("LGPL-2.1", ("lgpl-2-1-reference",)),
    ("LGPL-2.0", ("lgpl-2-reference",)),
    ("LGPL-3.0", ("lgpl-3-reference",)),
    ("LGPL", ("lgpl-reference",)),
    ("AGPL-3.0", ("agpl-3-reference",)),
    ("AGPL", ("agpl-reference",)),
    ("MIT", ("mit-reference",)),
    ("ISC", ("isc-reference",)),
    ("BSD-3-Clause", ("bsd-3-reference",)),
    ("BSD-2-Clause", ("bsd-2-reference",)),
    ("MPL-2.0", ("mpl-2-reference",)),
    ("EPL-2.0", ("epl-2-reference",)),
    ("EPL-1.0", ("epl-1-reference",)),
    ("CDDL", ("cddl-reference",)),
    ("Artistic-2.0", ("artistic-2-reference",)),
    ("BSL-1.0", ("boost-reference",)),
    ("Zlib", ("zlib-reference",)),
    ("Zlib", ("zlib-grant",)),
    ("Unlicense", ("unlicense-reference",)),
    ("Unlicense", ("unlicense-grant",)),
    ("CC0-1.0", ("cc0-reference",)),
    ("CC-BY-NC-ND", ("cc-by-nc-nd-reference",)),
    ("CC-BY-NC-SA", ("cc-by-nc-sa-reference",)),
    ("CC-BY-NC", ("cc-by-nc-reference",)),
    ("CC-BY-SA", ("cc-by-sa-reference",)),
    ("CC-BY-ND", ("cc-by-nd-reference",)),
    ("CC-BY", ("cc-by-reference",)),
    ("All-Rights-Reserved", ("all-rights-reserved",)),
)


def normalised_sentences(text: Column) -> Column:
    """Sentences with a licence word, in lower case with single spaces and no punctuation."""
    # A licence tag goes on after its colon, and a version number after "v.".
    cut = F.split(text, r"(?<=[.!?:;])(?<!(?i:license-identifier:|\bv\.))[\x20\x09-\x0D]+|\n[\x20\x09\r]*\n")
    worded = F.filter(cut, lambda s: s.rlike(LICENCE_WORDS))
    spelled = F.transform(worded, lambda s: F.replace(F.lower(s), F.lit("licence"), F.lit("license")))
    return F.transform(spelled, lambda s: F.trim(F.regexp_replace(s, _GAP, " ")))


def sentence_ids(sentence: Column) -> Column:
    """The identifiers of all that is known in a normalised sentence, in text order and each once."""
    for name, pattern in SENTENCES:
        sentence = F.regexp_replace(sentence, pattern, f"|{name}|")
    for name, pattern in SHORT_NAMES:
        sentence = F.regexp_replace(sentence, rf"{_LIST} {pattern}\b", f"$1 |{name}|")
    return F.array_distinct(F.regexp_extract_all(sentence, F.lit(r"\|([a-z0-9-]+)\|"), F.lit(1)))


def _apply_rules(ids: Column) -> Column:
    """The licences of a sequence of identifiers, in text order."""
    # A matched run becomes one entry that no later rule can match.
    sequence = F.concat(F.lit("|"), F.array_join(ids, "||"), F.lit("|"))
    for licence, rule in RULES:
        run = "".join(f"|{name}|" for name in rule)
        sequence = F.replace(sequence, F.lit(run), F.lit(f"|={licence}|"))
    entries = F.filter(F.split(sequence, r"\|+"), lambda e: e.startswith("="))
    return F.array_distinct(F.transform(entries, lambda e: F.substring(e, 2, 64)))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Return ``docs`` with ``licence_sentences`` and ``licences``, both arrays in text order.

    The first holds the identifiers of every known licence sentence of the whole
    text, the second each recognised licence once. Null, empty and licence-free
    texts have empty arrays. All rows and columns stay; columns with the two
    names are replaced.
    """
    text = text_or_empty()
    none = F.array().cast("array<string>")
    ids = F.when(text.rlike(LICENCE_WORDS), bind(
        normalised_sentences(text), lambda found: F.flatten(F.transform(found, sentence_ids))))
    found = docs.withColumn("licence_sentences", F.coalesce(ids, none))
    return found.withColumn("licences", F.when(F.size("licence_sentences") > 0, _apply_rules(
        F.col("licence_sentences"))).otherwise(none))

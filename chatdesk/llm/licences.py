"""Find which licences a text states, by recognising known licence sentences.

Every sentence of a text is normalised and looked up among the sentences that
licences are made of.  The identifiers found, in order, are matched against
licence rules, the longest first; what a rule has used is gone for the next.
So a disclaimer that many licences share counts for the one it follows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatdesk.llm.tables import read

# A text without any of these has no licence sentence.
HINTS = (
    "licen", "permission", "redistribution", "warrant", "liable", "copyright", "public domain", "neither the name",
    "advertising materials", "as is", "cc0", "cc by", "cc-by", "gpl", "creative commons",
)

# An SPDX tag with its expression.
SPDX = r"(?i)SPDX-License-Identifier:[ \t]*(\(*[a-z0-9][a-z0-9.+-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[a-z0-9][a-z0-9.+-]*\)*)*+)"

# Licences by the names that SPDX expressions give them, over lower-case words and digits.
SPDX_NAMES = {
    "Apache-2.0": "apache 2 0", "MIT": "mit", "ISC": "isc", "BSD-2-Clause": "bsd 2 clause", "BSD-3-Clause": "bsd 3 clause",
    "BSD-4-Clause": "bsd 4 clause", "AGPL-3.0": "agpl 3 0( only| or later)?", "LGPL-3.0": "lgpl 3 0( only| or later)?",
    "LGPL-2.1": "lgpl 2 1( only| or later)?", "GPL-3.0": "gpl 3 0( only| or later)?", "GPL-2.0": "gpl 2 0( only| or later)?",
    "MPL-2.0": "mpl 2 0", "CC0-1.0": "cc0 1 0", "CC-BY-NC-SA": r"cc by nc sa \d \d", "CC-BY-NC-ND": r"cc by nc nd \d \d",
    "CC-BY-NC": r"cc by nc \d \d", "CC-BY-SA": r"cc by sa \d \d", "CC-BY-ND": r"cc by nd \d \d", "CC-BY": r"cc by \d \d",
    "Unlicense": "unlicense",
}

# Sentences of well-known licences and notices: identifier and pattern, over lower-case words and digits.
# Of patterns that match the same words the first counts; words matched as `KEPT` are left for the others.
KEPT = "(?<kept>.*)"
SENTENCES = {
    **{f"spdx-{name.lower()}": f"^spdx {words}$" for name, words in SPDX_NAMES.items()},
    "spdx": r"^spdx .*",
    "apache-2-named": r"\bapache licen[sc]e (version )?2( 0)?\b",
    "apache-2-compliance": r"you may not use this (file|work) except in compliance with the licen[sc]e",
    "apache-2-copy": r"you may obtain a copy of the licen[sc]e at",
    "apache-2-as-is": r"unless required by applicable law or agreed to in writing",
    "agpl-3-named": r"\b(gnu affero general public licen[sc]e|agpl)( as published by the free software foundation)?( either)?( version| v)? ?3\b",
    "lgpl-3-named": r"\b(gnu lesser general public licen[sc]e|lgpl)( as published by the free software foundation)?( either)?( version| v)? ?3\b",
    "lgpl-2.1-named": r"\b(gnu lesser general public licen[sc]e|lgpl)( as published by the free software foundation)?( either)?( version| v)? ?2 1\b",
    "gpl-3-named": r"\b(gnu general public licen[sc]e|gpl)( as published by the free software foundation)?( either)?( version| v)? ?3\b",
    "gpl-2-named": r"\b(gnu general public licen[sc]e|gpl)( as published by the free software foundation)?( either)?( version| v)? ?2\b",
    "gpl-no-warranty": r"without even the implied warranty of merchantability or fitness for a particular purpose",
    "gpl-copy": r"you should have received a copy of the gnu (lesser |affero )?general public licen[sc]e",
    "mpl-2-named": r"\bmozilla public licen[sc]e (version |v )?2( 0)?\b",
    "mit-named": r"\b(the |an )?mit licen[sc]e\b",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies",
    "isc-grant": r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "isc-disclaimer": r"the software is provided as is and the author disclaims all warranties",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd-endorse": rf"neither the name of {KEPT} may be used to endorse or promote products",
    "bsd-named": r"\b(the )?(new |modified |simplified )?(2 clause |3 clause )?bsd licen[sc]e\b",
    "as-is": rf"(this |the )?software is provided {KEPT}as is\b",
    "no-liability": rf"in no event shall {KEPT} be liable",
    "cc0-named": r"\bcc0\b",
    "cc-by-nc-sa-named": r"\b(cc by nc sa|creative commons attribution noncommercial sharealike)\b",
    "cc-by-nc-nd-named": r"\b(cc by nc nd|creative commons attribution noncommercial noderivatives)\b",
    "cc-by-nc-named": r"\b(cc by nc|creative commons attribution noncommercial)\b",
    "cc-by-sa-named": r"\b(cc by sa|creative commons attribution sharealike)\b",
    "cc-by-nd-named": r"\b(cc by nd|creative commons attribution noderivatives)\b",
    "cc-by-named": r"\b(cc by|creative commons attribution)\b",
    "unlicense-grant": r"free and unencumbered software released into the public domain",
}

# A sentence without any of these may still name a licence.
OTHER = r"\b(licen[sc]ed|released|distributed|available) under\b"

# Licences and the sentences that state them, in order; a name ending in ? may be missing.
RULES = [
    ("BSD-4-Clause", "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorse as-is? no-liability?"),
    ("BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-endorse as-is? no-liability?"),
    ("BSD-2-Clause", "bsd-grant bsd-source bsd-binary as-is? no-liability?"),
    ("MIT", "mit-named? mit-grant mit-notice as-is? no-liability?"),
    ("ISC", "isc-grant isc-disclaimer? no-liability?"),
    ("Apache-2.0", "apache-2-named apache-2-compliance? apache-2-copy? apache-2-as-is?"),
    ("AGPL-3.0", "agpl-3-named gpl-no-warranty? gpl-copy?"),
    ("LGPL-3.0", "lgpl-3-named gpl-no-warranty? gpl-copy?"),
    ("LGPL-2.1", "lgpl-2.1-named gpl-no-warranty? gpl-copy?"),
    ("GPL-3.0", "gpl-3-named gpl-no-warranty? gpl-copy?"),
    ("GPL-2.0", "gpl-2-named gpl-no-warranty? gpl-copy?"),
    ("MPL-2.0", "mpl-2-named"),
    ("MIT", "mit-named"),
    ("BSD", "bsd-named"),
    ("CC0-1.0", "cc0-named"),
    ("CC-BY-NC-SA", "cc-by-nc-sa-named"),
    ("CC-BY-NC-ND", "cc-by-nc-nd-named"),
    ("CC-BY-NC", "cc-by-nc-named"),
    ("CC-BY-SA", "cc-by-sa-named"),
    ("CC-BY-ND", "cc-by-nd-named"),
    ("CC-BY", "cc-by-named"),
    ("Unlicense", "unlicense-grant"),
    *[(name, f"spdx-{name.lower()}") for name in SPDX_NAMES],
]


def _mark(words: Column, number: int, pattern: str) -> Column:
    """Put a sentence's number in place of the words that match its pattern.

    Where words are kept in between, only the first opening is tried, up to the
    last closing: if that fails, so do all later ones.  This keeps the time
    proportional to the length, however often an opening repeats.
    """
    if KEPT not in pattern:
        return F.regexp_replace(words, pattern, f" ={number}= ")
    opening, closing = pattern.split(KEPT)
    return F.regexp_replace(words, f"^(?>(?<lead>.*?){opening}){KEPT}{closing}", f"${{lead}} ={number}= ${{kept}} ")


def licence_sentences(text: Column) -> Column:
    """Identifiers of the licence sentences in a text, in order; a sentence gives each that it matches once.

    A sentence ends with a stop, colon or semicolon before white space, or at an
    empty line.  Each licence of an SPDX tag is a sentence of its own.
    """

    def identify(sentence: Column) -> Column:
        marked = F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))
        for k, pattern in enumerate(SENTENCES.values()):
            marked = _mark(marked, k, pattern)
        return F.transform(F.array(marked), lambda m: F.when(
            m.contains("="), F.transform(F.array_distinct(F.regexp_extract_all(m, F.lit("=([0-9]+)="), 1)), lambda k: names[k.cast("int")])
        ).when(m.rlike(OTHER), F.array(F.lit("other-licence"))).otherwise(none))[0]

    names, none = F.array(*[F.lit(name) for name in SENTENCES]), F.array().cast("array<string>")
    low = F.lower(text)
    hinted = reduce(lambda a, b: a | b, [low.contains(hint) for hint in HINTS])
    tagged = F.when(low.contains("spdx-license-identifier:"), F.regexp_replace(text, SPDX, "\n\nspdx-tag $1\n\n")).otherwise(text)
    sentences = F.flatten(F.transform(F.split(tagged, r"(?<=[.;:])\s+|\n\s*\n"), lambda s: F.when(
        s.startswith("spdx-tag "),
        F.transform(F.split(F.substring(s, 10, 1 << 30), r"(?i)\s+(?:AND|OR|WITH)\s+"), lambda name: F.concat(F.lit("spdx "), name)),
    ).otherwise(F.array(s))))
    return F.when(hinted, F.flatten(F.transform(sentences, identify))).otherwise(none)


def match_rules(names: Column) -> tuple[Column, Column]:
    """The licences that a sequence of identifiers states, in text order, and the identifiers that no rule used."""
    line = F.concat(F.lit(" "), F.array_join(names, "  "), F.lit(" "))
    for licence, rule in RULES:
        parts = [f"(?: {name.rstrip('?').replace('.', '[.]')} )" + "?" * name.endswith("?") for name in rule.split()]
        line = F.regexp_replace(line, "".join(parts), f" ={licence} ")
    marks = F.filter(F.split(line, " +"), lambda x: x != "")
    licences = F.filter(marks, lambda x: x.startswith("="))
    return F.transform(licences, lambda x: F.substring(x, F.lit(2), F.length(x))), F.filter(marks, lambda x: ~x.startswith("="))


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, sentences, licences (repeats kept) and unmatched identifiers.

    A null or empty text, or one without licence sentences, has empty lists.
    """
    found = docs.select("doc_id", licence_sentences(F.coalesce("text", F.lit(""))).alias("sentences"))
    licences, unmatched = match_rules(F.col("sentences"))
    none = F.array().cast("array<string>")
    return found.select(
        "doc_id", "sentences",
        *[F.when(F.size("sentences") > 0, part).otherwise(none).alias(name) for part, name in ((licences, "licences"), (unmatched, "unmatched"))],
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in every document, to keep out what may not be trained on."""
    return scan_licences(read(spark, data_dir, "documents"))

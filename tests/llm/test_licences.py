from chatdesk.llm.licences import scan_licences

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files, to deal in the Software. The above copyright
notice and this permission notice shall be included in all copies. THE SOFTWARE IS PROVIDED "AS IS",
WITHOUT WARRANTY OF ANY KIND. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM."""
BSD3 = """Redistribution and use in source and binary forms, with or without modification, are permitted:
Redistributions of source code must retain the above copyright notice. Redistributions in binary
form must reproduce the above copyright notice. Neither the name of X nor its contributors may be
used to endorse or promote products. This software is provided by the holders "as is"."""


def test_recognises_texts_and_notices(spark):
    cases = {
        MIT: ["MIT"], BSD3: ["BSD-3-Clause"], BSD3.replace("Neither", "No"): ["BSD-2-Clause"], f"{MIT}\n\n{BSD3}": ["MIT", "BSD-3-Clause"],
        "Text.\nLicensed under the Apache License, Version 2.0.": ["Apache-2.0"],
        "words without a stop\nReleased under the MIT License.": ["MIT"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC"], "Released under the MIT License. Released under the MIT License.": ["MIT", "MIT"],
        "A driving licence is needed.": [], "": [], None: [], "plain " * 50_000: [],
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(cases)], "doc_id long, text string, licences string")
    got = {r.doc_id: r.licences for r in scan_licences(docs.unionAll(docs)).collect()}
    assert got == dict(enumerate(cases.values()))
    assert scan_licences(docs.limit(0)).collect() == []


def test_reads_tags_and_every_licence_of_a_sentence(spark):
    tag = "SPDX-License-Identifier:"
    cases = {
        **{f"# {tag} {name}\nimport os": [name] for name in ("MIT", "Apache-2.0", "BSD-3-Clause", "MPL-2.0", "ISC")},
        f"/* {tag} (GPL-2.0-or-later OR MIT) */\nint x;": ["GPL-2.0", "MIT"], f"{tag} CC-BY-SA-4.0": ["CC-BY-SA"],
        f"// {tag} MIT\n{MIT}": ["MIT", "MIT"], f"{tag} Own-1.0": [],
        "It is licensed under the MIT License or the Apache License, Version 2.0.": ["MIT", "Apache-2.0"],
        "Under the Apache License, Version 2.0 or the MIT License": ["Apache-2.0", "MIT"],
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    assert {r.doc_id: r.licences for r in scan_licences(docs).collect()} == dict(enumerate(cases.values()))


def test_identifiers_outside_rules_are_reported(spark):
    docs = spark.createDataFrame([(1, "Released under a licence of our own. The above copyright notice and this permission notice shall be included in all copies.")], "doc_id long, text string")
    row = scan_licences(docs).first()
    assert (row.licences, row.unmatched) == ([], ["other-licence", "mit-notice"])


def test_long_texts_take_time_in_proportion(spark):
    """A million words of openings without an end, and an SPDX expression of 20,000 terms."""
    cases = {
        "in no event shall " * 250_000: [], "be liable " + "neither the name of " * 250_000: [],
        "software is provided " * 300_000 + "as is": [], "SPDX-License-Identifier: MIT" + " OR MIT" * 20_000: ["MIT"] * 20_001,
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    assert {r.doc_id: r.licences for r in scan_licences(docs).collect()} == dict(enumerate(cases.values()))

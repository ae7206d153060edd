"""Full licence texts are recognised as a whole."""

import re
import textwrap
from importlib.resources import files

from estateprep.llm import licenses

BSD_2 = """BSD 2-Clause License

Copyright (c) 2021, Somebody

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

* Redistributions of source code must retain the above copyright notice, this
  list of conditions and the following disclaimer.

* Redistributions in binary form must reproduce the above copyright notice,
  this list of conditions and the following disclaimer in the documentation
  and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""


def test_full_texts_are_recognised(spark):
    folder = files("estateprep.llm").joinpath("license_texts")
    texts = {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in folder.iterdir()}
    assert {"Apache-2.0", "BSD-3-Clause", "CC0-1.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0"} <= set(texts)
    rows = [(name, text) for name, text in texts.items()]
    rows += [("BSD-2-Clause", BSD_2), ("Apache-2.0", texts["Apache-2.0"].split("APPENDIX")[0])]
    documents = spark.createDataFrame(rows, "doc_id string, text string")
    found = licenses.scan_licenses(documents, licenses.known_licenses(spark)).collect()
    assert len(found) == len(rows)
    assert [(r.doc_id, r.license) for r in found if r.doc_id != r.license] == []


def rewrapped(text, width):
    """The text with other line breaks; paragraphs that state a copyright keep theirs."""
    out = []
    for part in re.split(r"\n\s*\n", text):
        held = re.search(r"(?i)copyright\W+(\(c\)|\d|\[|<)|all rights reserved", part)
        out.append(part if held else textwrap.fill(" ".join(part.split()), width, break_long_words=False))
    return "\n\n".join(out)


def test_line_breaks_make_no_difference(spark):
    known = licenses.known_licenses(spark)
    texts = {r.license: r.text for r in known.collect() if len(r.text) > 600}
    texts["BSD-2-Clause"] = BSD_2
    rows = [(f"{name} {width}", rewrapped(text, width)) for name, text in texts.items() for width in (11, 30, 47, 64, 100)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string"), known).collect()
    assert len(found) == len(rows) > 50
    assert [(r.doc_id, r.license) for r in found if not r.license] == []


def test_holders_make_no_difference(spark):
    known = licenses.known_licenses(spark)
    lines = ["Copyright 2001 Somebody", "© 1999 Some Body", "(c) 2020, X", "Copyright Some Body", "COPYRIGHT (C) X", "Copyright <year> <owner>"]
    rows = [(line, BSD_2.replace("Copyright (c) 2021, Somebody", line)) for line in lines]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string"), known).collect()
    assert {r.doc_id: r.license for r in found} == dict.fromkeys(lines, found[0].license) and found[0].license

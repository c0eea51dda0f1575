from runnel.llm.batches import plain_words
from runnel.llm.licenses import TokenAutomaton, scan_licenses


def labels(automaton, text):
    w = plain_words(text.encode())
    return {x for i in range(len(w)) for x in automaton.accepted(w, i)}


def test_regions_of_a_template():
    a = TokenAutomaton([("t", "copyright [c|copr] {3} all rights [are] reserved")])
    assert labels(a, "COPYRIGHT (c) 2020 A. B.\nAll rights reserved") == {"t"}
    assert labels(a, "copyright all rights are reserved") == {"t"}
    assert labels(a, "copyright 1 2 3 4 5 all rights reserved") == set()
    assert labels(a, "copyright x all rights unreserved") == set()


def test_documents(spark):
    rows = [(1, "Text. Licensed under the Apache License, Version 2.0."), (2, None), (3, ""),
            (4, "CC BY? cc-by mit license"), (5, "Licensed under CC BY-NC 4.0."),
            (6, "submit license"), (7, "This is under the GNU General Public License, version 3.")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r[0]: tuple(r)[1:] for r in scan_licenses(df).collect()}
    assert got[1] == (9, 1, 4, 4, "apache", "apache,apache-2.0", 0.75)
    assert got[2] == got[3] == (0, 0, None, None, "", "", 0.0)
    assert got[4] == (6, 3, 0, 4, "cc-by,mit", "cc-by,mit", 0.5)
    assert got[5][4:] == ("cc-by", "cc-by,cc-by-nc-4.0", 0.75)
    assert got[6] == (2, 0, None, None, "", "", 0.0)
    assert got[7][4:] == ("gpl", "gpl,gpl-3.0", 0.75)
    assert scan_licenses(df.where("false")).count() == 0


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so{conditions}

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
CONDITIONS = """, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""


def test_all_mandatory_wording_counts(spark):
    rows = [(1, "Copyright 2020 A. B.\n" + MIT.format(conditions=CONDITIONS) + "\nMore text."),
            (2, MIT.format(conditions=".")),
            (3, MIT.format(conditions=CONDITIONS + " The Software shall be used for Good, not Evil."))]
    got = {r.doc_id: (r.labels, r.score) for r in scan_licenses(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("mit", 1.0), 2: ("", 0.0), 3: ("", 0.0)}

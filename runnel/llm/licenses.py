"""License statements in texts, found by templates compiled to token automata.

A template is license wording with markup, as license lists publish it:
``[...]`` is optional text and ``{n}`` stands for up to n replaceable words
(a name, a year). Wording is compared word by word without regard to case,
punctuation or line breaks; all mandatory words must be there, in order.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from runnel.llm.batches import map_texts, plain_words
from runnel.tables import read_table

#: Phrases that name a license, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

WARRANTY = (
    " the software is provided as is without warranty of any kind express or implied including but"
    " not limited to the warranties of merchantability fitness for a particular purpose and"
    " noninfringement in no event shall the authors [or copyright holders] be liable for any claim"
    " damages or other liability whether in an action of contract tort or otherwise arising from out"
    " of or in connection with the software or the use or other dealings in the software")
BSD_START = (
    "redistribution and use in source and binary forms with or without modification are permitted"
    " provided that the following conditions are met [1|a|i] redistributions of source code must"
    " retain the above copyright notice this list of conditions and the following disclaimer [2|b|ii]"
    " redistributions in binary form must reproduce the above copyright notice this list of"
    " conditions and the following disclaimer in the documentation and or other materials provided"
    " with the distribution")
BSD_ADVERTISING = (
    " [3|c|iii] all advertising materials mentioning features or use of this software must display"
    " the following acknowledgement this product includes software developed by {16}")
BSD_NAMES = (
    " [3|4|c|d|iii|iv] neither the name of {12} nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written permission")
BSD_END = (
    " this software is provided by {12} as is and any express or implied warranties including but not"
    " limited to the implied warranties of merchantability and fitness for a particular purpose are"
    " disclaimed in no event shall {12} be liable for any direct indirect incidental special exemplary"
    " or consequential damages including but not limited to procurement of substitute goods or"
    " services loss of use data or profits or business interruption however caused and on any theory"
    " of liability whether in contract strict liability or tort including negligence or otherwise"
    " arising in any way out of the use of this software even if advised of the possibility of such"
    " damage")

#: Whole license texts, with the label of each.
LICENSES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this"
            " software and associated documentation files the software to deal in the software"
            " without restriction including without limitation the rights to use copy modify merge"
            " publish distribute sublicense and or sell copies of the software and to permit persons"
            " to whom the software is furnished to do so subject to the following conditions the"
            " above copyright notice and this permission notice [including the next paragraph] shall"
            " be included in all copies or substantial portions of the software" + WARRANTY),
    ("isc", "permission to use copy modify and [or] distribute this software for any purpose with or"
            " without fee is hereby granted provided that the above copyright notice and this"
            " permission notice appear in all copies the software is provided as is and {12}"
            " disclaims all warranties with regard to this software including all implied warranties"
            " of merchantability and fitness in no event shall {12} be liable for any special direct"
            " indirect or consequential damages or any damages whatsoever resulting from loss of use"
            " data or profits whether in an action of contract negligence or other tortious action"
            " arising out of or in connection with the use or performance of this software"),
    ("bsd", BSD_START + BSD_END),
    ("bsd", BSD_START + BSD_NAMES + BSD_END),
    ("bsd", BSD_START + BSD_ADVERTISING + BSD_NAMES + BSD_END),
    ("unlicense", "this is free and unencumbered software released into the public domain anyone is"
                  " free to copy modify publish use compile sell or distribute this software either"
                  " in source code form or as a compiled binary for any purpose commercial or non"
                  " commercial and by any means in jurisdictions that recognize copyright laws the"
                  " author or authors of this software dedicate any and all copyright interest in the"
                  " software to the public domain we make this dedication for the benefit of the"
                  " public at large and to the detriment of our heirs and successors we intend this"
                  " dedication to be an overt act of relinquishment in perpetuity of all present and"
                  " future rights to this software under copyright law" + WARRANTY),
]

#: Short notices that place a text under a license, with the label of each.
NOTICES = [
    ("gpl-2.0", "under [the terms of] the GNU General Public License"
                " [as published by the Free Software Foundation] version 2"),
    ("gpl-3.0", "under [the terms of] the GNU General Public License"
                " [as published by the Free Software Foundation] version 3"),
    ("lgpl", "GNU Lesser General Public License"),
    ("lgpl", "GNU Library General Public License"),
    ("apache-2.0", "licensed under the Apache License version 2 0"),
    ("mit", "released under the [terms of the] MIT License"),
    ("mit", "licensed under the [terms of the] MIT License"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License v 2 0"),
    ("cc0-1.0", "CC0 1 0 [universal]"),
    ("cc-by-4.0", "licensed under [a] [the] [creative commons attribution] CC BY 4 0"),
    ("cc-by-sa-4.0", "licensed under [a] [the] CC BY SA 4 0"),
    ("cc-by-nc-4.0", "licensed under [a] [the] CC BY NC 4 0"),
    ("cc-by-nd-4.0", "licensed under [a] [the] CC BY ND 4 0"),
    ("cc-by-nc-sa-4.0", "licensed under [a] [the] CC BY NC SA 4 0"),
    ("cc-by-nc-nd-4.0", "licensed under [a] [the] CC BY NC ND 4 0"),
    ("all-rights-reserved", "copyright {8} all rights reserved"),
]

RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double")


class TokenAutomaton:
    """All templates in one automaton over words.

    A state is a place in a template. ``steps[state]`` maps a word to the next
    states, ``any_word[state]`` lists the states that any word leads to, and
    ``accepts[state]`` is the label of a template that ends there. Optional
    regions are resolved while compiling: their words and what follows them
    leave from the same states.
    """

    def __init__(self, templates: list[tuple[str, str]]):
        self.steps: list[dict[bytes, list[int]]] = []
        self.any_word: list[list[int]] = []
        self.accepts: dict[int, str] = {}
        self.start = self.state()
        for label, template in templates:
            ends = [self.start]
            for optional, free, wording in re.findall(r"\[([^\]]*)\]|\{(\d+)\}|([^\[\]{}]+)",
                                                      template):
                if free:
                    for _ in range(int(free)):
                        after = self.state()
                        for end in ends:
                            self.any_word[end].append(after)
                        ends = [*ends, after]
                elif optional:
                    ends = ends + [self.follow(ends, choice) for choice in optional.split("|")]
                elif wording.strip():
                    ends = [self.follow(ends, wording)]
            for end in ends:
                self.accepts[end] = label
        self.first = frozenset(self.steps[self.start])

    def state(self) -> int:
        self.steps.append({})
        self.any_word.append([])
        return len(self.steps) - 1

    def follow(self, ends: list[int], wording: str) -> int:
        """Add the words of ``wording`` behind all ``ends``; the last state."""
        for word in plain_words(wording.encode()):
            after = self.state()
            for end in ends:
                self.steps[end].setdefault(word, []).append(after)
            ends = [after]
        return ends[0]

    def accepted(self, words: list[bytes], start: int) -> set[str]:
        """Labels of the templates that match from ``start``."""
        found, states = set(), {self.start}
        for i in range(start, len(words)):
            word = words[i]
            states = {after for s in states
                      for after in (*self.steps[s].get(word, ()), *self.any_word[s])}
            if not states:
                break
            found.update(self.accepts[s] for s in states if s in self.accepts)
        return found


def find_phrases(words: list[bytes], phrases: dict[bytes, list[tuple[list[bytes], str]]]
                 ) -> list[tuple[int, str]]:
    """Start and label of every phrase; ``phrases`` by first word."""
    return [(i, label) for i, word in enumerate(words) if word in phrases
            for phrase, label in phrases[word] if words[i:i + len(phrase)] == phrase]


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """License labels of every text.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` come from the
    phrases that name a license; ``labels`` adds those of matching templates.
    ``score`` is 1 where a whole license text matches, 0.75 where a short notice
    does, 0.5 where a license is only named, else 0. A null or empty text has no words and no labels;
    repeated rows each get their own result.
    """
    def prepare():
        licenses, notices = TokenAutomaton(LICENSES), TokenAutomaton(NOTICES)
        phrases: dict[bytes, list] = {}
        for phrase, label in PHRASES.items():
            words = plain_words(phrase.encode())
            phrases.setdefault(words[0], []).append((words, label))
        anchors = licenses.first | notices.first | frozenset(phrases)

        def judge(texts: list[bytes]) -> list[list]:
            out = []
            for body in texts:
                words = plain_words(body)
                if anchors.isdisjoint(words):
                    out.append((len(words), 0, None, None, "", "", 0.0))
                    continue
                places = find_phrases(words, phrases)
                named = {label for _, label in places}
                whole, noticed = ({label for i, word in enumerate(words) if word in automaton.first
                                   for label in automaton.accepted(words, i)}
                                  for automaton in (licenses, notices))
                out.append((len(words), len(places), places[0][0] if places else None,
                            places[-1][0] if places else None, ",".join(sorted(named)),
                            ",".join(sorted(named | whole | noticed)),
                            1.0 if whole else 0.75 if noticed else 0.5 if named else 0.0))
            return [list(c) for c in zip(*out)]
        return judge

    return map_texts(docs, key, text, prepare, RESULT)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))

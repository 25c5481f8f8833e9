"""Finding licence wording in texts by matching licence templates.

A template is a licence's wording with markup: text between ``<<beginOptional>>``
and ``<<endOptional>>`` may be missing, and ``<<var;max=N>>`` stands for up to N
words of any kind (a holder's name, a year).  All templates are compiled into one
automaton over words; a place in a text matches a template when its mandatory
words follow one another exactly there.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column

from roadwatch.llm.columns import text_function

# Names by which licences are mentioned, and the label of each.
LICENSE_PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

_BSD_CONDITIONS = """redistribution and use in source and binary forms with or without modification are permitted provided
    that the following conditions are met <<beginOptional>> 1 <<endOptional>> redistributions of source code must retain the
    above copyright notice this list of conditions and the following disclaimer <<beginOptional>> 2 <<endOptional>>
    redistributions in binary form must reproduce the above copyright notice this list of conditions and the following
    disclaimer in the documentation and or other materials provided with the distribution"""
_BSD_DISCLAIMER = """this software is provided by <<var;max=12>> as is and any express or implied warranties including but not
    limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event
    shall <<var;max=12>> be liable for any direct indirect incidental special exemplary or consequential damages including
    but not limited to procurement of substitute goods or services loss of use data or profits or business interruption
    however caused and on any theory of liability whether in contract strict liability or tort including negligence or
    otherwise arising in any way out of the use of this software even if advised of the possibility of such damage"""
_GPL_NOTICE = """under the <<beginOptional>> terms of the <<endOptional>> gnu general public license <<beginOptional>> as
    published by the free software foundation <<endOptional>> <<beginOptional>> either <<endOptional>>"""

# Notices and licence texts, as published by their authors, with the parts that vary marked.
LICENSE_TEMPLATES = {
    "all-rights-reserved": "all rights reserved",
    "apache-2.0": """licensed under the apache license version 2 0 <<beginOptional>> the license you may not use this
        file except in compliance with the license you may obtain a copy of the license at <<var;max=8>> unless
        required by applicable law or agreed to in writing software distributed under the license is distributed on
        an as is basis without warranties or conditions of any kind either express or implied <<endOptional>>""",
    "bsd-2-clause": f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    "bsd-3-clause": f"""{_BSD_CONDITIONS} <<beginOptional>> 3 <<endOptional>> neither the name of <<var;max=12>> nor the names
        of <<var;max=3>> contributors may be used to endorse or promote products derived from this software without
        specific prior written permission {_BSD_DISCLAIMER}""",
    "cc-by-4.0": "<<beginOptional>> licensed under <<endOptional>> cc by 4 0",
    "cc-by-nc-4.0": "<<beginOptional>> licensed under <<endOptional>> cc by nc 4 0",
    "cc-by-sa-4.0": "<<beginOptional>> licensed under <<endOptional>> cc by sa 4 0",
    "gpl-2.0": f"{_GPL_NOTICE} version 2",
    "gpl-3.0": f"{_GPL_NOTICE} version 3",
    "isc": """permission to use copy modify and <<beginOptional>> or <<endOptional>> distribute this software for any
        purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice
        appear in all copies the software is provided as is and <<var;max=8>> disclaims all warranties with regard to this
        software including all implied warranties of merchantability and fitness in no event shall <<var;max=8>> be liable
        for any special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data
        or profits whether in an action of contract negligence or other tortious action arising out of or in connection
        with the use or performance of this software""",
    "mit-notice": "<<beginOptional>> released <<endOptional>> under the mit license",
    "mit-text": """permission is hereby granted free of charge to any person obtaining a copy of this software and
        associated documentation files the software to deal in the software without restriction including without
        limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the
        software and to permit persons to whom the software is furnished to do so subject to the following conditions
        the above copyright notice and this permission notice <<beginOptional>> including the next paragraph
        <<endOptional>> shall be included in all copies or substantial portions of the software""",
}

_MARKUP = re.compile(r"<<(beginOptional|endOptional|var;max=(\d+))>>|([^\s<]+)")
# Bytes that separate words become spaces, A-Z become a-z; digits, letters and non-ASCII bytes stay.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters, in UTF-8."""
    return text.encode().translate(_WORD_BYTES).split()


class TemplateAutomaton:
    """All templates as one automaton whose deterministic states are built when first reached."""

    def __init__(self, templates: dict[str, str]):
        self._steps: list[dict[bytes | None, set[int]]] = [{}]
        self._skips: list[set[int]] = [set()]
        self._labels: dict[int, str] = {}
        for label, markup in templates.items():
            self._compile(label, markup)
        self._known = {word for steps in self._steps for word in steps if word is not None}
        self._sets: dict[frozenset[int], int] = {}
        self._members: list[frozenset[int]] = []
        self._next: list[dict[bytes | None, int]] = []
        self._accepts: list[tuple[str, ...]] = []
        self._start = self._state(frozenset({0}))
        firsts = {word for node in self._members[self._start] for word in self._steps[node]}
        if None in firsts or self._accepts[self._start]:
            raise ValueError("a template must start with a mandatory or optional word and must not be empty")
        self.first_words = firsts

    def _node(self) -> int:
        self._steps.append({})
        self._skips.append(set())
        return len(self._steps) - 1

    def _compile(self, label: str, markup: str) -> None:
        at, opened = self._node(), []
        self._skips[0].add(at)
        for kind, most, word in _MARKUP.findall(markup):
            if kind == "beginOptional":
                opened.append(at)
            elif kind == "endOptional":
                end = self._node()
                self._skips[at].add(end)
                self._skips[opened.pop()].add(end)
                at = end
            elif kind:
                end = self._node()
                self._skips[at].add(end)
                for _ in range(int(most)):
                    to = self._node()
                    self._steps[at].setdefault(None, set()).add(to)
                    self._skips[to].add(end)
                    at = to
                at = end
            else:
                to = self._node()
                self._steps[at].setdefault(word.lower().encode(), set()).add(to)
                at = to
        if opened:
            raise ValueError(f"template {label!r} has an optional part without an end")
        self._labels[at] = label

    def _state(self, nodes: frozenset[int]) -> int:
        reached, todo = set(nodes), list(nodes)
        while todo:
            for node in self._skips[todo.pop()] - reached:
                reached.add(node)
                todo.append(node)
        key = frozenset(reached)
        if key not in self._sets:
            self._sets[key] = len(self._members)
            self._members.append(key)
            self._next.append({})
            self._accepts.append(tuple(sorted(self._labels[node] for node in key if node in self._labels)))
        return self._sets[key]

    def match_at(self, words: list[bytes], start: int) -> dict[str, int]:
        """The end of the longest match from ``start`` on, for each template that matches there."""
        state, found = self._start, {}
        for at in range(start, len(words)):
            word = words[at] if words[at] in self._known else None
            to = self._next[state].get(word)
            if to is None:
                nodes = set()
                for node in self._members[state]:
                    nodes |= self._steps[node].get(None, set()) | (self._steps[node].get(word, set()) if word else set())
                to = self._next[state][word] = self._state(frozenset(nodes))
            if not self._members[to]:
                break
            state = to
            for label in self._accepts[state]:
                found[label] = at + 1
        return found


def match_licenses(text: Column, templates: dict[str, str] | None = None) -> Column:
    """Every place of a text where a template's wording stands.

    Returns ``struct<n_words, covered, matches: array<struct<label, start, end>>>``
    with word positions from 0, ends exclusive, ordered by start and label;
    ``covered`` counts the words inside any match.  Each place counts by itself, so
    repeated notices are all listed.  A null or empty text has no words and no matches.
    """
    templates = {**LICENSE_PHRASES, **LICENSE_TEMPLATES} if templates is None else templates

    def make():
        automaton = TemplateAutomaton(templates)

        def each(value: str | None) -> dict:
            words = words_of(value or "")
            matches, covered, reached = [], 0, 0
            if not automaton.first_words.isdisjoint(words):
                for start, word in enumerate(words):
                    if word in automaton.first_words:
                        found = automaton.match_at(words, start)
                        matches += [{"label": k, "start": start, "end": end} for k, end in sorted(found.items())]
                        if found and (end := max(found.values())) > reached:
                            covered += end - max(start, reached)
                            reached = end
            return {"n_words": len(words), "covered": covered, "matches": matches}

        return each

    match = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    return text_function(
        make,
        "struct<n_words:bigint,covered:bigint,matches:array<struct<label:string,start:bigint,end:bigint>>>",
        pa.struct([("n_words", pa.int64()), ("covered", pa.int64()), ("matches", pa.list_(match))]),
    )(text)

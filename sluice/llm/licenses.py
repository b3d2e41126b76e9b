"""License scans: ordered signature rules over whole texts.

A keyword test gates each group of rules, so most documents run no regular expression. Rules are tried in order of
priority. Where a match lies within one that a rule of higher or equal priority found, it is dropped: "GNU General
Public License version 2" is one GPL 2.0 notice, not also a bare mention of the GPL.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII. A plus after a digit stays with its
#: word, as it means "or later" after a version.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+(?:(?<=[0-9])\+)?")

#: Phrases that always count, wherever their words stand one after the other, with their labels.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

#: Numbered licenses: label, the name as a pattern, versions, keyword that a text must hold.
VERSIONED = (
    ("gpl", r"(?:gnu )?(?:general public licen[sc]e|gpl)", ("1", "2", "3"), "general public|gpl"),
    ("lgpl", r"(?:gnu )?(?:lesser|library) general public licen[sc]e|(?:gnu )?lgpl", ("2", "2 1", "3"), "general public|lgpl"),
    ("agpl", r"(?:gnu )?affero general public licen[sc]e|(?:gnu )?agpl", ("1", "3"), "affero|agpl"),
    ("gfdl", r"(?:gnu )?free documentation licen[sc]e|gfdl", ("1 1", "1 2", "1 3"), "free documentation|gfdl"),
    ("apache", r"apache(?: software)?(?: licen[sc]e)?", ("1 0", "1 1", "2 0"), "apache"),
    ("mpl", r"mozilla public licen[sc]e|mpl", ("1 0", "1 1", "2 0"), "mozilla|mpl"),
    ("epl", r"eclipse public licen[sc]e|epl", ("1 0", "2 0"), "eclipse|epl"),
    ("eupl", r"european union public licen[sc]e|eupl", ("1 0", "1 1", "1 2"), "european union|eupl"),
    ("cddl", r"common development and distribution licen[sc]e|cddl", ("1 0", "1 1"), "common development|cddl"),
    ("cpl", r"common public licen[sc]e", ("0 5", "1 0"), "common public"),
    ("osl", r"open software licen[sc]e", ("1 0", "2 0", "2 1", "3 0"), "open software"),
    ("afl", r"academic free licen[sc]e", ("1 1", "1 2", "2 0", "2 1", "3 0"), "academic free"),
    ("artistic", r"artistic licen[sc]e", ("1 0", "2 0"), "artistic"),
    ("bsl", r"boost software licen[sc]e", ("1 0",), "boost"),
    ("ofl", r"(?:sil )?open font licen[sc]e", ("1 0", "1 1"), "open font"),
    ("zpl", r"zope public licen[sc]e", ("1 1", "2 0", "2 1"), "zope"),
    ("ecl", r"educational community licen[sc]e", ("1 0", "2 0"), "educational community"),
    ("odbl", r"open database licen[sc]e|odbl", ("1 0",), "open database|odbl"),
    ("lppl", r"latex project public licen[sc]e|lppl", ("1 0", "1 2", "1 3"), "latex|lppl"),
    ("cecill", r"cecill", ("1 0", "1 1", "2 0", "2 1"), "cecill"),
)
#: Creative Commons terms: label, short form, long form.
CC_TERMS = (
    ("cc-by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s(?: works)?"),
    ("cc-by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
    ("cc-by-nc", "by nc", "attribution non ?commercial"),
    ("cc-by-nd", "by nd", "attribution no ?deriv(?:ative)?s(?: works)?"),
    ("cc-by-sa", "by sa", "attribution share ?alike"),
    ("cc-by", "by", "attribution"),
)
CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")
#: Signatures without a version: label, pattern, keyword.
PLAIN = (
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy", "hereby granted"),
    ("mit", r"(?:under|licensed) (?:the )?(?:terms of the )?(?:mit|expat|x11) licen[sc]e|mit licen[sc]e", "mit|expat|x11"),
    ("bsd-3-clause", r"neither the names? of .{1,80}? may be used to endorse or promote products", "endorse or promote"),
    ("bsd-3-clause", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)(?: licen[sc]e)?", "bsd"),
    ("bsd-2-clause", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: licen[sc]e)?", "bsd"),
    ("bsd", r"redistribution and use in source and binary forms with or without modification", "redistribution and use"),
    ("bsd", r"bsd licen[sc]e", "bsd"),
    ("isc", r"permission to use copy modify and or distribute this software", "permission to use"),
    ("isc", r"isc licen[sc]e", "isc"),
    ("zlib", r"this software is provided as is without any express or implied warranty|zlib licen[sc]e", "as is|zlib"),
    ("unlicense", r"this is free and unencumbered software released into the public domain|the unlicense",
     "unencumbered|unlicense"),
    ("wtfpl", r"do what the fuck you want to public licen[sc]e|wtfpl", "what the|wtfpl"),
    ("cc0", r"cc0(?: 1 0)?(?: universal)?|cc zero", "cc0|cc zero"),
    ("public-domain", r"(?:in|into|to) the public domain|public domain dedication", "public domain"),
    ("python", r"python software foundation licen[sc]e|psf licen[sc]e", "python software|psf"),
    ("ruby", r"same terms as ruby|ruby licen[sc]e", "ruby"),
    ("perl", r"same terms as perl", "perl"),
    ("php", r"php licen[sc]e", "php"),
    ("apache", r"apache(?: software)? licen[sc]e", "apache"),
    ("mpl", r"mozilla public licen[sc]e", "mozilla"),
    ("epl", r"eclipse public licen[sc]e", "eclipse"),
    ("lgpl", r"(?:lesser|library) general public licen[sc]e", "general public"),
    ("agpl", r"affero general public licen[sc]e", "affero"),
    ("openssl", r"openssl licen[sc]e", "openssl"),
    ("vim", r"vim licen[sc]e", "vim"),
    ("ms-pl", r"microsoft public licen[sc]e|ms pl", "microsoft public|ms pl"),
    ("ms-rl", r"microsoft reciprocal licen[sc]e", "microsoft reciprocal"),
    ("gpl", r"gnu gpl|gpl licen[sc]ed?|(?:under|of) the gpl", "gpl"),
    ("proprietary", r"proprietary and confidential|unauthori[sz]ed (?:copying|use|reproduction)", "proprietary|unauthori"),
    ("proprietary", r"may not be (?:reproduced|redistributed|copied)", "may not be"),
    ("proprietary", r"end user licen[sc]e agreement", "end user"),
)


#: What stands before the name in a machine-readable notice, also where it is a later one of several.
SPDX = r"spdx license identifier (?:(?:[^ ]+ ){1,4}?(?:or|and) )?"


@cache
def rules() -> dict[str, list[tuple[int, str, re.Pattern]]]:
    """All rules as (priority, label, pattern) by the keywords that gate them; the smallest priority comes first."""
    ordered = []
    for label, name, versions, gate in VERSIONED:
        name, gate = rf"{name}|{SPDX}{label}", f"{gate}|spdx license"
        for version in sorted(versions, key=len, reverse=True):
            number = version.replace(" ", "-")
            later = version if " " in version else f"{version}(?: 0)?"
            joint = r"(?:(?: licen[sc]e)? (?:v(?:ersion)? ?)?|v)"
            ordered.append((f"{label}-{number}-or-later", rf"(?:{name}){joint}{later}(?:\+| or (?:at your option )?"
                            r"(?:any )?(?:later|newer))", gate))
            ordered.append((f"{label}-{number}", rf"(?:{name}){joint}{later}", gate))
            ordered.append((f"{label}-{number}", rf"version {later} of the (?:{name})", gate))
    for label, short, long in CC_TERMS:
        for version in CC_VERSIONS:
            ordered.append((f"{label}-{version.replace(' ', '-')}", rf"(?:cc {short}|creative commons {long}) {version}",
                            "cc by|creative commons"))
            ordered.append((f"{label}-{version.replace(' ', '-')}", rf"creativecommons org licenses {short} {version}",
                            "creativecommons"))
        ordered.append((label, rf"cc {short}|creative commons {long}", "cc by|creative commons"))
    for label in sorted({label for label, *_ in PLAIN}, key=lambda x: (-len(x), x)):
        ordered.append((label, rf"{SPDX}{label.replace('-', ' ')}", "spdx license"))
    ordered += PLAIN
    by_gate: dict[str, list[tuple[int, str, re.Pattern]]] = {}
    for priority, (label, pattern, gate) in enumerate(ordered):
        by_gate.setdefault(gate, []).append((priority, label, re.compile(rf"(?<![^ ])(?:{pattern})(?![^ +])")))
    return by_gate


def detections(text: str) -> list[tuple[int, int, str]]:
    """(start, end, label) of every signature in a text of lower-case words joined by single blanks."""
    found = []
    for gate, group in rules().items():
        if any(key in text for key in gate.split("|")):
            found += [(priority, m.start(), m.end(), label) for priority, label, pattern in group
                      for m in pattern.finditer(text)]
    # One sweep from left to right: of each rule at most one detection is open, so long texts cost no more a word. What a
    # dropped detection covers, the one that dropped it covers too.
    kept: list[tuple[int, int, str]] = []
    ahead: list[tuple[int, int]] = []
    for priority, start, end, label in sorted(found, key=lambda x: (x[1], -x[2], x[0])):
        ahead = [(rank, last) for rank, last in ahead if last > start]
        if not any(rank < priority and last >= end for rank, last in ahead):
            kept.append((start, end, label))
        ahead.append((priority, end))
    return kept


def covered_words(text: str, found: list[tuple[int, int, str]]) -> int:
    """How many words of a text lie in detections, which come in the order of their starts; shared words count once."""
    words = done = 0
    for start, end, _ in found:
        if end > done:
            words += text.count(" ", max(start, done), end) + (start >= done)
            done = end
    return words


def scan_text(text: str | None) -> tuple:
    """One document's row without its id; see `scan_licenses`."""
    words = WORD.findall((text or "").encode().lower().decode())  # bytes.lower() changes A-Z alone
    joined = f" {' '.join(words)} "
    places, base = [], set()
    for phrase, label in PHRASES:
        word = counted = 0
        at = joined.find(f" {phrase} ")
        while at >= 0:
            word += joined.count(" ", counted, at)
            counted = at
            places.append(word)
            base.add(label)
            at = joined.find(f" {phrase} ", at + 1)
    found = detections(joined[1:-1])
    covered = covered_words(joined[1:-1], found)
    labels = base | {label for _, _, label in found}
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(labels)), covered / len(words) if words else 0.0)


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find license notices in every document.

    Returns one row for each document: doc_id, n_words, n_base (places where the words of a base phrase stand one after
    the other), first_word and last_word (smallest and largest of these places, counted in words from 0, or null),
    base_labels and labels (those of the base phrases, and with those of all signatures; distinct, sorted, joined by
    commas) and score (share of the text's words that lie in a signature). A-Z count as lower case. A null text counts
    as empty and has no labels. Each document is judged alone, in its own task and without a shuffle.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scan_text(text) for text in batch.column(1).to_pylist()]
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True))],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double")

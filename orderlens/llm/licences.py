"""Licence notices in texts, recognised by their sentences.

Each sentence is reduced to its words and looked up among known licence
sentences.  The sequence of known sentences in a text is then matched against
rules: a licence applies where all sentences of one of its rules occur in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.frames import arrow_stage

# Known licence sentences, by name.
SENTENCES = {
    "mit-note": "Released under the MIT License",
    "mit-note-licensed": "Licensed under the MIT License",
    "mit-note-project": "This project is licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of "
                 "this software and associated documentation files (the \"Software\"), to deal in "
                 "the Software without restriction, including without limitation the rights to "
                 "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
                 "the Software, and to permit persons to whom the Software is furnished to do so, "
                 "subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all "
                  "copies or substantial portions of the Software",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose "
                 "with or without fee is hereby granted, provided that the above copyright notice "
                 "and this permission notice appear in all copies",
    "apache-note": "Licensed under the Apache License, Version 2.0",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-use": "you may not use this file except in compliance with the License",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, "
                 "are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this "
                  "list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this "
                  "list of conditions and the following disclaimer in the documentation and/or "
                  "other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may "
                 "be used to endorse or promote products derived from this software without "
                 "specific prior written permission",
    "gpl-2-note": "This work is licensed under the GNU General Public License, version 2",
    "gpl-3-note": "This work is licensed under the GNU General Public License, version 3",
    "gpl-grant-2": "you can redistribute it and/or modify it under the terms of the GNU General "
                   "Public License as published by the Free Software Foundation, either version 2 "
                   "of the License, or (at your option) any later version",
    "gpl-grant-3": "you can redistribute it and/or modify it under the terms of the GNU General "
                   "Public License as published by the Free Software Foundation, either version 3 "
                   "of the License, or (at your option) any later version",
    "cc-by-note": "Licensed under CC BY 4.0",
    "cc-by-sa-note": "Licensed under CC BY-SA 4.0",
    "cc-by-nc-note": "Licensed under CC BY-NC 4.0",
    "cc0-note": "Released under CC0 1.0",
    "mpl-note": "This Source Code Form is subject to the terms of the Mozilla Public License, "
                "v. 2.0",
    "bsd-author": "The name of the copyright holder may not be used to endorse or promote products "
                  "derived from this software without specific prior written permission",
    "unlicense-grant": "This is free and unencumbered software released into the public domain",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including "
                  "commercial applications, and to alter it and redistribute it freely, subject to "
                  "the following restrictions",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization "
                   "obtaining a copy of the software and accompanying documentation covered by this "
                   "license (the \"Software\") to use, reproduce, display, distribute, execute, and "
                   "transmit the Software, and to prepare derivative works of the Software, and to "
                   "permit third-parties to whom the Software is furnished to do so, all subject to "
                   "the following",
    "epl-1-title": "Eclipse Public License - v 1.0",
    "epl-2-title": "Eclipse Public License - v 2.0",
    "mpl-title": "Mozilla Public License Version 2.0",
}

# Sentences that must occur in this order, other text between them allowed.
RULES = [
    ("MIT", ["mit-note"]),
    ("MIT", ["mit-note-licensed"]),
    ("MIT", ["mit-note-project"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-note"]),
    ("Apache-2.0", ["apache-header", "apache-use"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("GPL-2.0-only", ["gpl-2-note"]),
    ("GPL-3.0-only", ["gpl-3-note"]),
    ("GPL-2.0-or-later", ["gpl-grant-2"]),
    ("GPL-3.0-or-later", ["gpl-grant-3"]),
    ("CC-BY-4.0", ["cc-by-note"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-note"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-note"]),
    ("CC0-1.0", ["cc0-note"]),
    ("MPL-2.0", ["mpl-note"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-author"]),
    ("Unlicense", ["unlicense-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-grant"]),
    ("EPL-1.0", ["epl-1-title"]),
    ("EPL-2.0", ["epl-2-title"]),
    ("MPL-2.0", ["mpl-title"]),
]

# Names by which notices call a licence; "License" may follow, and "the" go before.
TITLES = {
    "MIT": ["MIT", "Expat"],
    "ISC": ["ISC"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0",
                   "Apache 2.0", "Apache 2", "Apache v2"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "FreeBSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "Revised BSD"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0",
                "Mozilla Public License, v. 2.0", "Mozilla Public License v2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0",
                "Eclipse Public License, Version 1.0", "Eclipse Public License v. 1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0",
                "Eclipse Public License, Version 2.0", "Eclipse Public License v. 2.0", "EPL 2.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib", "zlib/libpng"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0", "BSL 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
}

# The GNU licences share their wording: short and full name, and versions.
for _short, _full, _versions in (("GPL", "General Public License", ("2", "3")),
                                 ("LGPL", "Lesser General Public License", ("2.1", "3")),
                                 ("LGPL", "Library General Public License", ("2",)),
                                 ("AGPL", "Affero General Public License", ("3",))):
    for _version in _versions:
        _spdx = f"{_short}-{_version if '.' in _version else _version + '.0'}"
        _terms = f"you can redistribute it and/or modify it under the terms of the GNU {_full}"
        for _name, _licence, _sentence in (
                ("grant", "or-later", f"{_terms} as published by the Free Software Foundation, either "
                 f"version {_version} of the License, or (at your option) any later version"),
                ("only", "only", f"{_terms} version {_version} as published by the Free Software "
                 "Foundation"),
                ("only-comma", "only", f"{_terms}, version {_version}, as published by the Free "
                 "Software Foundation")):
            _key = f"{_short.lower()}-{_name}-{_version}"
            if _key not in SENTENCES:
                SENTENCES[_key] = _sentence
                RULES.append((f"{_spdx}-{_licence}", [_key]))
        _numbers = {_version, _spdx.rpartition("-")[2]}
        _titles = [f"{name}{between}{number}" for number in sorted(_numbers)
                   for name in (f"GNU {_full}", f"GNU {_short}", _short)
                   for between in (" ", " v", " version ", "v")]
        TITLES[f"{_spdx}-only"] = _titles + [f"{title} only" for title in _titles]
        TITLES[f"{_spdx}-or-later"] = [f"{title} {later}" for title in _titles for later in (
            "or later", "or any later version", "or (at your option) any later version")]

# Every known sentence has one of these words; texts without any are passed over.
TELLING_WORDS = ("licens", "permi", "redistribut", "copyright", "cc0", "public domain", " under ")

# A sentence ends at a stop before white space, or at an empty line.  GNU notices have a semicolon
# or a comma before "either version".
SENTENCE = re.compile(r"(?:[^.;:!?\n]|[.;:!?](?!\s|$)|;(?=[\s*#/]{1,20}either\s)|\n(?!\s*\n))+")
WORD = re.compile(r"[a-z0-9]+")


def normalise(sentence: str) -> str:
    return " ".join(WORD.findall(sentence.lower()))


KNOWN = {normalise(sentence): name for name, sentence in SENTENCES.items()}
TITLED = {normalise(title): licence for licence, titles in TITLES.items() for title in titles}

# Item numbers and the names of holders, in normalised sentences, and what stands for them.
PLACEHOLDERS = [
    (re.compile(r"^\d+ "), ""),
    (re.compile(r"^neither the names? of .+? nor the names of (?:its|their|any|other) contributors "),
     "neither the name of the copyright holder nor the names of its contributors "),
    (re.compile(r"^the names? of .+? may not be used to endorse "),
     "the name of the copyright holder may not be used to endorse "),
]
NOTICE = re.compile(r"^(?:(?:this|the|all) [a-z0-9 ]{1,80}?(?:is|are) )?"
                    r"(?:licensed|released|distributed|published|available|made available) under "
                    r"(?:the )?(?:terms of )?(?:the )?(.+?)(?: (?:see|which|and is available) .*)?$")
SPDX = re.compile(r"SPDX-License-Identifier:[\x20\t]*([^\r\n]+)", re.I)
SPDX_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*"
SPDX_EXPRESSION = re.compile(rf"{SPDX_ID}(?:\s+(?:AND|OR|WITH)\s+{SPDX_ID})*")
OLD_GNU_ID = re.compile(r"(A?L?GPL-\d\.\d)(\+?)")
# Names of notices that state a licence themselves start with this.
STATED = "states:"


def known_name(sentence: str) -> str | None:
    """The name of a known sentence, whoever the holder in it is."""
    words = normalise(sentence)
    if name := KNOWN.get(words):
        return name
    for pattern, general in PLACEHOLDERS:
        words = pattern.sub(general, words)
    if name := KNOWN.get(words):
        return name
    if notice := NOTICE.match(words):
        title = notice[1]
        if licence := TITLED.get(title) or TITLED.get(title.removesuffix(" license")):
            return STATED + licence
    return None


def identified(text: str) -> list[tuple[int, str]]:
    """Place and name of every licence in the SPDX identifier lines of a text."""
    found = []
    for line in SPDX.finditer(text):
        if expression := SPDX_EXPRESSION.match(line[1]):
            # What follows WITH is an exception to a licence.
            for part in re.finditer(r"(\bWITH\s+)?([A-Za-z0-9][A-Za-z0-9.+-]*)", expression[0]):
                if part[1] or part[2] in ("AND", "OR"):
                    continue
                licence = part[2].rstrip(".-")
                if old := OLD_GNU_ID.fullmatch(licence):
                    licence = old[1] + ("-or-later" if old[2] else "-only")
                found.append((line.start(1) + part.start(2), STATED + licence))
    return found


def known_sentences(text: str) -> list[str]:
    """Names of the known licence sentences of a text, in order.

    Notices often stand on a line of their own after a line without a stop, so
    single lines are looked up as well as sentences that run over lines.
    """
    lower = text.lower()
    if not any(word in lower for word in TELLING_WORDS):
        return []
    found = dict(identified(text))
    for sentence in SENTENCE.finditer(text):
        start = sentence.start()
        candidates = [(start, sentence[0])]
        if "\n" in sentence[0].strip():
            for line in re.finditer(r"[^\n]+", sentence[0]):
                candidates.append((start + line.start(), line[0]))
        for at, candidate in candidates:
            if name := known_name(candidate):
                found[at] = name
    return [found[at] for at in sorted(found)]


def applies(rule: list[str], sentences: list[str]) -> bool:
    """Whether the rule's sentences occur in their order."""
    rest = iter(sentences)
    return all(name in rest for name in rule)


def licences_of(sentences: list[str]) -> list[str]:
    """The licences whose rules apply; a rule contained in a longer one that applies gives way."""
    matched = [(name, rule) for name, rule in RULES if applies(rule, sentences)]
    stated = {name.removeprefix(STATED) for name in sentences if name.startswith(STATED)}
    return sorted(stated | {name for name, rule in matched
                            if not any(len(other) > len(rule) and applies(rule, other)
                                       for _, other in matched)})


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``sentences`` (known ones, in order) and ``licences`` of every row.

    Null and empty texts, and texts without a known sentence, have empty lists.
    """
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sentences = [known_sentences(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sentences, pa.list_(pa.string())),
                 pa.array([licences_of(s) if s else [] for s in sentences],
                          pa.list_(pa.string()))], ["doc_id", "sentences", "licences"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return arrow_stage(docs.select("doc_id", "text"), step, f"doc_id {id_type}, "
                       "sentences array<string>, licences array<string>")


def document_licences(spark: SparkSession, location: str) -> DataFrame:
    """Licences named in each of the ``documents``."""
    found = find_licences(spark.read.parquet(f"{location}/documents.parquet"))
    return found.select("doc_id", F.size("sentences").cast("long").alias("n_sentences"),
                        F.array_join("sentences", ",").alias("sentences"),
                        F.array_join("licences", ",").alias("licences"))

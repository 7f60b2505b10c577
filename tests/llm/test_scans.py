"""Credential and licence scans over texts made up for the tests."""

from __future__ import annotations

import random
import string

from orderlens.llm import credentials, licences


def found(spark, texts: list) -> list[list[tuple]]:
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)],
                                 "doc_id long, text string, spans string")
    rows = sorted(credentials.find_secrets(docs).collect(), key=lambda r: r["doc_id"])
    return [[(s["kind"], texts[r["doc_id"]][s["start"]:s["end"]]) for s in r["spans"]] for r in rows]


def test_known_forms_and_random_strings(spark):
    # All credentials here are invented.
    texts = ["é Password = 'hunter22' and token=abc", "AKIA" + "Q7" * 8 + " AKIAQ7Q7", "f" * 24 + " " + "f" * 23,
             "auth header Zx8Kq2LmP0vRt7YwB3nDc5Hs for the service",
             "auth service_account_name for the service_account_name", None, "",
             "Key toKen: 'x1y2z3'"]
    assert found(spark, texts) == [
        [("assign", "Password = 'hunter22")], [("access", "AKIA" + "Q7" * 8)], [("hex", "f" * 24)],
        [("novel", "Zx8Kq2LmP0vRt7YwB3nDc5Hs")], [], [], [], [("assign", "toKen: 'x1y2z3")]]


def test_licence_rules_need_their_sentences_in_order(spark):
    bsd = [licences.SENTENCES[name] for name in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    texts = ["no stop before\nReleased under the MIT License.\nmore", ".\n\n".join(bsd),
             ". ".join(bsd[:3]).replace("source and", "source\nand"), ". ".join(reversed(bsd)), None, "",
             "Licensed under the Apache License, Version 2.0. Licensed under CC BY-NC 4.0."]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, sentences int")
    rows = sorted(licences.find_licences(docs).collect(), key=lambda r: r["doc_id"])
    assert [r["licences"] for r in rows] == [
        ["MIT"], ["BSD-3-Clause"], ["BSD-2-Clause"], [], [], [], ["Apache-2.0", "CC-BY-NC-4.0"]]


def test_every_known_sentence_has_a_telling_word():
    assert all(any(word in text.lower() for word in licences.TELLING_WORDS)
               for text in licences.SENTENCES.values())


def test_common_licences_and_notice_forms():
    bsd = [licences.SENTENCES[name] for name in ("bsd-grant", "bsd-source", "bsd-binary")]
    gnu = ("This library is free software; you can redistribute it and/or\n * modify it under the terms "
           "of the GNU {} General Public\n * License as published by the Free Software Foundation; either\n"
           " * version {} of the License, or (at your option) any later version.")
    cases = {
        ". ".join([*bsd, "3. Neither the name of the University nor the names of its contributors may be "
                   "used to endorse or promote products derived from this software without specific "
                   "prior written permission."]): ["BSD-3-Clause"],
        gnu.format("Lesser", "2.1"): ["LGPL-2.1-or-later"],
        gnu.format("Affero", "3").replace("Foundation;", "Foundation,"): ["AGPL-3.0-or-later"],
        "This program and the accompanying materials are made available under the terms of the Eclipse "
        "Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/": ["EPL-2.0"],
        licences.SENTENCES["unlicense-grant"] + ".": ["Unlicense"],
        licences.SENTENCES["zlib-grant"] + ":": ["Zlib"],
        "Distributed under the Boost Software License, Version 1.0. (See the file)": ["BSL-1.0"],
        "This project is licensed under the MIT License - see the LICENSE.md file for details": ["MIT"],
        "This project is not licensed under the MIT License": [],
        "/* SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR MIT */":
            ["GPL-2.0-or-later", "MIT"],
        "# SPDX-License-Identifier: Apache-2.0\nimport os": ["Apache-2.0"],
    }
    assert {text: licences.licences_of(licences.known_sentences(text)) for text in cases} == cases


def test_strings_in_the_context_of_sensitive_words():
    # The key and the token are random strings made up for the test.
    chance = random.Random(4)
    body = "".join(chance.choices(string.ascii_letters + string.digits + "+/", k=1590))
    lines = "\n".join(body[i:i + 64] for i in range(0, len(body), 64))
    token = body[:32]
    block = f"-----BEGIN PRIVATE KEY-----\n{lines}\n-----END PRIVATE KEY-----\n"
    assert [s["string"] for s in credentials.sensitive_strings(block, [])] == [body]
    assert [s["string"] for s in credentials.sensitive_strings(
        f"key: application/octet-stream, {token}", [])] == ["application/octet-stream", token]


def test_long_random_strings_count_as_random():
    chance = random.Random(4)
    for alphabet, length in ((string.ascii_letters + string.digits + "+/", 1000), ("0123456789ABCDEF", 128)):
        made_up = "".join(chance.choices(alphabet, k=length))
        assert credentials.marginal_share(made_up, "bearer", b"") >= credentials.INCOMPRESSIBLE
    assert credentials.marginal_share("service_account_name" * 9, "auth", b"") < credentials.INCOMPRESSIBLE

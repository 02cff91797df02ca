"""Licences in short notices, full texts and the corpus."""

import re

from termlens.llm.licences import corpus_licences, licence_mentions, licences

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal in it.

The above copyright notice and this permission notice shall be included in all copies
or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice.
{}THIS SOFTWARE IS PROVIDED "AS IS", AND ANY WARRANTIES ARE DISCLAIMED."""
NAMES = "3. Neither the name of the holder may be used to endorse or promote products derived from this software without leave.\n"


def test_rules():
    names = lambda text: [name for name, _ in licences(text)]
    assert names(MIT) == ["MIT"] and names(BSD.format("")) == ["BSD-2-Clause"] and names(BSD.format(NAMES)) == ["BSD-3-Clause"]
    assert names("# SPDX-License-Identifier: MPL-2.0\ncode") == ["MPL-2.0"]
    assert names("A licence to print money. No permission needed.") == []
    text = "no stop here\nReleased under the MIT License.\nMore. Licensed under CC BY-NC 4.0."
    assert [(name, text[at:][:8]) for name, at in licences(text)] == [("MIT", "Released"), ("CC-BY-NC-4.0", "Licensed")]


GNU = """This {0} is free software{1} you can redistribute it and/or modify
it under the terms of the GNU {2}General Public License as published by
the Free Software Foundation{1} either version {3} of the License, or
(at your option) any later version.

This {0} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {2}General Public License for more details."""
NOTICES = {
    GNU.format("program", ";", "", "2"): ["GPL-2.0"], GNU.format("program", ":", "", "3"): ["GPL-3.0"],
    GNU.format("library", ";", "Lesser ", "2.1"): ["LGPL-2.1"], GNU.format("program", ":", "Affero ", "3"): ["AGPL-3.0"],
    """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""": ["MPL-2.0"],
    """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE.""": ["ISC"],
    """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""": ["Apache-2.0"],
    """To the extent possible under law, the author has waived all copyright
and related or neighboring rights to this work.""": ["CC0-1.0"],
    MIT: ["MIT"], BSD.format(""): ["BSD-2-Clause"], BSD.format(NAMES): ["BSD-3-Clause"],
    "This project is licensed under the MIT License - see the LICENSE.md file for details.": ["MIT"],
    "The code is licensed under either of the Apache License, Version 2.0\nor the MIT license at your option.": ["Apache-2.0", "MIT"],
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
}


def test_published_notices_also_as_comments():
    for text, expected in NOTICES.items():
        lines = text.split("\n")
        for signed in (text, "/*\n" + "\n".join(f" * {line}".rstrip() for line in lines) + "\n */\nint x;", "\n".join(f"# {line}".rstrip() for line in lines)):
            assert [name for name, _ in licences(signed)] == expected, signed
    assert licences("This is not licensed under the MIT License.") == []
    text = "Code released under the MIT License\nTexts licensed\nunder CC BY 4.0"
    assert [(name, text[at:][:5]) for name, at in licences(text)] == [("MIT", "Code "), ("CC-BY-4.0", "Texts")]


def test_corpus(spark, data_root):
    lines = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    }
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").collect()}
    for row in corpus_licences(spark, f"{data_root}/sf0.1").collect():
        found = re.findall("|".join(map(re.escape, lines)), texts[row.doc_id])
        assert row.licences == sorted({lines[x] for x in found})


def test_odd_rows(spark):
    texts = spark.createDataFrame([(None,), ("",), ("word " * 100_000,)], "text string")
    assert [r.m for r in texts.select(licence_mentions("text").alias("m")).collect()] == [[], [], []]

"""Licences found by the sentences that state them."""

from __future__ import annotations

import pytest

from triplake.llm.licenses import LICENSE_RULES, NAMES, find_licenses

#: The usual notice of every licence, shortened after its telling part.
NOTICES = [
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the "Software"), to deal\nin the Software, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software.\n\nTHE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.'),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "The code is released under the MIT License - see LICENSE."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.'),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", " * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU\nGeneral Public License version 2 as published by the Free Software Foundation."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.\nYou should have received a copy of the GNU General Public License along with this program."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice.\n2. Redistributions in binary form must reproduce the above copyright notice."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice.\n2. Redistributions in binary form must reproduce the above copyright notice.\n3. Neither the name of the copyright holder nor the names of its contributors may be used."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the notice appears in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one."),
    ("MIT", "SPDX-License-Identifier: MIT\nimport os"),
    ("MIT", "MIT License\n\nCopyright (c) 2020 A. Person"),
    ("MIT", "# The MIT License (MIT)\nCopyright (c) 2020 A. Person"),
    ("MIT", "## License\nMIT"),
    ("Apache-2.0", "                  Apache License\n        Version 2.0, January 2004\n     http://www.apache.org/licenses/"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nCopyright (C) 2007"),
    ("GPL-2.0", "// SPDX-License-Identifier: GPL-2.0-or-later"),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "Distributed under the LGPL v3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, version 3."),
    ("CC0-1.0", "The data is available under CC0 1.0."),
    ("CC-BY-SA-3.0", "Text is available under the Creative Commons Attribution-ShareAlike 3.0 Unported License."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization\nobtaining a copy of the software and accompanying documentation covered by\nthis license to use it."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("EPL-2.0", "This program is made available under the terms of the Eclipse Public License 2.0."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications. Altered source versions must be plainly marked as such."),
]


def found(spark, texts: list) -> list:
    rows = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    return [r["licenses"] for r in rows]


def test_every_usual_notice_states_its_licence(spark):
    assert found(spark, [text for _, text in NOTICES]) == [[name] for name, _ in NOTICES]


def test_every_licence_is_found_by_its_identifier(spark):
    assert found(spark, [f"x = 1\n\n# SPDX-License-Identifier: {name}\n" for name in NAMES]) == [[name] for name in NAMES]
    assert {name for name, _ in LICENSE_RULES} == set(NAMES)


@pytest.mark.parametrize("text", [
    "Licensed under either of Apache License, Version 2.0 or MIT license at your option.",
    "SPDX-License-Identifier: MIT OR Apache-2.0",
    "Some files are released under the MIT License. Others are licensed under the Apache License 2.0!",
])
def test_texts_may_state_several_licences(spark, text):
    assert sorted(found(spark, [text])[0]) == ["Apache-2.0", "MIT"]


def test_texts_that_only_mention_licences_state_none(spark):
    texts = [None, "", "a license to sing", "This is not licensed under the MIT License.", "The MIT License is short.",
             "She studied at MIT under the guidance of a professor.", "Er kam mit dem Zug, unter anderem mit Apache Helikoptern."]
    assert found(spark, texts) == [[]] * len(texts)


def test_odd_tables(spark):
    assert found(spark, []) == []
    own = spark.createDataFrame([("Released under the MIT License.", "mine", 7)] * 2, "text string, licenses string, part int")
    rows = find_licenses(own).collect()
    assert [(r["licenses"], r["license_sentences"], r["part"]) for r in rows] == [(["MIT"], ["MIT"], 7)] * 2
    words = "the river runs under the bridge " * 100_000  # a very long text with its notice in the middle
    assert found(spark, [f"{words}. Licensed under CC BY-NC 4.0. {words}"]) == [["CC-BY-NC-4.0"]]

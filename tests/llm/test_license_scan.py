"""Licences told apart by version, clause and tag."""

from __future__ import annotations

from sensorlake.llm import license_scan

# Made-up documents around licence notices.
TEXTS = {
    "This program is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
    "This program is licensed under the GNU General Public License, version 3.": {"GPL-3.0"},
    "You can redistribute it under the terms of the GNU General Public License as published by the Free Software "
    "Foundation; either version 2 of the License, or (at your option) any later version.": {"GPL-2.0"},
    "You can redistribute it under the terms of the GNU Lesser General Public License as published by the Free "
    "Software Foundation; either version 3 of the License, or any later version.": {"LGPL-3.0"},
    "You can redistribute it under the terms of the GNU Affero General Public License as published by the Free "
    "Software Foundation, either version 3 of the License, or any later version.": {"AGPL-3.0"},
    " ".join([license_scan.BSD, *license_scan.BSD_CLAUSES[:2]]): {"BSD-2-Clause"},
    " ".join([license_scan.BSD, *license_scan.BSD_CLAUSES]).replace("the copyright holder", "Some Company"):
        {"BSD-3-Clause"},
    "This is free and unencumbered software released into the public domain.": {"Unlicense"},
    "Our data are licensed under CC0 1.0.": {"CC0-1.0"},
    "Our text is licensed under CC BY-SA 3.0.": {"CC-BY-SA-3.0"},
    "# SPDX-License-Identifier: MIT": {"MIT"},
    "a b SPDX-License-Identifier: (ISC OR GPL-2.0-or-later WITH Classpath-exception-2.0)\nand more": {"ISC", "GPL-2.0"},
    "SPDX-License-Identifier:": set(),
}


def test_versions_clauses_and_tags(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {k: set() for k in range(len(TEXTS))}
    for r in license_scan.find_licenses(docs, license_scan.known_notices(spark)).collect():
        found[r.doc_id].add(r.license)
        if r.doc_id == 11:
            assert (r.first_word, r.containment) == (2, 1.0)
    assert found == dict(enumerate(TEXTS.values()))

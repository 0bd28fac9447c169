from gaugeline.llm.licenses import scan_licenses
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
)

BSD = """/*
 * Copyright (c) 2020 Someone. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice, this list of conditions.
"""
ENDORSEMENT = " * 3. Neither name may be used to endorse or promote products derived from this software.\n"
MIT_PERMISSION = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
GPL = """# This program is free software; you can redistribute it and/or modify it under the terms of the
# GNU General Public License as published by the Free Software Foundation; either version 2 of the License,
# or (at your option) any later version."""


def run_license_scan(spark, texts):
    return collect_sorted_by_id(scan_licenses(make_documents(spark, list(texts))))


def test_detects_license_notices(spark):
    cases = {
        "Released under the MIT Licence.": ["MIT"],
        f"{generate_text(1, 20_000)}\nLicensed under the Apache License, Version 2.0.": [
            "Apache-2.0"
        ],
        "This work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        "LICENSED UNDER THE GPLv2": ["GPL-2.0"],
        "Released under the GNU General Public License.": ["GPL-1.0-or-later"],
        "Distributed under the GNU Lesser General Public License v2.1.": ["LGPL-2.1"],
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.": [
            "MPL-2.0"
        ],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "Available under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 licence.": [
            "CC-BY-NC-SA-3.0"
        ],
        "// SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
        "The MIT License (MIT)\n\nSome text. CC BY-SA 4.0": ["MIT", "CC-BY-SA-4.0"],
        GPL: ["GPL-2.0-or-later"],
        MIT_PERMISSION + MIT_NOTICE: ["MIT"],
        BSD: ["LicenseRef-All-Rights-Reserved", "BSD-2-Clause"],
        BSD + ENDORSEMENT: ["LicenseRef-All-Rights-Reserved", "BSD-3-Clause"],
    }
    assert [row.licenses for row in run_license_scan(spark, cases)] == list(
        cases.values()
    )


def test_ignores_mentions_negations_and_out_of_sequence_clauses(spark):
    texts = [
        "They studied at MIT and read about the Apache License, Version 2.0.",
        "This isn't licensed under the MIT License.",
        "It is no longer released under the GPL v3.",
        MIT_NOTICE + MIT_PERMISSION,
        MIT_PERMISSION + "But only on Sundays. " + MIT_NOTICE,
        *ODD_TEXTS,
    ]
    assert [row[1:4] for row in run_license_scan(spark, texts)] == [
        (None, None, [])
    ] * len(texts)


def test_most_restrictive_grant_takes_precedence(spark):
    cases = {
        "All rights reserved.": (
            "LicenseRef-All-Rights-Reserved",
            "proprietary",
            ["all_rights"],
            0,
        ),
        "All rights reserved. Released under the MIT License.": (
            "MIT",
            "permissive",
            ["all_rights", "grant:MIT"],
            0,
        ),
        "Licensed under ISC. Licensed under MIT.": (
            "ISC",
            "permissive",
            ["grant:ISC", "grant:MIT"],
            0,
        ),
        "Licensed under MIT. Licensed under GPL-3.0.": (
            "GPL-3.0",
            "copyleft",
            ["grant:MIT", "grant:GPL-3.0"],
            0,
        ),
        "Licensed under our house terms.": (None, None, [], 1),
    }
    actual = [
        (row.license, row.category, row.sentence_ids, row.n_unknown)
        for row in run_license_scan(spark, cases)
    ]
    assert actual == list(cases.values())

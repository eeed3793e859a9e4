"""Text templates for detecting common public licenses."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license name or passage, labeled with its SPDX identifier, or with its family if it has no version.

    A match must contain every shingle of ``essential``, regardless of its overall containment.
    """

    license: str
    text: str
    essential: str = ""

    @property
    def is_name(self) -> bool:
        """Whether the entire text must match, as for a versioned license title."""
        return self.essential == self.text


# The tag that introduces an SPDX license expression.
SPDX_TAG = "SPDX-License-Identifier"

# Common names and one-line notices for unversioned licenses.
LICENSE_NAMES = {
    "0BSD": ["Zero-Clause BSD", "BSD Zero Clause License"],
    "All-Rights-Reserved": [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License"],
    "BSD-4-Clause": ["BSD 4-Clause", "4-Clause BSD"],
    "BSD": ["BSD License", "BSD-style license"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License", "MIT licensed"],
    "MIT-0": ["MIT No Attribution", "MIT-0 License"],
    "Unlicense": ["The Unlicense"],
    "Zlib": ["zlib License"],
}

# Versioned licenses: family -> (titles, abbreviations, versions). Abbreviations match only before a version.
LICENSE_FAMILIES = {
    "AGPL": (
        ["GNU Affero General Public License", "GNU AGPL", "Affero GPL"],
        ["AGPL"],
        ["3.0"],
    ),
    "Apache": (
        ["Apache License", "Apache Software License"],
        [],
        ["1.0", "1.1", "2.0"],
    ),
    "Artistic": (["The Artistic License"], ["Artistic License"], ["1.0", "2.0"]),
    "BSL": (["Boost Software License"], [], ["1.0"]),
    "CC0": (["Creative Commons Zero", "CC0 License"], ["CC0"], ["1.0"]),
    "CDDL": (["Common Development and Distribution License"], ["CDDL"], ["1.0", "1.1"]),
    "EPL": (["Eclipse Public License"], [], ["1.0", "2.0"]),
    "EUPL": (["European Union Public License"], ["EUPL"], ["1.0", "1.1", "1.2"]),
    "GFDL": (
        ["GNU Free Documentation License", "GNU FDL"],
        ["GFDL"],
        ["1.1", "1.2", "1.3"],
    ),
    "GPL": (
        ["GNU General Public License", "GNU GPL", "GPL License"],
        ["GPL"],
        ["1.0", "2.0", "3.0"],
    ),
    "LGPL": (
        [
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
            "Lesser GPL",
        ],
        ["LGPL"],
        ["2.0", "2.1", "3.0"],
    ),
    "MPL": (["Mozilla Public License"], ["MPL"], ["1.0", "1.1", "2.0"]),
    "OFL": (["SIL Open Font License"], [], ["1.0", "1.1"]),
}

# Creative Commons element spellings, valid element combinations and versions.
CC_ELEMENTS = {
    "BY": ["Attribution"],
    "NC": ["NonCommercial", "Non-Commercial"],
    "ND": ["NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"],
    "SA": ["ShareAlike", "Share Alike"],
}
CC_KINDS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met: 1. Redistributions of source code must retain the "
    "above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in "
    "binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution."
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
    "fee is hereby granted"
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, '
    "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
    "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
    "furnished to do so"
)

# Excerpts from license texts and headers. The essential phrase, if any, distinguishes similar licenses.
LICENSE_PASSAGES = (
    LicenseTemplate(
        "0BSD",
        f'{_ISC_GRANT}. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR',
        "granted. THE SOFTWARE",
    ),
    LicenseTemplate(
        "AGPL-3.0",
        "if you modify the Program, your modified version must prominently offer all users interacting with it "
        "remotely through a computer network (if your version supports such interaction) an opportunity to "
        "receive the Corresponding Source of your version",
    ),
    LicenseTemplate(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
        "in compliance with the License. You may obtain a copy of the License at",
        "Apache License, Version 2.0",
    ),
    LicenseTemplate(
        "Apache-2.0",
        "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, "
        "irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display, publicly "
        "perform, sublicense, and distribute the Work and such Derivative Works in Source or Object form.",
    ),
    LicenseTemplate(
        "Artistic-1.0",
        "The intent of this document is to state the conditions under which a Package may be copied, such that "
        "the Copyright Holder maintains some semblance of artistic control over the development of the package",
    ),
    LicenseTemplate("BSD-2-Clause", _BSD_TERMS),
    LicenseTemplate(
        "BSD-3-Clause",
        f"{_BSD_TERMS} 3. Neither the name of the copyright holder nor the names of its contributors may be "
        "used to endorse or promote products derived from this software without specific prior written "
        "permission.",
        "endorse or promote",
    ),
    LicenseTemplate(
        "BSD-4-Clause",
        f"{_BSD_TERMS} 3. All advertising materials mentioning features or use of this software must display "
        "the following acknowledgement: This product includes software developed by",
        "All advertising materials",
    ),
    LicenseTemplate(
        "GFDL",
        'The purpose of this License is to make a manual, textbook, or other functional and useful document "free" '
        "in the sense of freedom: to assure everyone the effective freedom to copy and redistribute it, with or "
        "without modifying it, either commercially or noncommercially.",
    ),
    LicenseTemplate(
        "GPL-1.0",
        "The license agreements of most software companies try to keep users at the mercy of those companies. By "
        "contrast, our General Public License is intended to guarantee your freedom to share and change free software",
    ),
    LicenseTemplate(
        "GPL-2.0",
        "By contrast, the GNU General Public License is intended to guarantee your freedom to share and change free "
        "software--to make sure the software is free for all its users. This General Public License applies to "
        "most of the Free Software Foundation's software",
        "applies to most",
    ),
    LicenseTemplate(
        "GPL-3.0",
        "The GNU General Public License is a free, copyleft license for software and other kinds of works. The "
        "licenses for most software and other practical works are designed to take away your freedom to share "
        "and change the works.",
        "GNU General Public",
    ),
    LicenseTemplate(
        "ISC",
        f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "LGPL-3.0",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 "
        "of the GNU General Public License, supplemented by the additional permissions listed below.",
    ),
    LicenseTemplate("MIT", f"{_MIT_GRANT}, subject to the following conditions:"),
    LicenseTemplate(
        "MIT-0",
        f'{_MIT_GRANT}. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY',
        "do so. THE SOFTWARE",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
        "Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate(
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions:",
    ),
)

# Formats for combining a title with a version. The FSF formats apply only to GNU titles.
VERSIONED_NAME_FORMATS = (
    "{title}, version {version}",
    "version {version} of the {title}",
)
FSF_NOTICE_FORMATS = (
    "{title} as published by the Free Software Foundation; version {version}",
    "{title} as published by the Free Software Foundation, either version {version}",
)


def _iter_license_names() -> Iterator[tuple[str, str]]:
    """Yield ``(identifier, name)`` pairs. Versioned names precede their family's names, so they win ties."""
    yield "Apache-2.0", "Apache 2.0 license"
    for family, (titles, abbreviations, versions) in LICENSE_FAMILIES.items():
        for version in versions:
            variants = [f"{abbreviation} {version}" for abbreviation in abbreviations]
            for title in titles:
                formats = (
                    VERSIONED_NAME_FORMATS
                    + FSF_NOTICE_FORMATS * title.startswith("GNU")
                )
                variants += [
                    fmt.format(title=title, version=version) for fmt in formats
                ]
            yield from ((f"{family}-{version}", variant) for variant in variants)
        yield from ((family, title) for title in titles)
    for kind in CC_KINDS:
        spellings = product(*(CC_ELEMENTS[element] for element in kind.split("-")))
        titles = [f"Creative Commons {' '.join(elements)}" for elements in spellings]
        for version, title in product(CC_VERSIONS, [f"CC {kind}", *titles]):
            yield f"CC-{kind}-{version}", f"{title} {version}"
        yield from (
            (f"CC-{kind}", title)
            for title in ["CC BY license" if kind == "BY" else f"CC {kind}", *titles]
        )
    yield from (
        (identifier, name)
        for identifier, names in LICENSE_NAMES.items()
        for name in names
    )


def standard_templates() -> list[LicenseTemplate]:
    """Return the templates for all built-in license names and passages."""
    return [
        LicenseTemplate(identifier, name, name)
        for identifier, name in _iter_license_names()
    ] + list(LICENSE_PASSAGES)

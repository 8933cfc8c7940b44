"""Standard text templates for common licenses, labeled with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text pattern that declares ``license``. Its ``text`` supports three markers that control matching.

    ``{{version 2}}``  required words, which must match exactly and consecutively
    ``<...>``          a wildcard for a few words within the same clause, as in "under <...> MIT License"
    ``<|>``            a wildcard for a colon or equals sign, optionally followed by other license names

    A template has at most one wildcard. All words after it form the license name and are required.
    """

    license: str
    text: str


# The aliases used for each license in one-line notices.
LICENSE_NAMES = {
    "AGPL-3.0": [
        "GNU Affero General Public License, version 3",
        "GNU AGPL v3",
        "AGPLv3",
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "CC0-1.0": ["CC0 1.0"],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "GNU General Public License v2",
        "GNU GPL v2",
        "GPLv2",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "GNU General Public License v3",
        "GNU GPL v3",
        "GPLv3",
    ],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1"],
    "LGPL-3.0": [
        "GNU Lesser General Public License, version 3",
        "GNU LGPL v3",
        "LGPLv3",
    ],
    "MIT": ["MIT License"],
    "MIT-0": ["MIT No Attribution", "MIT-0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": ["Unlicense"],
}

# Creative Commons conditions, mapped from abbreviation to full name.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# The GNU licenses that share one header, with their names, versions and dates.
GNU_FAMILY = {
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
}

# Published license texts and file headers.
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {0}
as published by the Free Software Foundation, either {1} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more details."""

APACHE_HEADER = """Licensed under the {{Apache License, Version 2.0}} (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
express or implied. See the License for the specific language governing permissions and limitations under the
License."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: """

MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution. """

BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

UNLICENSE_GRANT = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means."""

CC0_PURPOSE = """The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and
Related Rights (defined below) upon the creator and subsequent owner(s) (each and all, an "owner") of an original work
of authorship and/or a database (each, a "Work")."""


def build_standard_templates() -> list[LicenseTemplate]:
    """Texts, titles and headers, notices such as "under the MIT License", tags, and "All rights reserved"."""
    aliases_by_id = LICENSE_NAMES | {
        f"CC-{short_name}-{version}": [
            f"CC {short_name} {version}",
            f"Creative Commons {full_name} {version}",
        ]
        for short_name, full_name in CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
    }
    templates = []
    for spdx_id, aliases in aliases_by_id.items():
        templates += [
            LicenseTemplate(spdx_id, "{{under}} <...> " + name) for name in aliases
        ]
        templates += [
            LicenseTemplate(spdx_id, "{{License:}} <|> " + name)
            for name in dict.fromkeys([spdx_id, *aliases])
        ]
        templates.append(
            LicenseTemplate(spdx_id, "{{SPDX-License-Identifier:}} <|> " + spdx_id)
        )
    for spdx_id, (name, version, date) in GNU_FAMILY.items():
        templates.append(
            LicenseTemplate(
                spdx_id, GNU_HEADER.format(name, _mark_required(f"version {version}"))
            )
        )
        templates.append(
            LicenseTemplate(
                spdx_id, _mark_required(f"{name} Version {version}, {date}")
            )
        )
    return [
        *templates,
        LicenseTemplate("Apache-2.0", "{{Apache License Version 2.0, January 2004}}"),
        LicenseTemplate("Apache-2.0", APACHE_HEADER),
        LicenseTemplate("BSD-2-Clause", BSD_CLAUSES),
        LicenseTemplate("BSD-3-Clause", BSD_CLAUSES + BSD_THIRD_CLAUSE),
        LicenseTemplate("CC0-1.0", CC0_PURPOSE),
        LicenseTemplate("ISC", ISC_GRANT),
        LicenseTemplate("MIT", MIT_GRANT),
        LicenseTemplate("MIT", MIT_GRANT + MIT_TERMS),
        LicenseTemplate("MPL-2.0", MPL_HEADER),
        LicenseTemplate("Unlicense", UNLICENSE_GRANT),
        LicenseTemplate("LicenseRef-All-Rights-Reserved", "{{All rights reserved}}"),
    ]


def _mark_required(phrase: str) -> str:
    return "{{" + phrase + "}}"

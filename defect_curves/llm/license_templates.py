"""Default license texts and notices used for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license. `license` is its SPDX identifier."""

    license: str
    category: str
    text: str


# Maps each SPDX identifier to its category, followed by the license names used in notices.
_LICENSES = {
    "AGPL-3.0": (
        "copyleft",
        "the GNU Affero General Public License, version 3",
        "the AGPLv3",
    ),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "CC-BY-4.0": ("permissive", "CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-NC-4.0": (
        "restricted",
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0",
    ),
    "CC-BY-NC-ND-4.0": ("restricted", "CC BY-NC-ND 4.0"),
    "CC-BY-NC-SA-4.0": ("restricted", "CC BY-NC-SA 4.0"),
    "CC-BY-ND-4.0": (
        "restricted",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0",
    ),
    "CC0-1.0": ("public_domain", "CC0 1.0 Universal"),
    "GPL-2.0": ("copyleft", "the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("copyleft", "the GNU General Public License, version 3", "the GPLv3"),
    "ISC": ("permissive", "the ISC License"),
    "LGPL-2.1": ("copyleft", "the GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "the GNU Lesser General Public License, version 3"),
    "LicenseRef-All-Rights-Reserved": ("restricted",),
    "MIT": ("permissive", "the MIT License"),
    "MPL-2.0": ("copyleft", "the Mozilla Public License, version 2.0"),
    "Unlicense": ("public_domain", "the Unlicense"),
}
# Common prefixes of one-line license notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

# Standard text for short licenses, and the prescribed file header for long ones.
_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {name} License as published by the Free Software Foundation, either version {version} of
    the License, or (at your option) any later version."""
_BSD_TEXT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
    {third_clause}
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
    FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
    CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its
    contributors may be used to endorse or promote products derived from this software without
    specific prior written permission."""
LICENSE_TEXTS = {
    "AGPL-3.0": _GNU_HEADER.format(name="Affero General Public", version="3"),
    "Apache-2.0": """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_TEXT.format(third_clause=""),
    "BSD-3-Clause": _BSD_TEXT.format(third_clause=_BSD_THIRD_CLAUSE),
    "GPL-2.0": _GNU_HEADER.format(name="General Public", version="2"),
    "GPL-3.0": _GNU_HEADER.format(name="General Public", version="3"),
    "ISC": """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies.""",
    "LGPL-2.1": _GNU_HEADER.format(name="Lesser General Public", version="2.1"),
    "LGPL-3.0": _GNU_HEADER.format(name="Lesser General Public", version="3"),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:

    The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software.

    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MPL-2.0": """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def build_standard_templates() -> list[LicenseTemplate]:
    """Build templates for each known license's SPDX tag, one-line notices and standard text."""
    templates = []
    for spdx_id, (category, *names) in _LICENSES.items():
        texts = [f"SPDX-License-Identifier: {spdx_id}"]
        texts += (f"{prefix} {name}" for name in names for prefix in _NOTICE_PREFIXES)
        if spdx_id in LICENSE_TEXTS:
            texts.append(LICENSE_TEXTS[spdx_id])
        templates += (LicenseTemplate(spdx_id, category, text) for text in texts)
    return templates

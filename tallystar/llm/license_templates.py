"""Text templates for detecting common licenses.

Words in braces distinguish a license from similar ones, so all of them are required for a match.
"""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")


class Template(NamedTuple):
    """A license text template with its SPDX identifier and category."""

    license: str
    category: str
    text: str


# Published license texts and standard notices.
_MIT = """Permission is hereby granted, {free of charge}, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_BSD_CONDITIONS = """{Redistribution} and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to
{endorse or promote} products derived from this software without specific prior written permission."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or {without fee} is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software
for any purpose, including commercial applications, and to {alter it and redistribute} it freely, subject to the
following restrictions"""
_UNLICENSE = """This is free and {unencumbered} software released into the {public domain}. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means."""
_APACHE = """Licensed under the {Apache} License, Version {2.0} (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_MOZILLA = """This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {GNU %s}
General Public License as published by the Free Software Foundation, either {version %s} of the License, or (at your
option) any {later} version."""

_GNU_VARIANTS = {
    "GPL-2.0": ("", "2"),
    "GPL-3.0": ("", "3"),
    "LGPL-2.1": ("Lesser", "2.1"),
    "LGPL-3.0": ("Lesser", "3"),
    "AGPL-3.0": ("Affero", "3"),
}
_COMMONS_VARIANTS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("restricted", "Attribution-NoDerivatives"),
    "BY-NC": ("restricted", "Attribution-NonCommercial"),
    "BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("restricted", "Attribution-NonCommercial-NoDerivatives"),
}

# A one-line license reference is an opening phrase followed by a license name.
_OPENINGS = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)
_NAMES = [
    ("MIT", "permissive", "the {MIT License}"),
    ("ISC", "permissive", "the {ISC License}"),
    ("BSD-2-Clause", "permissive", "the {BSD 2-Clause} License"),
    ("BSD-3-Clause", "permissive", "the {BSD 3-Clause} License"),
    ("Apache-2.0", "permissive", "the {Apache} License, Version {2.0}"),
    ("MPL-2.0", "copyleft", "the {Mozilla} Public License, Version {2.0}"),
    ("CC0-1.0", "public-domain", "{CC0} 1.0"),
    *(
        (
            name,
            "copyleft",
            f"the {{GNU {variant}}} General Public License, version {{{version}}}",
        )
        for name, (variant, version) in _GNU_VARIANTS.items()
    ),
    *(
        (f"CC-{short_name}-{version}", category, f"{wording} {{{version}}}")
        for short_name, (category, full_name) in _COMMONS_VARIANTS.items()
        for wording in (f"{{CC {short_name}}}", f"a Creative Commons {{{full_name}}}")
        for version in ("3.0", "4.0")
    ),
]

TEMPLATES = (
    Template("MIT", "permissive", _MIT),
    Template("BSD-2-Clause", "permissive", _BSD_CONDITIONS),
    Template("BSD-3-Clause", "permissive", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}"),
    Template("ISC", "permissive", _ISC),
    Template("Zlib", "permissive", _ZLIB),
    Template("Unlicense", "public-domain", _UNLICENSE),
    Template("Apache-2.0", "permissive", _APACHE),
    Template("MPL-2.0", "copyleft", _MOZILLA),
    *(
        Template(f"{name}-or-later", "copyleft", _GNU % variant)
        for name, variant in _GNU_VARIANTS.items()
    ),
    *(
        Template(name, category, f"{opening} {wording}")
        for name, category, wording in _NAMES
        for opening in _OPENINGS
    ),
    *(
        Template(name, category, f"{{SPDX-License-Identifier: {name}}}")
        for name, category in dict.fromkeys(entry[:2] for entry in _NAMES)
    ),
    Template("LicenseRef-all-rights-reserved", "proprietary", "{All rights reserved}"),
)

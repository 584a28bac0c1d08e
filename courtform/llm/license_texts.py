"""Published licence texts and common licence notices, keyed by SPDX identifier.

Longer texts are stored verbatim in ``license_files``, in files named after their identifiers.
"""

import re
from importlib.resources import files

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted"""
_ISC_CONDITION = """
provided that the above copyright notice and this permission notice appear in all copies"""
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC = f"{_ISC_GRANT},{_ISC_CONDITION}.\n{_ISC_DISCLAIMER}"

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version.
"""

_PUBLISHED = {
    file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
    for file in (files(__package__) / "license_files").iterdir()
}
# Copies of a licence often omit the how-to-apply appendix that follows this marker.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# The published BSD licence names its original copyright holder, but most copies use generic terms.
_BSD_3 = (
    _PUBLISHED["BSD-3-Clause"]
    .replace("name of the University", "name of the copyright holder")
    .replace("REGENTS AND", "COPYRIGHT HOLDERS AND")
    .replace("REGENTS OR", "COPYRIGHT HOLDER OR")
)

_FULL_TEXTS = {
    "0BSD": [f"{_ISC_GRANT}.\n{_ISC_DISCLAIMER}"],
    "Apache-2.0": [_APACHE_HEADER],
    "BSD-2-Clause": [re.sub(r"(?s)3\. Neither.*?permission\.", "", _BSD_3)],
    "BSD-3-Clause": [_BSD_3, f"BSD 3-Clause License\n{_BSD_3}"],
    "GPL-2.0-or-later": [_GPL_HEADER.format(2)],
    "GPL-3.0-or-later": [_GPL_HEADER.format(3)],
    "ISC": [_ISC, f"ISC License{_ISC}"],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
    "MIT": [_MIT, f"MIT License{_MIT}", f"The MIT License (MIT){_MIT}"],
    "MPL-2.0": [_MPL_HEADER],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

# Aliases used for each licence in notices, in addition to its SPDX identifier.
_NAMES = {
    "AGPL-3.0-only": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0-only": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0-only": ["the GNU General Public License, version 3", "the GPLv3"],
    "ISC": ["the ISC License"],
    "LGPL-3.0-only": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": [
        "the Mozilla Public License, version 2.0",
        "the Mozilla Public License 2.0",
    ],
} | {
    f"CC-{code}-4.0": [f"a Creative Commons {terms} 4.0 International License"]
    for code, terms in _CREATIVE_COMMONS.items()
}

_NOTICE_TEMPLATES = ["SPDX-License-Identifier: {}"] + [
    f"{subject}{verb} under {{}}."
    for subject in ("", "This work is ", "This project is ", "This software is ")
    for verb in ("licensed", "released", "distributed")
]


def _build_text_variants(spdx_id: str) -> list[str]:
    texts = list(_FULL_TEXTS.get(spdx_id, ()))
    if published_text := _PUBLISHED.get(spdx_id):
        texts += [published_text, "".join(published_text.partition(_END_OF_TERMS)[:2])]
    names = spdx_id, *_NAMES.get(spdx_id, ())
    return texts + [
        template.format(name) for name in names for template in _NOTICE_TEMPLATES
    ]


KNOWN_TEXTS = {
    spdx_id: _build_text_variants(spdx_id)
    for spdx_id in sorted({*_FULL_TEXTS, *_PUBLISHED, *_NAMES})
}

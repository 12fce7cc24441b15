"""Templates for common licences: full texts, file headers, their opening excerpts, and one-line notices.

The Affero and Creative Commons Attribution licences are detected by their headers and notices only.
"""

from dataclasses import dataclass
from importlib.resources import files


@dataclass(frozen=True)
class LicenseTemplate:
    """A text template for a licence. A match must include every marker word in ``marks``.

    Markers are only for words that distinguish it from a similarly worded licence, version or variant.
    ``form`` is the template type: a full "text", a full file "header", the opening "excerpt" of either,
    or a short "notice".
    """

    license: str
    text: str
    marks: str = ""
    form: str = "notice"


# Opening excerpts of the standard texts and file headers, which are often quoted on their own.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""
_GNU = """is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the
Free Software Foundation, either version {version} of the License"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."

# The remainder of each text or header after its opening excerpt.
_MIT_REST = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
_ISC_REST = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
_BSD_REST = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_APACHE_REST = """http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
either express or implied. See the License for the specific language governing permissions and limitations under the
License."""
_MOZILLA_REST = "http://mozilla.org/MPL/2.0/."
_GNU_REST = """or (at your option) any later version. This {work} is distributed in the hope that it will be useful, but
WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
{name} for more details. You should have received a copy of the {name} along with this {work}; if not, {address}"""
_GNU_POSTAL_NOTICE = "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"
_GNU_URL_NOTICE = "see <https://www.gnu.org/licenses/>."
_UNLICENSE_REST = """Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means. In
jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright
interest in the software to the public domain. We make this dedication for the benefit of the public at large and to the
detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity of
all present and future rights to this software under copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY
OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE
OR THE USE OR OTHER DEALINGS IN THE SOFTWARE. For more information, please refer to <https://unlicense.org/>"""

# Marker words for the long licence texts stored in ``license_texts``. The Affero licence repeats nearly all
# of GPL-3.0, but not its preamble's warning that programs are "threatened" by patents.
_FULL_TEXT_MARKERS = {
    "Apache-2.0": "Apache 2",
    "MPL-2.0": "2",
    "CC0-1.0": "",
    "GPL-2.0": "2",
    "GPL-3.0": "3 threatened",
    "LGPL-2.1": "lesser 2.1",
    "LGPL-3.0": "lesser 3",
}
# GNU licence families as (short name, full name, variant marker word, versions).
_GNU_FAMILIES = (
    ("GPL", "GNU General Public License", "", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", "lesser", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", "affero", ("3",)),
)
# The Creative Commons conditions, their combinations, and the versions in use.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_COMBINATIONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "3.0", "4.0")


def standard_templates() -> list[LicenseTemplate]:
    """Return the built-in templates, named by SPDX identifier, plus one for the "All rights reserved" notice."""
    templates = [
        *_full_and_excerpt_templates("MIT", "text", _MIT, _MIT_REST),
        LicenseTemplate("MIT", "under the MIT License", "MIT"),
        *_full_and_excerpt_templates("ISC", "text", _ISC, _ISC_REST),
        *_full_and_excerpt_templates("BSD-2-Clause", "text", _BSD, _BSD_REST),
        *_full_and_excerpt_templates(
            "BSD-3-Clause", "text", f"{_BSD} {_BSD_THIRD_CLAUSE}", _BSD_REST, "endorse"
        ),
        *_full_and_excerpt_templates(
            "Apache-2.0", "header", _APACHE, _APACHE_REST, "Apache 2"
        ),
        LicenseTemplate(
            "Apache-2.0", "under the Apache License, Version 2.0", "Apache 2"
        ),
        *_full_and_excerpt_templates("MPL-2.0", "header", _MOZILLA, _MOZILLA_REST, "2"),
        *_full_and_excerpt_templates("Unlicense", "text", _UNLICENSE, _UNLICENSE_REST),
        LicenseTemplate("CC0-1.0", "CC0 1.0", "CC0"),
        LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ]
    for name, markers in _FULL_TEXT_MARKERS.items():
        text = (files(__package__) / "license_texts" / f"{name}.txt").read_text("utf-8")
        templates.append(LicenseTemplate(name, text, markers, "text"))
    for short_name, name, marker, versions in _GNU_FAMILIES:
        for version in versions:
            templates += _gnu_templates(
                f"{short_name}-{float(version)}", name, version, f"{marker} {version}"
            )
    for combination in _CC_COMBINATIONS:
        long_name = "-".join(
            _CC_CONDITIONS[condition] for condition in combination.split("-")
        )
        for version in _CC_VERSIONS:
            for name, markers in (
                ("CC", f"{combination} {version}"),
                ("Creative Commons", f"{long_name} {version}"),
            ):
                templates.append(
                    LicenseTemplate(
                        f"CC-{combination}-{version}", f"{name} {markers}", markers
                    )
                )
    spdx_ids = dict.fromkeys(template.license for template in templates)
    return templates + [
        LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}", spdx_id)
        for spdx_id in spdx_ids
    ]


def _full_and_excerpt_templates(
    spdx_id: str, form: str, excerpt: str, rest: str, markers: str = ""
) -> list[LicenseTemplate]:
    return [
        LicenseTemplate(spdx_id, f"{excerpt} {rest}", markers, form),
        LicenseTemplate(spdx_id, excerpt, markers, "excerpt"),
    ]


def _gnu_templates(
    spdx_id: str, name: str, version: str, markers: str
) -> list[LicenseTemplate]:
    work_type = "library" if spdx_id == "LGPL-2.1" else "program"
    excerpt = _GNU.format(name=name, version=version)
    rest = _GNU_REST.format(
        name=name,
        work=work_type,
        address=_GNU_URL_NOTICE if version == "3" else _GNU_POSTAL_NOTICE,
    )
    return [
        LicenseTemplate(
            spdx_id, f"This {work_type} {excerpt}, {rest}", markers, "header"
        ),
        LicenseTemplate(spdx_id, excerpt, markers, "excerpt"),
        LicenseTemplate(spdx_id, f"under the {name}, version {version}", markers),
    ]

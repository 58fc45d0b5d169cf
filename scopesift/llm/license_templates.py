"""Templates for common public licences: licence texts, standard notices and short references by name."""

from collections.abc import Iterator
from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


@dataclass(frozen=True)
class Template:
    """A licence text to match. ``keys`` are keywords that distinguish it from similar texts and must all be aligned.

    The first keyword seeds the search, so it should be rare in ordinary text. Long templates need no keywords.
    """

    license: str
    category: str
    keys: str
    text: str


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE"""

_MIT_REST = f"""{_AS_IS} AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_ISC_REST = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""

_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_REST = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""

_UNLICENSE_REST = f"""In jurisdictions that recognize copyright laws, the author or authors of this software dedicate
any and all copyright interest in the software to the public domain. We make this dedication for the benefit of the
public at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
relinquishment in perpetuity of all present and future rights to this software under copyright law.
{_AS_IS} AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE
USE OR OTHER DEALINGS IN THE SOFTWARE. For more information, please refer to https://unlicense.org/"""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
be held liable for any damages arising from the use of this software. Permission is granted to anyone to use this
software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to
the following restrictions"""

_ZLIB_REST = """1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product documentation would be
appreciated but is not required. 2. Altered source versions must be plainly marked as such, and must not be
misrepresented as being the original software. 3. This notice may not be removed or altered from any source
distribution."""

_BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
software and accompanying documentation covered by this license (the "Software") to use, reproduce, display,
distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit
third-parties to whom the Software is furnished to do so, all subject to the following"""

_BOOST_REST = f"""The copyright notices in the Software and this entire statement, including the above license grant,
this restriction and the following disclaimer, must be included in all copies of the Software, in whole or in part,
and all derivative works of the Software, unless such copies or derivative works are solely in the form of
machine-executable object code generated by a source language processor.
{_AS_IS}, TITLE AND NON-INFRINGEMENT. IN NO EVENT SHALL THE COPYRIGHT HOLDERS OR ANYONE DISTRIBUTING THE SOFTWARE BE
LIABLE FOR ANY DAMAGES OR OTHER LIABILITY, WHETHER IN CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_GNU_DOCUMENTATION = """Permission is granted to copy, distribute and/or modify this document under the terms of the
GNU Free Documentation License, Version {version} or any later version published by the Free Software Foundation"""

# (version, jurisdiction label, spelling of the ND term) for each Creative Commons version.
_CREATIVE_COMMONS_VERSIONS = (
    ("2.0", "Generic", "NoDerivs"),
    ("2.5", "Generic", "NoDerivs"),
    ("3.0", "Unported", "NoDerivs"),
    ("4.0", "International", "NoDerivatives"),
)


def _build_name_templates(
    license_id: str, category: str, keywords: str, *names: str
) -> list[Template]:
    """Build templates for a licence's SPDX tag and a "licensed under" statement for each of its names."""
    spdx_tag = Template(
        license_id,
        category,
        f"spdx {license_id}",
        f"SPDX-License-Identifier: {license_id}",
    )
    return [
        spdx_tag,
        *(
            Template(license_id, category, keywords, f"licensed under {name}")
            for name in names
        ),
    ]


def _build_text_templates(
    license_id: str, category: str, keywords: str, opening: str, rest: str
) -> list[Template]:
    """Build templates for the full licence text and for its opening, which is often quoted alone."""
    return [
        Template(license_id, category, keywords, text)
        for text in (f"{opening}\n{rest}", opening)
    ]


def _build_gnu_templates(acronym: str, variant: str, version: str) -> list[Template]:
    license_id = f"{acronym}-{version}"
    name = f"GNU {variant} General Public License"
    keywords = f"gnu {variant} {version}"
    return [
        *_build_name_templates(
            license_id, "copyleft", f"{acronym} {version}", f"the {acronym} {version}"
        ),
        Template(license_id, "copyleft", keywords, f"{name}, version {version}"),
        Template(
            license_id, "copyleft", keywords, _GNU.format(name=name, version=version)
        ),
    ]


def _build_gfdl_templates(version: str) -> list[Template]:
    license_id = f"GFDL-{version}"
    keywords = f"gnu documentation {version}"
    return [
        *_build_name_templates(
            license_id, "copyleft", f"gfdl {version}", f"the GFDL {version}"
        ),
        Template(
            license_id,
            "copyleft",
            keywords,
            f"GNU Free Documentation License, version {version}",
        ),
        Template(
            license_id, "copyleft", keywords, _GNU_DOCUMENTATION.format(version=version)
        ),
    ]


def _build_cc_templates(
    terms: str, full_terms: str, category: str
) -> Iterator[Template]:
    for version, jurisdiction, no_derivatives in _CREATIVE_COMMONS_VERSIONS:
        license_id = f"CC-{terms}-{version}"
        short_name = f"CC {terms} {version}"
        name = f"{full_terms.replace('NoDerivatives', no_derivatives)} {version}"
        yield from _build_name_templates(license_id, category, short_name, short_name)
        yield Template(license_id, category, short_name, short_name)
        yield Template(
            license_id,
            category,
            f"commons {name}",
            f"Creative Commons {name} {jurisdiction}",
        )


TEMPLATES = (
    *_build_name_templates("MIT", "permissive", "mit license", "the MIT License"),
    *_build_text_templates("MIT", "permissive", "", _MIT, _MIT_REST),
    *_build_name_templates("ISC", "permissive", "isc license", "the ISC License"),
    *_build_text_templates("ISC", "permissive", "", _ISC, _ISC_REST),
    *_build_name_templates(
        "BSD-2-Clause", "permissive", "bsd 2 clause", "the BSD 2-Clause License"
    ),
    *_build_text_templates("BSD-2-Clause", "permissive", "", _BSD, _BSD_REST),
    *_build_name_templates(
        "BSD-3-Clause", "permissive", "bsd 3 clause", "the BSD 3-Clause License"
    ),
    *_build_text_templates(
        "BSD-3-Clause", "permissive", "endorse", f"{_BSD} {_NO_ENDORSEMENT}", _BSD_REST
    ),
    *_build_name_templates(
        "Apache-2.0",
        "permissive",
        "apache 2.0",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    Template("Apache-2.0", "permissive", "apache 2.0", "Apache License, Version 2.0"),
    Template("Apache-2.0", "permissive", "apache 2.0", _APACHE),
    *_build_name_templates("Zlib", "permissive", "zlib license", "the zlib License"),
    *_build_text_templates("Zlib", "permissive", "redistribute", _ZLIB, _ZLIB_REST),
    *_build_name_templates(
        "BSL-1.0", "permissive", "boost software license", "the Boost Software License"
    ),
    *_build_text_templates("BSL-1.0", "permissive", "transmit", _BOOST, _BOOST_REST),
    *_build_gnu_templates("GPL", "", "2.0"),
    *_build_gnu_templates("GPL", "", "3.0"),
    *_build_gnu_templates("LGPL", "Lesser", "2.1"),
    *_build_gnu_templates("LGPL", "Lesser", "3.0"),
    *_build_gnu_templates("AGPL", "Affero", "3.0"),
    *_build_gfdl_templates("1.2"),
    *_build_gfdl_templates("1.3"),
    *_build_name_templates(
        "EPL-2.0", "copyleft", "eclipse 2.0", "the Eclipse Public License 2.0"
    ),
    Template(
        "EPL-2.0", "copyleft", "eclipse 2.0", "Eclipse Public License Version 2.0"
    ),
    *_build_name_templates(
        "MPL-2.0", "copyleft", "mozilla 2.0", "the Mozilla Public License 2.0"
    ),
    Template(
        "MPL-2.0", "copyleft", "mozilla 2.0", "Mozilla Public License Version 2.0"
    ),
    Template("MPL-2.0", "copyleft", "mozilla 2.0", _MOZILLA),
    *_build_cc_templates("BY", "Attribution", "permissive"),
    *_build_cc_templates("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_build_cc_templates("BY-ND", "Attribution-NoDerivatives", "restricted"),
    *_build_cc_templates("BY-NC", "Attribution-NonCommercial", "restricted"),
    *_build_cc_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"
    ),
    *_build_cc_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"
    ),
    *_build_name_templates("CC0-1.0", "public_domain", "cc0", "CC0"),
    Template("CC0-1.0", "public_domain", "cc0", "CC0 1.0 Universal"),
    *_build_name_templates("Unlicense", "public_domain", "unlicense", "the Unlicense"),
    *_build_text_templates(
        "Unlicense", "public_domain", "", _UNLICENSE, _UNLICENSE_REST
    ),
    Template(
        "All-Rights-Reserved",
        "proprietary",
        "reserved rights all",
        "All rights reserved",
    ),
)

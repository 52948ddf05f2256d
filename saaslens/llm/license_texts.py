"""The standard wording of common licences: whole short licences, headers, titles and one-line notices.

Each entry is ``(licence, wording, names)``. ``names`` are the words that tell
the licence from others with like wording; a text without all of them speaks of
something else.
"""

from __future__ import annotations

MIT_TERMS = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:
"""
MIT_REST = """
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR
ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH
THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
BSD_OPENING = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
"""
BSD_CONDITIONS = """
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
the documentation and/or other materials provided with the distribution.
"""
BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from
this software without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
ISC_TERMS = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the
above copyright notice and this permission notice appear in all copies.
"""
APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
"""
MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

#: Licences of the GNU family: identifier, name, version, date, and the words that name it.
GNU = [
    ("GPL-1.0", "General Public License", "1", "February 1989", "gnu general"),
    ("GPL-2.0", "General Public License", "2", "June 1991", "gnu general"),
    ("GPL-3.0", "General Public License", "3", "29 June 2007", "gnu general"),
    ("LGPL-2.0", "Library General Public License", "2", "June 1991", "library general"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999", "lesser general 1"),
    ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007", "lesser general"),
    ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007", "affero general"),
]
#: Creative Commons licences by what they ask for.
COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _words(text: str) -> str:
    return text.lower().replace("-", " ").replace(".", " ")


def templates() -> list[tuple[str, str, str]]:
    """All built-in wordings as ``(licence, wording, names)``."""
    out = [
        ("MIT", MIT_TERMS, ""), ("MIT", MIT_TERMS + MIT_REST, ""), ("MIT", "Released under the MIT License", "mit"), ("MIT", "The MIT License", "mit"),
        ("BSD-2-Clause", BSD_OPENING, ""), ("BSD-2-Clause", BSD_OPENING + BSD_CONDITIONS + BSD_DISCLAIMER, ""),
        ("BSD-3-Clause", BSD_OPENING + BSD_CONDITIONS + BSD_ENDORSEMENT + BSD_DISCLAIMER, "endorse"),
        ("ISC", ISC_TERMS, "fee"),
        ("Apache-2.0", APACHE_HEADER, "apache 2"), ("Apache-2.0", "Licensed under the Apache License, Version 2.0", "apache 2"),
        ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/", "apache 2"),
        ("MPL-2.0", MPL_HEADER, "mozilla 2"), ("MPL-2.0", "Mozilla Public License Version 2.0", "mozilla 2"),
        ("CC0-1.0", "Dedicated to the public domain under CC0 1.0", "cc0"), ("CC0-1.0", "CC0 1.0 Universal", "cc0"),
    ]
    for licence, name, version, date, names in GNU:
        names = f"{names} {version[0]}"
        out += [
            (licence, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
             f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version.", names),
            (licence, f"Licensed under the GNU {name}, version {version}", names),
            (licence, f"GNU {name} Version {version}, {date}", names),
        ]
    for code, asks in COMMONS.items():
        out += [
            (f"CC-{code}-4.0", f"Licensed under CC {code} 4.0", f"cc {_words(code)} 4"),
            (f"CC-{code}-4.0", f"This work is licensed under a Creative Commons {asks} 4.0 International License", f"commons {_words(asks)} 4"),
        ]
    identifiers = sorted({licence for licence, _, _ in out})
    return out + [(i, f"SPDX-License-Identifier: {i}", f"spdx {_words(i)}") for i in identifiers]

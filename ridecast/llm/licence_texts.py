"""Known licence texts and notices, and spellings that count as equal.

The longer texts are in the folder ``licence_files``, a file for each licence.
"""

import re
from pathlib import Path

EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "calibre": "caliber",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "favourite": "favorite",
    "fulfil": "fulfill",
    "initialise": "initialize",
    "judgement": "judgment",
    "labour": "labor",
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "merchantibility": "merchantability",
    "noncommercial": "non commercial",
    "organisation": "organization",
    "programme": "program",
    "recognised": "recognized",
    "sublicence": "sublicense",
    "whilst": "while",
}

_NO_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"""
_ISC_KEEP = """, provided that the above copyright notice and this permission notice appear in all copies"""
_ISC_WARRANTY = """

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

KNOWN_TEXTS = {
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "MIT notice": "Released under the MIT License.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "MIT": """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

""" + _NO_WARRANTY,
    "ISC": "ISC License\n\n" + _ISC_GRANT + _ISC_KEEP + "." + _ISC_WARRANTY,
    "0BSD": "Zero-Clause BSD\n\n" + _ISC_GRANT + "." + _ISC_WARRANTY,
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution.""",
}
KNOWN_TEXTS |= {path.stem: path.read_text("utf-8") for path in sorted((Path(__file__).parent / "licence_files").glob("*.txt"))}

_TITLES = {
    "0BSD": ["Zero-Clause BSD", "BSD Zero Clause License"],
    "AGPL-3.0": ["GNU Affero General Public License v3.0", "GNU Affero General Public License, version 3", "GNU AGPLv3", "AGPLv3", "AGPL-3.0"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0", "CC0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "GPL-2.0": ["GNU General Public License v2.0", "GNU General Public License, version 2", "GNU GPLv2", "GPLv2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License v3.0", "GNU General Public License, version 3", "GNU GPLv3", "GPLv3", "GPL-3.0"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License v2.1", "GNU Lesser General Public License, version 2.1", "LGPLv2.1", "LGPL-2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License v3.0", "GNU Lesser General Public License, version 3", "LGPLv3", "LGPL-3.0"],
    "MIT": ["MIT License", "The MIT License (MIT)", "MIT"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "Unlicense": ["The Unlicense", "Unlicense"],
    "Zlib": ["zlib License"],
}
_STATEMENTS = [f"{what}{how} under {the}" for what in ("", *(f"{this} {thing} is " for this in ("this", "the") for thing in ("code", "file", "library", "package", "program", "project", "software", "work")))
               for how in ("licensed", "released", "distributed", "available") for the in ("", "the ", "the terms of the ")] + ["License: ", "Licence: "]


def with_variants(texts: dict[str, str]) -> list[tuple[str, str]]:
    """(licence, text) of all ``texts``, also under their other titles, without a title and without an appendix."""
    out = []
    for name, text in texts.items():
        forms = [text, text.partition("END OF TERMS AND CONDITIONS")[0], text.partition("END OF TERMS AND CONDITIONS")[0] + "END OF TERMS AND CONDITIONS"] if "END OF TERMS AND CONDITIONS" in text else [text]
        title, _, body = text.partition("\n\n")
        if name in ("MIT", "ISC", "0BSD", "Zlib", "Unlicense", "BSD-2-Clause", "BSD-3-Clause"):
            body = text if name in ("Zlib", "Unlicense") else body
            forms += [body, *(f"{the}{other}\n\n{body}" for other in _TITLES[name] for the in ("", "The "))]
        if name.startswith("BSD"):
            forms += [form.replace("COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR") for form in forms]
            forms += [re.sub(r"(?m)^[123]\. ", "* ", form) for form in forms]
        out += [(name, form) for form in forms]
    return out


def usual_notices() -> list[tuple[str, str]]:
    """(notice, line) of the lines that usually state a licence, SPDX identifiers included."""
    out = []
    for name, titles in _TITLES.items():
        out += [(f"{name} notice", f"SPDX-License-Identifier: {name}{end}") for end in ("", "-only", "-or-later")]
        out += [(f"{name} notice", statement + title) for statement in _STATEMENTS for title in titles]
    return out + [("Apache-2.0 notice", 'Licensed under the Apache License, Version 2.0 (the "License");'),
                  ("Apache-2.0 notice", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
                  ("MPL-2.0 notice", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.")]

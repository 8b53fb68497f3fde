"""Text templates for detecting common licences, labelled with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence text template. A match is confirmed only if it contains the words of `name` verbatim."""

    license_id: str
    text: str
    name: str = ""


# Licence names as they appear in one-line notices.
_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0-only": ["the GNU General Public License, version 2"],
    "GPL-3.0-only": ["the GNU General Public License, version 3"],
    "LGPL-3.0-only": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0-only": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ],
}

# Titles that appear at the start of the full text of long licences.
_TITLES = {
    "Apache-2.0": "Apache License, Version 2.0, January 2004",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "CC0-1.0": "Creative Commons Legal Code: CC0 1.0 Universal",
    "EPL-1.0": "Eclipse Public License - v 1.0",
    "EPL-2.0": "Eclipse Public License - v 2.0",
    "GFDL-1.2-only": "GNU Free Documentation License, Version 1.2, November 2002",
    "GFDL-1.3-only": "GNU Free Documentation License, Version 1.3, 3 November 2008",
    "GPL-1.0-only": "GNU General Public License, Version 1, February 1989",
    "GPL-2.0-only": "GNU General Public License, Version 2, June 1991",
    "GPL-3.0-only": "GNU General Public License, Version 3, 29 June 2007",
    "LGPL-2.0-only": "GNU Library General Public License, Version 2, June 1991",
    "LGPL-2.1-only": "GNU Lesser General Public License, Version 2.1, February 1999",
    "LGPL-3.0-only": "GNU Lesser General Public License, Version 3, 29 June 2007",
    "AGPL-3.0-only": "GNU Affero General Public License, Version 3, 19 November 2007",
    "MPL-1.1": "Mozilla Public License, Version 1.1: 1. Definitions",
    "MPL-2.0": "Mozilla Public License, Version 2.0: 1. Definitions",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_0 = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted. The software is provided "as is" and the author disclaims all warranties."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_3 = f"""{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_4 = f"""{_BSD_2} 3. All advertising materials mentioning features or use of this software must display the
following acknowledgement: This product includes software developed by."""

_ZLIB = """Permission is granted to anyone to use this software for any purpose, including commercial applications, and
to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this software must not
be misrepresented; you must not claim that you wrote the original software."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} of the
License, or (at your option) any later version."""
_GNU_NAME = "GNU {kind}General Public License as published by the Free Software Foundation, either version {version}"
_GNU_FAMILY = {
    "GPL-2.0-or-later": _GNU_NAME.format(kind="", version="2"),
    "GPL-3.0-or-later": _GNU_NAME.format(kind="", version="3"),
    "LGPL-2.1-or-later": _GNU_NAME.format(kind="Lesser ", version="2.1"),
    "LGPL-3.0-or-later": _GNU_NAME.format(kind="Lesser ", version="3"),
    "AGPL-3.0-or-later": _GNU_NAME.format(kind="Affero ", version="3"),
}

_UNLICENSE = "This is free and unencumbered software released into the public domain."

TEMPLATES = (
    *(
        LicenseTemplate(license_id, f"{verb} under {name}.", f"under {name}")
        for license_id, names in _NAMES.items()
        for name in names
        for verb in ("Licensed", "Released")
    ),
    *(
        LicenseTemplate(key, f"SPDX-License-Identifier: {key}", f"Identifier: {key}")
        for key in _NAMES | _GNU_FAMILY
    ),
    *(
        LicenseTemplate(license_id, _GNU.format(name=name), name)
        for license_id, name in _GNU_FAMILY.items()
    ),
    *(
        LicenseTemplate(license_id, title, title)
        for license_id, title in _TITLES.items()
    ),
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("0BSD", _BSD_0, "granted. The software"),
    LicenseTemplate("BSD-2-Clause", _BSD_2),
    LicenseTemplate("BSD-3-Clause", _BSD_3, "endorse or promote"),
    LicenseTemplate("BSD-4-Clause", _BSD_4, "advertising materials"),
    LicenseTemplate("Zlib", _ZLIB),
    LicenseTemplate("Apache-2.0", _APACHE, "Apache License, Version 2.0"),
    LicenseTemplate("MPL-2.0", _MPL, "Mozilla Public License, v. 2.0"),
    LicenseTemplate("Unlicense", _UNLICENSE, "public domain"),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "All rights reserved.", "All rights reserved"
    ),
)

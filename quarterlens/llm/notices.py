"""Wordings of common software and content licenses, by SPDX license expression.

An expression with OR stands where a wording alone leaves the choice open.
"""

from __future__ import annotations

# Identifiers that source files name in an SPDX tag.
TAGGED = """
0BSD AGPL-3.0-only AGPL-3.0-or-later Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC-BY-4.0
CC-BY-NC-4.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 EPL-1.0 EPL-2.0 EUPL-1.2 GPL-2.0-only GPL-2.0-or-later GPL-3.0-only
GPL-3.0-or-later ISC LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0-only LGPL-3.0-or-later MIT MPL-2.0 Unlicense WTFPL Zlib
""".split()

# Names that follow "under the": licensed, released, distributed or published under it.
NAMED = [
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("Zlib", "zlib License"),
    ("BSL-1.0", "Boost Software License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Apache 2.0 License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-2-Clause", "2-Clause BSD License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "3-Clause BSD License"),
    ("BSD-2-Clause OR BSD-3-Clause", "BSD License"),
    ("GPL-1.0-or-later", "GNU General Public License"),
    ("LGPL-2.0-or-later", "GNU Lesser General Public License"),
    ("LGPL-2.0-or-later", "GNU Library General Public License"),
    ("AGPL-3.0-or-later", "GNU Affero General Public License"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("EPL-1.0", "Eclipse Public License 1.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
]

# The licenses that share the wording "either version N of the License, or any later version".
LATER = [
    ("GPL-2.0-or-later", "GNU General Public License", "2"),
    ("GPL-3.0-or-later", "GNU General Public License", "3"),
    ("LGPL-2.0-or-later", "GNU Library General Public License", "2"),
    ("LGPL-2.1-or-later", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0-or-later", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0-or-later", "GNU Affero General Public License", "3"),
]

# Passages and whole texts that may be quoted with small changes.
QUOTED = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-or-later OR LGPL-2.0-or-later", "either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0-or-later OR LGPL-3.0-or-later OR AGPL-3.0-or-later",
     "either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("BSD-2-Clause OR BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, "
                                     "are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software "
                     "without specific prior written permission"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software. Permission is granted to anyone to use
this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject
to the following restrictions"""),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
]

# Ends of one part and starts of the next that only this license puts side by side.
SEAMS = [
    ("BSD-2-Clause", "materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY"),
    ("0BSD", "with or without fee is hereby granted. THE SOFTWARE IS PROVIDED"),
]


def known_notices(containment: float = 0.8) -> list[tuple[str, str, float]]:
    """(license, notice, least share of it that a text must hold).

    Quoted passages may differ in a few words. Tags, names and seams must be
    complete, as a single word in them tells one license from another.
    """
    whole = [(name, f"SPDX-License-Identifier: {name}") for name in TAGGED]
    whole += [(license, f"under the {name}") for license, name in NAMED]
    whole += [(license, f"{name} as published by the Free Software Foundation, either version {version} of the License, "
                        "or (at your option) any later version") for license, name, version in LATER]
    return [(*n, containment) for n in QUOTED] + [(*n, 1.0) for n in whole + SEAMS]

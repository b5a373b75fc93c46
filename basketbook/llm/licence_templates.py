"""Text templates for common licences by SPDX identifier: names, notices and key clauses."""

from __future__ import annotations

# Identifier for a work with no licence grant ("All rights reserved").
RIGHTS_RESERVED = "LicenseRef-Proprietary"

# Combinations of Creative Commons licence conditions.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

# Full name and common abbreviations of each licence.
_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0",),
    "Artistic-2.0": ("Artistic License 2.0",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    **{
        f"CC-{short}-4.0": (
            f"Creative Commons {full} 4.0 International License",
            f"CC {short} 4.0",
        )
        for short, full in _CREATIVE_COMMONS_TERMS.items()
    },
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication",),
    "CDDL-1.0": ("Common Development and Distribution License, Version 1.0",),
    "EPL-1.0": ("Eclipse Public License 1.0",),
    "EPL-2.0": ("Eclipse Public License 2.0",),
    "GFDL-1.2": ("GNU Free Documentation License, version 1.2",),
    "GFDL-1.3": ("GNU Free Documentation License, version 1.3",),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPLv3"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU LGPLv3"),
    "MIT": ("MIT License",),
    "MPL-1.1": ("Mozilla Public License, version 1.1",),
    "MPL-2.0": ("Mozilla Public License, version 2.0",),
    "PSF-2.0": ("Python Software Foundation License, version 2",),
    "Unlicense": ("Unlicense",),
    "Zlib": ("zlib License",),
}

# Titles of the long licences, whose full texts also mention other licences.
_TITLES = {
    "AGPL-3.0": "GNU Affero General Public License, Version 3, 19 November 2007",
    "Apache-2.0": "Apache License, Version 2.0, January 2004, http://www.apache.org/licenses/",
    "Artistic-1.0": "The Artistic License",
    "Artistic-2.0": "The Artistic License 2.0",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "CC0-1.0": "CC0 1.0 Universal",
    "CDDL-1.0": "Common Development and Distribution License (CDDL) Version 1.0",
    "EPL-1.0": "Eclipse Public License - v 1.0",
    "EPL-2.0": "Eclipse Public License - v 2.0",
    "GFDL-1.2": "GNU Free Documentation License, Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License, Version 1.3, 3 November 2008",
    "GPL-1.0": "GNU General Public License, Version 1, February 1989",
    "GPL-2.0": "GNU General Public License, Version 2, June 1991",
    "GPL-3.0": "GNU General Public License, Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License, Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License, Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License, Version 3, 29 June 2007",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "PSF-2.0": "Python Software Foundation License Version 2",
}

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
    terms of the GNU {0}General Public License as published by the Free Software Foundation, either
    version {1} of the License, or (at your option) any later version. This program is distributed
    in the hope that it will be useful, but without any warranty; without even the implied warranty
    of merchantability or fitness for a particular purpose. See the GNU {0}General Public License
    for more details."""

_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
    are permitted provided that the following conditions are met: Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. {0} This software is provided by the copyright holders and contributors
    "as is" and any express or implied warranties, including, but not limited to, the implied
    warranties of merchantability and fitness for a particular purpose are disclaimed."""

# Standard notices recommended by the licence stewards, or the text itself for short licences.
_NOTICES = {
    "AGPL-3.0": _GNU_NOTICE.format("Affero ", "3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not
        use this file except in compliance with the License. You may obtain a copy of the License
        at www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "as is" basis, without
        warranties or conditions of any kind, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause": _BSD_CLAUSES.format(""),
    "BSD-3-Clause": _BSD_CLAUSES.format(
        """Neither the name of the copyright holder nor the names of its contributors may be used
        to endorse or promote products derived from this software without specific prior written
        permission."""
    ),
    "GPL-2.0": _GNU_NOTICE.format("", "2"),
    "GPL-3.0": _GNU_NOTICE.format("", "3"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies. The software is provided "as is" and the author
        disclaims all warranties with regard to this software including all implied warranties of
        merchantability and fitness.""",
    "LGPL-2.1": _GNU_NOTICE.format("Lesser ", "2.1"),
    "LGPL-3.0": _GNU_NOTICE.format("Lesser ", "3"),
    RIGHTS_RESERVED: "All rights reserved.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software. The Software is provided "as is", without warranty of any kind,
        express or implied, including but not limited to the warranties of merchantability, fitness
        for a particular purpose and noninfringement.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
        mozilla.org/MPL/2.0/.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software, either
        in source code form or as a compiled binary, for any purpose, commercial or non-commercial,
        and by any means.""",
}

TEMPLATES: tuple[tuple[str, str], ...] = (
    *_NOTICES.items(),
    *_TITLES.items(),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _NAMES),
    *(
        (spdx, f"{prefix} under the {name}.")
        for spdx, names in _NAMES.items()
        for name in names
        for prefix in ("This work is licensed", "Released")
    ),
)

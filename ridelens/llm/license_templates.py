"""Notice templates for common licenses. The long templates are the licenses' official notices."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license's SPDX identifier and one variant of its notice text."""

    license: str
    text: str


#: A case-insensitive RE2 pattern that matches every template. The scanner extends it with template phrases.
CUE_PATTERN = (
    r"licen[cs]|copyright|rights reserved|permission|redistribut|public domain"
)

#: Words that change a notice's meaning, in addition to numbers and the words in license identifiers.
DECISIVE_WORDS = frozenset(
    "no not nor never only except without lesser library affero mozilla "
    "commercial noncommercial sharealike noderivatives".split()
)

# The names under which licenses are cited.
_LICENSE_NAMES = {
    "MIT": "the MIT License",
    "ISC": "the ISC License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
    "CC0-1.0": "CC0 1.0",
}

# The GNU licenses: identifier, title and version.
_GNU_LICENSES = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)

# Creative Commons license terms, mapped from abbreviation to full name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_BSD_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

# The standard notices that licenses ask authors to attach to a work, without the warranty disclaimers.
_NOTICES = {
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software.
""",
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
""",
    "Apache-2.0": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at
""",
    "BSD-2-Clause": _BSD_TWO_CLAUSES,
    "BSD-3-Clause": _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE,
    "MPL-2.0": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at
""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

_GNU_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {title} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version.
"""


def common_templates() -> list[LicenseTemplate]:
    """Build templates for each common license: a citation by name, an SPDX tag and its standard notice, if any."""
    names = list(_LICENSE_NAMES.items())
    notices = list(_NOTICES.items())
    for identifier, title, version in _GNU_LICENSES:
        names.append((identifier, f"the GNU {title}, version {version}"))
        names.append(
            (f"{identifier}-or-later", f"the GNU {title}, version {version} or later")
        )
        notices.append(
            (f"{identifier}-or-later", _GNU_NOTICE.format(title=title, version=version))
        )
    for abbreviation, full_name in _CREATIVE_COMMONS.items():
        names.append((f"CC-{abbreviation}-4.0", f"CC {abbreviation} 4.0"))
        names.append(
            (
                f"CC-{abbreviation}-4.0",
                f"a Creative Commons {full_name} 4.0 International License",
            )
        )
    citations = [(identifier, f"Licensed under {name}") for identifier, name in names]
    tags = [
        (identifier, f"SPDX-License-Identifier: {identifier}")
        for identifier in dict(names)
    ]
    return [LicenseTemplate(*entry) for entry in (*citations, *tags, *notices)]

"""Templates for common licence notices, by SPDX identifier."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice template. A confirmed match must have every non-filler word in ``name``."""

    license: str
    text: str
    name: str = ""


# Names used for each licence in one-line statements.
LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "EPL-2.0": ["the Eclipse Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "GFDL-1.3": ["the GNU Free Documentation License, version 1.3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ],
}
STATEMENT_FORMATS = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
)

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND
"""
ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies. THE SOFTWARE IS PROVIDED "AS IS"
"""
BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
"""
BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""
MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at
"""
GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{} Public License as published by the Free Software Foundation, either version {} of the License,
or (at your option) any later version.
"""
GNU_EDITIONS = {
    "GPL-2.0-or-later": ("General", "2"),
    "GPL-3.0-or-later": ("General", "3"),
    "LGPL-2.1-or-later": ("Lesser General", "2.1"),
    "LGPL-3.0-or-later": ("Lesser General", "3"),
    "AGPL-3.0-or-later": ("Affero General", "3"),
}
UNLICENSE = "This is free and unencumbered software released into the public domain."

TEMPLATES = (
    Template("MIT", MIT),
    Template("ISC", ISC),
    Template("BSD-2-Clause", BSD.format("")),
    Template("BSD-3-Clause", BSD.format(BSD_THIRD_CLAUSE), "endorse"),
    Template("Apache-2.0", APACHE, "Apache 2.0"),
    Template("MPL-2.0", MOZILLA, "Mozilla 2.0"),
    Template("Unlicense", UNLICENSE, "unencumbered domain"),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(
        Template(key, GNU.format(*parts), " ".join(parts))
        for key, parts in GNU_EDITIONS.items()
    ),
    *(
        Template(key, f"SPDX-License-Identifier: {key}", key)
        for key in (*LICENSE_NAMES, *GNU_EDITIONS)
    ),
    *(
        Template(key, statement.format(name), name)
        for key, names in LICENSE_NAMES.items()
        for name in names
        for statement in STATEMENT_FORMATS
    ),
)

# Every notice contains at least one of these keywords (case-insensitive).
KEYWORD_PATTERN = (
    r"licen[sc]|copyright|rights|permission|redistribut|public\s+domain|ed\s+under"
)
# Words that negate or restrict a licence grant.
NEGATIONS = frozenset("no not never neither nor non except only without".split())
# Stop words in licence names that do not distinguish one licence from another.
FILLER_WORDS = frozenset(
    "a the or by license version public free international".split()
)

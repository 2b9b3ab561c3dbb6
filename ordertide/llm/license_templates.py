"""Templates for license detection: common license names and their standard notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license pattern. Names must match word for word; other texts need sufficient coverage."""

    label: str
    text: str
    is_name: bool = False


# License names whose occurrences are counted and reported.
BASE_NAMES = (
    Template("gpl", "GNU General Public License", is_name=True),
    Template("apache", "Apache License", is_name=True),
    Template("cc-by", "CC BY", is_name=True),
    Template("mit", "MIT License", is_name=True),
)

# Names that identify a more specific license variant, or that the base names would miss.
_ADDITIONAL_NAMES = {
    "GNU Affero General Public License": "agpl",
    "GNU Lesser General Public License": "lgpl",
    "GNU Free Documentation License": "gfdl",
    "Mozilla Public License": "mpl",
    "Creative Commons Attribution": "cc-by",
    "CC BY-NC": "cc-by-nc",
    "CC BY-ND": "cc-by-nd",
    "CC BY-SA": "cc-by-sa",
    "CC0 1.0": "cc0",
    "SPDX-License-Identifier: Apache": "apache",
    "SPDX-License-Identifier: GPL": "gpl",
    "SPDX-License-Identifier: MIT": "mit",
    "All rights reserved": "all-rights-reserved",
}

_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {0} as published by the Free Software Foundation, either version 3 of the License, or (at your
    option) any later version. This program is distributed in the hope that it will be useful, but
    WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
    PARTICULAR PURPOSE. See the {0} for more details.
"""

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""

_BSD_THIRD_CONDITION = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""

# Standard grant text and file headers prescribed by each license.
_NOTICES = {
    "agpl": _GNU_NOTICE.format("GNU Affero General Public License"),
    "apache": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
    """,
    "bsd-2-clause": _BSD_CONDITIONS,
    "bsd-3-clause": _BSD_CONDITIONS + _BSD_THIRD_CONDITION,
    "gpl": _GNU_NOTICE.format("GNU General Public License"),
    "isc": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
    """,
    "lgpl": _GNU_NOTICE.format("GNU Lesser General Public License"),
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.
    """,
    "mpl": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.
    """,
    "unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
        means.
    """,
}

COMMON_TEMPLATES = (
    *(Template(label, name, is_name=True) for name, label in _ADDITIONAL_NAMES.items()),
    *(Template(label, notice) for label, notice in _NOTICES.items()),
)

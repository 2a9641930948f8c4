"""Templates for license detection: the names of common licenses and their official notices."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A ``text`` that identifies the license ``label``. Matching is word for word if ``exact``, and fuzzy otherwise."""

    label: str
    text: str
    exact: bool = False


BASE_PHRASES = (
    Template("mit", "MIT License", exact=True),
    Template("apache", "Apache License", exact=True),
    Template("gpl", "General Public License", exact=True),
)

# Names and SPDX tags, by label.
_NAMES = {
    "agpl": ["Affero General Public License", "SPDX-License-Identifier: AGPL"],
    "apache": ["SPDX-License-Identifier: Apache", "apache.org/licenses/LICENSE-2.0"],
    "bsd": ["BSD License", "BSD 2-Clause", "BSD 3-Clause"],
    "cc-by": [
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution 3.0",
        "Creative Commons Attribution 4.0",
    ],
    "cc-by-nc": [
        "CC BY-NC",
        "Creative Commons Attribution-NonCommercial",
        "creativecommons.org/licenses/by-nc",
    ],
    "cc-by-nd": [
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "creativecommons.org/licenses/by-nd",
    ],
    "cc-by-sa": [
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike",
        "creativecommons.org/licenses/by-sa",
    ],
    "cc0": ["CC0 1.0", "creativecommons.org/publicdomain/zero"],
    "epl": ["Eclipse Public License"],
    "gfdl": ["GNU Free Documentation License"],
    "gpl": ["SPDX-License-Identifier: GPL"],
    "isc": ["ISC License", "SPDX-License-Identifier: ISC"],
    "lgpl": [
        "Lesser General Public License",
        "Library General Public License",
        "SPDX-License-Identifier: LGPL",
    ],
    "mit": ["SPDX-License-Identifier: MIT"],
    "mpl": ["Mozilla Public License", "SPDX-License-Identifier: MPL"],
    "proprietary": ["All rights reserved"],
}

# The opening of each license's standard notice, by label.
_NOTICES = {
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software""",
}

TEMPLATES = (
    *BASE_PHRASES,
    *(
        Template(label, name, exact=True)
        for label, names in _NAMES.items()
        for name in names
    ),
    *(Template(label, notice) for label, notice in _NOTICES.items()),
)

"""License notice templates used by the license scanner."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """The standard text of a license notice and the key phrases required for a match."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# License names as they appear in one-line notices, keyed by lowercase SPDX identifier.
_LICENSE_NAMES = {
    "mit": ["the MIT License"],
    "isc": ["the ISC License"],
    "apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "bsd-2-clause": ["the BSD 2-Clause License"],
    "bsd-3-clause": ["the BSD 3-Clause License"],
    "gpl-2.0": ["the GNU General Public License, version 2"],
    "gpl-3.0": ["the GNU General Public License, version 3"],
    "lgpl-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "lgpl-3.0": ["the GNU Lesser General Public License, version 3"],
    "agpl-3.0": ["the GNU Affero General Public License, version 3"],
    "mpl-2.0": ["the Mozilla Public License 2.0"],
    "cc0-1.0": ["CC0 1.0"],
    "cc-by-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "cc-by-sa-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "cc-by-nd-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    "cc-by-nc-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "cc-by-nc-sa-4.0": [
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ],
    "cc-by-nc-nd-4.0": [
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ],
}


def _gnu_header(label: str, name: str, version: str) -> LicenseTemplate:
    text = f"""is free software: you can redistribute it and/or modify it under the terms of the {name} as published
        by the Free Software Foundation, either version {version} of the License, or (at your option) any later
        version."""
    return LicenseTemplate(label, text, ("redistribute it", name, f"version {version}"))


_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce
    the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or
    other materials provided with the distribution."""

# Grant clauses and standard headers, taken from the official license texts.
_GRANT_TEMPLATES = (
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software""",
        ("permission is hereby granted", "without restriction"),
    ),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        ("with or without fee", "appear in all copies"),
    ),
    LicenseTemplate(
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
        ("apache license", "in compliance with the license"),
    ),
    LicenseTemplate(
        "bsd-2-clause", _BSD_CLAUSES, ("are permitted", "must retain", "must reproduce")
    ),
    LicenseTemplate(
        "bsd-3-clause",
        f"""{_BSD_CLAUSES} 3. Neither the name of the copyright holder nor the names of its contributors may be used
        to endorse or promote products derived from this software without specific prior written permission.""",
        ("are permitted", "must retain", "must reproduce", "endorse or promote"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
        ("mozilla public license", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("free and unencumbered", "public domain"),
    ),
    _gnu_header("gpl-2.0", "GNU General Public License", "2"),
    _gnu_header("gpl-3.0", "GNU General Public License", "3"),
    _gnu_header("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    _gnu_header("lgpl-3.0", "GNU Lesser General Public License", "3"),
    _gnu_header("agpl-3.0", "GNU Affero General Public License", "3"),
)

TEMPLATES = (
    *_GRANT_TEMPLATES,
    *(
        LicenseTemplate(label, f"Licensed under {name}", (name.removeprefix("the "),))
        for label, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *(
        LicenseTemplate(
            label, f"SPDX-License-Identifier: {label}", (f"identifier {label}",)
        )
        for label in _LICENSE_NAMES
    ),
    LicenseTemplate(
        "all-rights-reserved", "All rights reserved.", ("all rights reserved",)
    ),
)

"""Text templates for license detection."""

from __future__ import annotations

import re
from dataclasses import dataclass

# Matches runs of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A text template for the license ``label``. Bracketed key phrases must match; other words may differ."""

    name: str
    label: str
    wording: str

    def __post_init__(self) -> None:
        if not any(is_key for _, is_key in self.words()):
            raise ValueError(f"the template {self.name} has no key phrase")

    def words(self) -> list[tuple[str, bool]]:
        """Return each ASCII-lowercased word with a flag for whether it is part of a key phrase."""
        parts = re.split(r"[\[\]]", self.wording.encode().lower().decode())
        return [
            (word, part_no % 2 == 1)
            for part_no, part in enumerate(parts)
            for word in re.findall(WORD_PATTERN, part)
        ]


# Minimal statements of three common licenses.
BASE_TEMPLATES = (
    Template("mit-statement", "mit", "[under the MIT license]"),
    Template("apache-2-statement", "apache-2", "[Apache License, Version 2]"),
    Template("cc-by-nc-statement", "cc-by-nc", "[CC BY-NC]"),
)

# Notices, SPDX tags and opening sentences of well-known licenses.
TEMPLATES = (
    *BASE_TEMPLATES,
    Template("mit-tag", "mit", "[SPDX-License-Identifier: MIT]"),
    Template(
        "mit-grant",
        "mit",
        "[Permission is hereby granted, free of charge], to any person [obtaining a copy]",
    ),
    Template("apache-2-tag", "apache-2", "[SPDX-License-Identifier: Apache-2].0"),
    Template("apache-2-address", "apache-2", "www.[apache.org/licenses/LICENSE-2].0"),
    Template(
        "gpl-2-statement", "gpl-2", "under the [GNU General Public License, version 2]"
    ),
    Template("gpl-2-tag", "gpl-2", "[SPDX-License-Identifier: GPL-2].0"),
    Template(
        "gpl-2-notice",
        "gpl-2",
        "[GNU General Public License] as published by the Free Software Foundation; either [version 2]",
    ),
    Template(
        "gpl-3-statement", "gpl-3", "under the [GNU General Public License, version 3]"
    ),
    Template("gpl-3-tag", "gpl-3", "[SPDX-License-Identifier: GPL-3].0"),
    Template(
        "gpl-3-notice",
        "gpl-3",
        "[GNU General Public License] as published by the Free Software Foundation, either [version 3]",
    ),
    Template("lgpl-statement", "lgpl", "the [GNU Lesser General Public License]"),
    Template("agpl-statement", "agpl", "the [GNU Affero General Public License]"),
    Template(
        "mpl-2-notice",
        "mpl-2",
        "subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    Template("bsd-tag", "bsd", "[SPDX-License-Identifier: BSD]"),
    Template(
        "bsd-grant",
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification",
    ),
    Template(
        "isc-grant",
        "isc",
        "distribute this software [for any purpose with or without fee is hereby granted]",
    ),
    Template("cc-by-statement", "cc-by", "licensed under [CC BY 4.0]"),
    Template("cc-by-name", "cc-by", "[Creative Commons Attribution 4.0] International"),
    Template(
        "cc-by-nc-name", "cc-by-nc", "[Creative Commons Attribution-NonCommercial]"
    ),
    Template("cc-by-nd-statement", "cc-by-nd", "[CC BY-ND]"),
    Template("cc-by-sa-statement", "cc-by-sa", "[CC BY-SA]"),
    Template("cc-by-sa-name", "cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    Template("cc0-statement", "cc0", "[CC0 1.0] Universal"),
    Template(
        "unlicense-grant",
        "unlicense",
        "[free and unencumbered software] released into the public domain",
    ),
    Template("reserved-statement", "all-rights-reserved", "[All rights reserved]"),
)

"""Standard text of common license notices and grants, by SPDX identifier."""

from typing import NamedTuple

# License categories by permitted use in a corpus, ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "non_commercial",
    "proprietary",
)


class Template(NamedTuple):
    """A license text. Matches must contain ``key_words``, which distinguish similar licenses."""

    license: str
    category: str
    key_words: str
    text: str


_BSD_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer. 2.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_GRANTS = (
    Template(
        "Apache-2.0",
        "permissive",
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    ),
    Template("BSD-2-Clause", "permissive", "", _BSD_CLAUSES),
    Template("BSD-3-Clause", "permissive", "endorse", _BSD_CLAUSES + _BSD_THIRD_CLAUSE),
    Template(
        "ISC",
        "permissive",
        "",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    Template(
        "MIT",
        "permissive",
        "",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    Template(
        "MPL-2.0",
        "copyleft",
        "mozilla",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "Unlicense",
        "public_domain",
        "public domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template(
        "LicenseRef-All-Rights-Reserved", "proprietary", "", "All rights reserved."
    ),
)

_GNU_GRANT = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {kind} Public License as published by the Free Software Foundation, either version {version}
    of the License, or (at your option) any later version.
"""
_GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

# License names as they appear in one-line notices after "licensed under", "released under", etc.
_SHORT_NOTICES = (
    ("Apache-2.0", "permissive", "apache 2", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "permissive", "bsd 2", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "permissive", "bsd 3", "the BSD 3-Clause License"),
    ("ISC", "permissive", "isc", "the ISC License"),
    ("MIT", "permissive", "mit", "the MIT License"),
    ("CC0-1.0", "public_domain", "cc0", "CC0 1.0"),
)
_CREATIVE_COMMONS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-NC": ("non_commercial", "Attribution-NonCommercial"),
    "BY-NC-SA": ("non_commercial", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("non_commercial", "Attribution-NonCommercial-NoDerivatives"),
    "BY-ND": ("proprietary", "Attribution-NoDerivatives"),
}


def standard_templates() -> list[Template]:
    """Return grant and one-line notice templates for common software and content licenses."""
    templates = list(_GRANTS)
    short_notices = list(_SHORT_NOTICES)
    for spdx_id, (kind, version) in _GNU_LICENSES.items():
        metadata = spdx_id, "copyleft", f"gnu {kind} {version}"
        templates.append(
            Template(*metadata, _GNU_GRANT.format(kind=kind, version=version))
        )
        short_notices.append(
            (*metadata, f"the GNU {kind} Public License, version {version}")
        )
    for code, (category, terms) in _CREATIVE_COMMONS.items():
        metadata = f"CC-{code}-4.0", category
        short_notices.append((*metadata, f"cc {code} 4", f"CC {code} 4.0"))
        full_name = f"a Creative Commons {terms} 4.0 International License"
        short_notices.append((*metadata, f"{terms} 4", full_name))
    return templates + [
        Template(*metadata, f"under {name}") for *metadata, name in short_notices
    ]

"""Names and text templates of common licences, keyed by SPDX identifier."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Terms too common to identify a licence: ambiguous parts of licence names ("mit" is German for
# "with", and "0" comes from CC0) and the stop words that surround those names in notices.
COMMON_TERMS = ("0", "apache", "mit", "a", "file", "is", "of", "the", "this", "work")

# Common notice phrasings, with a placeholder for the licence name.
_NOTICE_TEMPLATES = (
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under a {}",
    "This file is distributed under the terms of the {}",
)

# The full name of each licence, followed by any aliases.
_LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU AGPL v3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 license"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication", "CC0"),
    "EPL-2.0": ("Eclipse Public License, version 2.0",),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU LGPL v3"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0",),
    "Unlicense": ("Unlicense",),
}

# Creative Commons licence variants and the full names of their elements.
_CC_VARIANTS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {0} Public License as published by the Free Software Foundation, either version
{1} of the License, or (at your option) any later version."""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

# Distinctive passages from each licence's header or full text.
_PASSAGES = {
    "AGPL-3.0": _GNU_HEADER.format("Affero General", 3),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not
use this file except in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_TERMS,
    "BSD-3-Clause": f"""{_BSD_TERMS} Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission.""",
    "GPL-2.0": _GNU_HEADER.format("General", 2),
    "GPL-3.0": _GNU_HEADER.format("General", 3),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.""",
    "LGPL-2.1": _GNU_HEADER.format("Lesser General", 2.1),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", 3),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}


def standard_templates() -> list[tuple[str, str]]:
    """Return (SPDX identifier, text) pairs for licence titles, notices, SPDX tags and passages."""
    names_by_id = dict(_LICENSE_NAMES)
    for code in _CC_VARIANTS:
        variant_name = "-".join(_CC_ELEMENTS[element] for element in code.split("-"))
        for version in ("3.0", "4.0"):
            full_name = (
                f"Creative Commons {variant_name} {version} International License"
            )
            names_by_id[f"CC-{code}-{version}"] = (full_name, f"CC {code} {version}")
    templates = list(_PASSAGES.items())
    for identifier, names in names_by_id.items():
        templates.append((identifier, names[0]))
        templates.append((identifier, f"SPDX-License-Identifier: {identifier}"))
        templates += [
            (identifier, phrase.format(name))
            for name in names
            for phrase in _NOTICE_TEMPLATES
        ]
    return templates

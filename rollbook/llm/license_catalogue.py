"""Built-in catalogue of licences and licence notices, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources

import pyarrow as pa

# Optional title lines that may precede the texts in the license_texts folder.
_TITLES = {
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "BSL-1.0": (
        "Boost Software License, Version 1.0",
        "Boost Software License - Version 1.0 - August 17th, 2003",
    ),
    "ISC": ("ISC License",),
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "MIT-0": ("MIT No Attribution License", "MIT No Attribution"),
    "Unlicense": ("Unlicense", "The Unlicense"),
    "Zlib": ("zlib License",),
}

# Canonical digests of the official texts of licences that are too long to bundle.
# The Apache licence is also listed without its appendix, with and without its closing line.
_DIGESTS = (
    ("Apache-2.0", "72083b058d325a216c948b17cd4a94aebe681e1c5b51a7106e6d5cb106b15480"),
    ("Apache-2.0", "03879208f1e2fa6aaf0facb5ba6c54995463447e37078fbb73a1b8963cf9ea82"),
    ("Apache-2.0", "4b7bf538613ad74324b8d88607299656873ed7b49b6f3b5b38c9e913571e248c"),
    (
        "Artistic-1.0-Perl",
        "4834e699353522cfb463bd8b374752ecf02156bb3f5dfb53d0edb502a112a651",
    ),
    ("CC0-1.0", "fc3b7547cd22a69f533f8dc61ce0b9bba032990bd8d72935ddd5cf7045643f54"),
    ("GFDL-1.2", "11b443626816c538e555b7fb60eaba9f2a83a9ecb67ad4a1663e07c118b8e550"),
    ("GFDL-1.3", "cc84a6c6a2b84e8cde0619ed37d987e1a9b39e53ddcaf34f4735e2138dfe6e4a"),
    ("GPL-1.0", "c306b3615801c36b1db5bea9ea7a151745b51407263b2ad066cec7e2dcf13f6b"),
    ("GPL-2.0", "900758e41e829e2d70e5d6efd9883ea34bd2f990abef5f05b12ece4bafa17d2b"),
    ("GPL-3.0", "637859cb309fde5d673308c6114d33949cdc9c911db14957575f8eb8f3f5ad2c"),
    ("LGPL-2.0", "62c306bba7828a02209a0800a2da19ae063811f86f71a2638a0ef1d8b335004f"),
    ("LGPL-2.1", "b62d04c0ab535d82cb96aefa3f4237155d798a1f839aca5ae98ba49f03f3bc7b"),
    ("LGPL-3.0", "cb8c0f424bdd5c42a0b18285893829d988e9fb9a00d0cd604a59ebe8da7eeb45"),
    ("MPL-1.1", "cae8eac6cc1507690e01fbf823764c26dd6e89b321da03353be84ee1dc5390c0"),
    ("MPL-2.0", "2dca1486b3652fa5c4043c17f6755fcb372a3ea6a1721c5c6dcf83806278116b"),
)

# Grant phrases and licence aliases, combined to generate the notice variants.
_GRANT_VERBS = ("licensed", "released", "distributed", "available")
_SUBJECTS = (
    "",
    *(f"This {noun} is " for noun in ("work", "file", "project", "software")),
)
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_NAMES = {
    **{spdx_id: (f"the {titles[0]}",) for spdx_id, titles in _TITLES.items()},
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0"),
    "MPL-2.0": (
        "the Mozilla Public License, version 2.0",
        "the Mozilla Public License 2.0",
    ),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPLv3"),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    **{
        f"CC-{code}-4.0": (f"a Creative Commons {title} 4.0 International License",)
        for code, title in _CREATIVE_COMMONS.items()
    },
}

# Grant paragraphs from the standard source file header of each licence.
_APACHE_TERMS = (
    'under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License. You may obtain a copy of the License at"
)
_APACHE_GRANTORS = (
    "Licensed",
    "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
    "agreements. See the NOTICE file distributed with this work for additional information "
    "regarding copyright ownership. The ASF licenses this file to You",
)
_MOZILLA_HEADER = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
    "copy of the MPL was not distributed with this file, You can obtain one at "
    "https://mozilla.org/MPL/2.0/."
)
_GNU_HEADER = (
    "This {thing} is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {title} Public License as published by the Free Software Foundation, either version "
    "{version} of the License, or (at your option) any later version."
)
_GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}


def license_texts() -> pa.Table:
    """Return the ``license`` and ``text`` of each short licence, header and notice."""
    rows = [
        ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
        *_iter_license_headers(),
    ]
    for spdx_id, titles in _TITLES.items():
        text = (
            resources.files(__package__) / "license_texts" / f"{spdx_id}.txt"
        ).read_text("utf-8")
        rows += [(spdx_id, f"{title}\n{text}") for title in ("", *titles)]
    for spdx_id, aliases in _NAMES.items():
        rows.append((spdx_id, f"SPDX-License-Identifier: {spdx_id}"))
        rows += [
            (spdx_id, f"{subject}{verb} under {alias}.")
            for subject in _SUBJECTS
            for verb in _GRANT_VERBS
            for alias in (spdx_id, *aliases)
        ]
    return pa.table([*zip(*rows)], names=["license", "text"])


def license_digests() -> pa.Table:
    """Return the ``license`` and precomputed ``digest`` of each long licence."""
    return pa.table([*zip(*_DIGESTS)], names=["license", "digest"])


def _iter_license_headers() -> Iterator[tuple[str, str]]:
    yield "MPL-2.0", _MOZILLA_HEADER
    for grantor in _APACHE_GRANTORS:
        yield "Apache-2.0", f"{grantor} {_APACHE_TERMS}"
    for spdx_id, (title, version) in _GNU_LICENSES.items():
        for noun in ("program", "library", "file"):
            yield f"{spdx_id}-or-later", _GNU_HEADER.format(
                thing=noun, title=title, version=version
            )
        for suffix in ("only", "or-later"):
            yield f"{spdx_id}-{suffix}", f"SPDX-License-Identifier: {spdx_id}-{suffix}"

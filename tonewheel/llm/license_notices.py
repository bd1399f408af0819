"""Notice templates used to detect common licences."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A licence's standard wording and the key phrases required for a match.

    If ``phrases`` is empty, the full wording must match word for word. Any ``unless`` phrase in or
    next to the wording indicates a different licence and rejects the match.
    """

    label: str
    wording: str
    phrases: tuple[str, ...] = ()
    unless: tuple[str, ...] = ()


# Generic phrases that identify a licence family.
BASE_NOTICES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)

# SPDX identifiers of the most common licences.
SPDX_IDS = (
    *(
        "0BSD",
        "AGPL-3.0",
        "Apache-2.0",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "BSL-1.0",
        "CC0-1.0",
    ),
    *("EPL-2.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0"),
    *("Unlicense", "Zlib"),
)
# GNU licences as (label, name, version).
GNU_LICENSES = (
    ("agpl-3.0", "GNU Affero General Public License", "3"),
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.0", "GNU Library General Public License", "2"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
)
GNU_VARIANTS = ("Affero General", "Lesser General", "Library General")
# Restricted Creative Commons licences, mapped to the spellings of the suffix after "Attribution".
CC_RESTRICTIONS = {
    "cc-by-nc": ("NonCommercial", "Non-Commercial"),
    "cc-by-nd": ("NoDerivatives", "No Derivatives", "NoDerivs"),
    "cc-by-sa": ("ShareAlike", "Share Alike"),
}


def _build_gnu_notices(label: str, name: str, version: str) -> list[Notice]:
    variants = tuple(variant for variant in GNU_VARIANTS if variant in name)
    phrases = (*variants, "general public", f"version {version}")
    exclusions = () if variants else GNU_VARIANTS
    wordings = (
        f"{name}, version {version}",
        f"under the terms of the {name} as published by the Free Software Foundation, either "
        f"version {version} of the License",
    )
    return [Notice(label, wording, phrases, exclusions) for wording in wordings]


def _build_creative_commons_notices() -> list[Notice]:
    name = "Creative Commons Attribution"
    restricted_notices = [
        Notice(label, f"{name}-{suffix}")
        for label, suffixes in CC_RESTRICTIONS.items()
        for suffix in suffixes
    ]
    base_notice = Notice(
        "cc-by", name, unless=tuple(notice.wording for notice in restricted_notices)
    )
    return [
        base_notice,
        *restricted_notices,
        *(Notice(label, label) for label in CC_RESTRICTIONS),
    ]


# Short notices and standard headers of public licences.
NOTICES = (
    *BASE_NOTICES,
    *(
        Notice(spdx_id.lower(), f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in SPDX_IDS
    ),
    *(
        notice
        for gnu_license in GNU_LICENSES
        for notice in _build_gnu_notices(*gnu_license)
    ),
    *_build_creative_commons_notices(),
    Notice("agpl", "GNU Affero General Public License"),
    Notice(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("apache license", "2.0"),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "permitted provided"),
    ),
    Notice("cc0-1.0", "CC0 1.0 Universal", ("cc0 1.0",)),
    Notice("gfdl", "GNU Free Documentation License"),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    Notice("lgpl", "GNU Lesser General Public License"),
    Notice("mit", "MIT License"),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("hereby granted", "free of charge"),
    ),
    Notice(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license", "2.0"),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)

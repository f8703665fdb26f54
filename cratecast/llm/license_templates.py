"""Text templates for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text and matching thresholds for a license.

    A passage matches if it contains all `key_phrases` verbatim and at least `min_share` of the total IDF weight of
    `wording`, counting only words within `slack` positions of their expected position.
    """

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()
    min_share: float = 0.7
    slack: int = 3


def exact_phrase_template(label: str, phrase: str) -> LicenseTemplate:
    """Build a template that matches only the exact word sequence in `phrase`."""
    return LicenseTemplate(label, phrase, (phrase,), min_share=1.0, slack=0)


# Unversioned license family names.
LICENSE_FAMILY_TEMPLATES = (
    exact_phrase_template("cc-by", "CC BY"),
    exact_phrase_template("gpl", "General Public License"),
    exact_phrase_template("reserved", "All rights reserved"),
)

# SPDX identifiers of common licenses, also used as their labels.
SPDX_IDENTIFIERS = (
    "agpl-3.0",
    "apache-2.0",
    "bsd-2-clause",
    "bsd-3-clause",
    "cc0-1.0",
    "epl-2.0",
    "gpl-2.0",
    "gpl-3.0",
    "isc",
    "lgpl-2.1",
    "lgpl-3.0",
    "mit",
    "mpl-2.0",
    "unlicense",
)

# (label, name, version) for licenses whose notices reference them by name.
VERSIONED_NAMES = (
    ("agpl-3.0", "GNU Affero General Public License", "version 3"),
    ("apache-2.0", "Apache License", "version 2.0"),
    ("epl-2.0", "Eclipse Public License", "2.0"),
    ("gpl-2.0", "GNU General Public License", "version 2"),
    ("gpl-3.0", "GNU General Public License", "version 3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "version 2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "version 3"),
    ("mpl-2.0", "Mozilla Public License", "2.0"),
)

# (label, full condition names) for Creative Commons licenses with conditions beyond attribution.
CREATIVE_COMMONS_CONDITIONS = (
    ("cc-by-nc", "NonCommercial"),
    ("cc-by-nc-nd", "NonCommercial-NoDerivatives"),
    ("cc-by-nc-sa", "NonCommercial-ShareAlike"),
    ("cc-by-nd", "NoDerivatives"),
    ("cc-by-sa", "ShareAlike"),
)

# Distinctive sentences from license texts and their standard notices.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit", "Released under the MIT License", ("MIT License",), min_share=0.5
    ),
    LicenseTemplate(
        "mit", "Licensed under the MIT License", ("MIT License",), min_share=0.5
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "bsd-3-clause",
        "may be used to endorse or promote products derived from this software without specific prior written "
        "permission",
        ("endorse or promote",),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
    exact_phrase_template("cc0-1.0", "CC0 1.0"),
    exact_phrase_template("cc-by", "Creative Commons Attribution"),
)

LICENSE_TEMPLATES = (
    *LICENSE_FAMILY_TEMPLATES,
    *NOTICE_TEMPLATES,
    *(
        exact_phrase_template(label, f"SPDX-License-Identifier: {label}")
        for label in SPDX_IDENTIFIERS
    ),
    *(exact_phrase_template(label, label) for label, _ in CREATIVE_COMMONS_CONDITIONS),
    *(
        exact_phrase_template(label, f"Creative Commons Attribution-{conditions}")
        for label, conditions in CREATIVE_COMMONS_CONDITIONS
    ),
    *(
        LicenseTemplate(
            label,
            f"Licensed under the {name}, {version}",
            (name, version),
            min_share=0.5,
        )
        for label, name, version in VERSIONED_NAMES
    ),
    *(
        LicenseTemplate(
            label,
            f"{name} as published by the Free Software Foundation, either {version}",
            (name, version),
        )
        for label, name, version in VERSIONED_NAMES
        if name.startswith("GNU")
    ),
)

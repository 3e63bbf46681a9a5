"""Default templates for detecting licence names and notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies a licence. Phrases in [brackets] are required; the rest is fuzzy-matched."""

    label: str
    wording: str


# Unversioned names of the three most common licence families.
BASE_TEMPLATES = (
    LicenseTemplate("mit", "[MIT License]"),
    LicenseTemplate("apache", "[Apache License]"),
    LicenseTemplate("gpl", "[General Public License]"),
)

# Versioned names, and the opening words of the standard notices of public licences.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software [without restriction]",
    ),
    LicenseTemplate("apache-2.0", "[Apache License, Version 2.0]"),
    LicenseTemplate("apache-2.0", "[Apache License 2.0]"),
    LicenseTemplate(
        "apache-2.0",
        "You may obtain a copy of the License at http://www.[apache.org/licenses/LICENSE-2.0]",
    ),
    LicenseTemplate("gpl-2.0", "[GNU General Public License, version 2]"),
    LicenseTemplate("gpl-3.0", "[GNU General Public License, version 3]"),
    LicenseTemplate(
        "gpl-2.0",
        "you can redistribute it and/or modify it under the terms of the [GNU General Public License] as published "
        "by the Free Software Foundation; either [version 2] of the License",
    ),
    LicenseTemplate(
        "gpl-3.0",
        "you can redistribute it and/or modify it under the terms of the [GNU General Public License] as published "
        "by the Free Software Foundation, either [version 3] of the License",
    ),
    LicenseTemplate("lgpl", "[Lesser General Public License]"),
    LicenseTemplate("lgpl", "[Library General Public License]"),
    LicenseTemplate("agpl", "[Affero General Public License]"),
    LicenseTemplate("gfdl", "[GNU Free Documentation License]"),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
    ),
    LicenseTemplate(
        "bsd-3-clause",
        "nor the names of its contributors may be used to [endorse or promote products] derived from this software "
        "without specific [prior written permission]",
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] "
        "is hereby granted",
    ),
    LicenseTemplate(
        "zlib",
        "Permission is [granted to anyone] to use this software for any purpose, including commercial applications, "
        "and to alter it and [redistribute it freely]",
    ),
    LicenseTemplate("mpl", "[Mozilla Public License]"),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]",
    ),
    LicenseTemplate("epl", "[Eclipse Public License]"),
    LicenseTemplate(
        "bsl-1.0", "Distributed under the [Boost Software License], Version 1.0"
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    LicenseTemplate("cc0", "[CC0 1.0]"),
    LicenseTemplate("cc-by", "[CC BY 4.0]"),
    LicenseTemplate("cc-by", "[Creative Commons Attribution 4.0]"),
    LicenseTemplate("cc-by-sa", "[CC BY-SA]"),
    LicenseTemplate("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    LicenseTemplate("cc-by-nc", "[CC BY-NC]"),
    LicenseTemplate("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    LicenseTemplate("cc-by-nd", "[CC BY-ND]"),
    LicenseTemplate("cc-by-nd", "[Creative Commons Attribution-NoDerivatives]"),
    LicenseTemplate("all-rights-reserved", "[All rights reserved]"),
)

DEFAULT_TEMPLATES = BASE_TEMPLATES + NOTICE_TEMPLATES

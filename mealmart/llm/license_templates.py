"""Default notice templates for license scanning."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice with required key phrases in braces. The first phrase anchors the match."""

    label: str
    text: str
    is_base: bool = False


# Short phrases that identify a license family regardless of context.
BASE_PHRASES = (
    LicenseTemplate("cc-by", "{cc by}", is_base=True),
    LicenseTemplate("gpl", "{general public license}", is_base=True),
    LicenseTemplate("reserved", "{all rights reserved}", is_base=True),
)

# Names and standard notices of common public licenses, with labels based on SPDX identifiers.
NOTICES = (
    LicenseTemplate("agpl", "GNU {Affero General Public License}"),
    LicenseTemplate("apache-2.0", "the {Apache License}, Version {2.0}"),
    LicenseTemplate("apache-2.0", "{SPDX-License-Identifier: Apache-2.0}"),
    LicenseTemplate("apache-2.0", "{apache.org/licenses/LICENSE-2.0}"),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification,"
        " {are permitted} provided that the following conditions are met",
    ),
    LicenseTemplate("bsd", "{SPDX-License-Identifier: BSD}"),
    LicenseTemplate("bsl-1.0", "the {Boost Software License}, Version {1.0}"),
    LicenseTemplate("cc-by", "{Creative Commons Attribution}"),
    LicenseTemplate("cc-by", "{creativecommons.org/licenses/by}"),
    LicenseTemplate("cc-by-nc", "{CC BY-NC}"),
    LicenseTemplate("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    LicenseTemplate("cc-by-nc", "{creativecommons.org/licenses/by-nc}"),
    LicenseTemplate("cc-by-nc-nd", "{CC BY-NC-ND}"),
    LicenseTemplate("cc-by-nc-sa", "{CC BY-NC-SA}"),
    LicenseTemplate("cc-by-nd", "{CC BY-ND}"),
    LicenseTemplate("cc-by-sa", "{CC BY-SA}"),
    LicenseTemplate("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    LicenseTemplate("cc0-1.0", "{CC0 1.0}"),
    LicenseTemplate("epl", "the {Eclipse Public License}"),
    LicenseTemplate("gfdl", "GNU {Free Documentation License}"),
    LicenseTemplate("gpl-2.0", "the {GNU General Public License}, {version 2}"),
    LicenseTemplate(
        "gpl-2.0",
        "under the terms of the {GNU General Public License} as published by the Free Software"
        " Foundation; either {version 2} of the License",
    ),
    LicenseTemplate("gpl-2.0", "{SPDX-License-Identifier: GPL-2.0}"),
    LicenseTemplate("gpl-3.0", "the {GNU General Public License}, {version 3}"),
    LicenseTemplate(
        "gpl-3.0",
        "under the terms of the {GNU General Public License} as published by the Free Software"
        " Foundation, either {version 3} of the License",
    ),
    LicenseTemplate("gpl-3.0", "{SPDX-License-Identifier: GPL-3.0}"),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose"
        " {with or without fee} is hereby granted",
    ),
    LicenseTemplate("lgpl", "GNU {Lesser General Public License}"),
    LicenseTemplate("mit", "{MIT License}"),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " {without restriction}",
    ),
    LicenseTemplate("mit", "{SPDX-License-Identifier: MIT}"),
    LicenseTemplate("mpl-2.0", "the {Mozilla Public License}, v. {2.0}"),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
)

TEMPLATES = BASE_PHRASES + NOTICES

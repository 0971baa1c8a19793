"""Licence families, with their aliases and excerpts from their standard public notices."""

from __future__ import annotations

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A licence family's aliases, SPDX identifiers and standard notice wording.

    `reservations` are phrases such as "All rights reserved". They also appear in the headers of
    open licences, so they only count when no other licence is stated.
    """

    names: tuple[str, ...]
    identifiers: tuple[str, ...]
    wording: tuple[str, ...] = ()
    reservations: tuple[str, ...] = ()

    def templates(self) -> list[str]:
        """Return this family's templates. A paragraph must contain one to count as a notice."""
        grants = (f"{prefix} {self.names[0]}" for prefix in _GRANT_PREFIXES)
        return [*self.wording, *grants, *self.reservations]


# The word "licensed" in a template matches any of these verbs.
GRANTING_VERBS = tuple(
    "licensed relicensed released distributed available published provided offered shared".split()
)

_GRANT_PREFIXES = (
    "licensed under the",
    "licensed to you under the",
    "licenses this file to you under the",
    "under the terms of the",
    "under the terms and conditions of the",
    "under the terms of version 2 of the",
    "under the terms of version 3 of the",
    "subject to the terms of the",
    "file are subject to the",
    "code is governed by the",
    "License:",
    "SPDX-License-Identifier:",
)

FAMILIES = {
    "mit": LicenseFamily(
        ("MIT License", "MIT", "Expat License"),
        ("MIT", "MIT-0"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the Software '
            "without restriction",
            "The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software.",
        ),
    ),
    "apache": LicenseFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache 2.0",
            "Apache Software License",
        ),
        ("Apache-2.0", "Apache-1.1"),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
            "file except in compliance with the License.",
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor "
            "license agreements.",
            "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, "
            "no-charge, royalty-free, irrevocable copyright license to reproduce, prepare "
            "Derivative Works of, publicly display, publicly perform, sublicense, and distribute",
        ),
    ),
    "bsd": LicenseFamily(
        (
            "BSD License",
            "BSD 3-Clause License",
            "BSD 2-Clause License",
            "BSD-style license",
        ),
        ("BSD-3-Clause", "BSD-2-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer.",
        ),
    ),
    "isc": LicenseFamily(
        ("ISC License",),
        ("ISC",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted",
        ),
    ),
    "mpl": LicenseFamily(
        ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL"),
        ("MPL-2.0", "MPL-1.1"),
        (
            "If a copy of the MPL was not distributed with this file, You can obtain one at",
        ),
    ),
    "gpl": LicenseFamily(
        ("GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3"),
        ("GPL-2.0-only", "GPL-3.0-only", "GPL-3.0-or-later"),
        (
            "You should have received a copy of the GNU General Public License along with",
        ),
    ),
    "lgpl": LicenseFamily(
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "LGPL",
        ),
        ("LGPL-2.1-only", "LGPL-3.0-or-later"),
        (
            "You should have received a copy of the GNU Lesser General Public License along with",
            "This version of the GNU Lesser General Public License incorporates the terms and "
            "conditions of version 3 of the GNU General Public License",
        ),
    ),
    "agpl": LicenseFamily(
        ("GNU Affero General Public License", "GNU AGPL", "AGPL", "AGPLv3"),
        ("AGPL-3.0-only", "AGPL-3.0-or-later"),
        (
            "You should have received a copy of the GNU Affero General Public License along with",
        ),
    ),
    "cc-by": LicenseFamily(
        (
            "CC BY 4.0",
            "CC BY 3.0",
            "CC BY 2.0",
            "CC BY license",
            "Creative Commons Attribution",
        ),
        ("CC-BY-4.0", "CC-BY-3.0"),
    ),
    "cc-by-sa": LicenseFamily(
        (
            "CC BY-SA",
            "Creative Commons Attribution-ShareAlike",
            "Creative Commons Attribution-Share Alike",
        ),
        ("CC-BY-SA-4.0", "CC-BY-SA-3.0"),
    ),
    "cc-by-nd": LicenseFamily(
        (
            "CC BY-ND",
            "Creative Commons Attribution-NoDerivatives",
            "Creative Commons Attribution-NoDerivs",
        ),
        ("CC-BY-ND-4.0",),
    ),
    "cc-by-nc": LicenseFamily(
        (
            "CC BY-NC",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
            "Creative Commons Attribution-NonCommercial",
            "Creative Commons Attribution-NonCommercial-ShareAlike",
            "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ),
        ("CC-BY-NC-4.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-ND-4.0"),
    ),
    "public-domain": LicenseFamily(
        ("CC0", "Creative Commons Zero", "Unlicense"),
        ("CC0-1.0", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is in the public domain.",
            "dedicated to the public domain",
            "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, "
            "abandons, and surrenders all of Affirmer's Copyright and Related Rights",
        ),
    ),
    "proprietary": LicenseFamily(
        ("proprietary license", "commercial license"),
        (),
        (
            "No part of this publication may be reproduced or transmitted in any form or by any "
            "means without the prior written permission of the publisher.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        ),
        (
            "All rights reserved.",
            "Todos los derechos reservados.",
            "Tous droits réservés.",
            "Alle Rechte vorbehalten.",
        ),
    ),
}

"""License family templates: common names and passages from the standard license texts."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseFamily:
    """Templates that identify a family: ``names`` within any of ``PHRASES``, or ``passages`` on their own."""

    names: tuple[str, ...]
    passages: tuple[str, ...] = ()


# Common license notice formats, with a placeholder for the license name.
PHRASES = (
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "Published under a {} licence",
    "Distributed under the terms of the {}",
    "This work is licensed under the {}",
    "This work is licensed under a {} International License",
    "Text is available under the {}; additional terms may apply",
    "Use of this source code is governed by the {} that can be found in the LICENSE file",
)

# Version suffixes that can follow a license name without changing its family.
VERSIONS = (
    "",
    "",
    "2.0",
    "3.0",
    "4.0",
    "v2",
    "v3",
    "version 2.0",
    "version 2.1",
    "version 3",
    "3.0 or later",
)

FAMILIES = {
    "MIT": LicenseFamily(
        (
            "MIT License",
            "MIT Licence",
            "Expat License",
            "License: MIT",
            "SPDX-License-Identifier: MIT",
        ),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction',
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
        ),
    ),
    "Apache": LicenseFamily(
        ("Apache License", "Apache Licence", "Apache Software License", "Apache-2.0"),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License.",
            "See the License for the specific language governing permissions and limitations under the License.",
        ),
    ),
    "BSD": LicenseFamily(
        (
            "BSD License",
            "BSD Licence",
            "BSD-style license",
            "BSD-2-Clause",
            "BSD-3-Clause",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and "
            "the following disclaimer.",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC License", "SPDX-License-Identifier: ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "EPL": LicenseFamily(("Eclipse Public License", "EPL-2.0")),
    "GPL": LicenseFamily(
        (
            "GNU General Public License",
            "GNU GPL",
            "GPL-2.0",
            "GPL-3.0",
            "GPLv2",
            "GPLv3",
        ),
        (
            "you can redistribute it and/or modify it under the terms of the GNU General Public License",
        ),
    ),
    "LGPL": LicenseFamily(
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
            "LGPL-2.1",
            "LGPL-3.0",
        ),
        (
            "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        ),
    ),
    "AGPL": LicenseFamily(
        ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"),
        (
            "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        ),
    ),
    "CC-BY": LicenseFamily(("CC BY", "Creative Commons Attribution")),
    "CC-BY-SA": LicenseFamily(("CC BY-SA", "Creative Commons Attribution-ShareAlike")),
    "CC-BY-ND": LicenseFamily(
        ("CC BY-ND", "Creative Commons Attribution-NoDerivatives")
    ),
    "CC-BY-NC": LicenseFamily(
        (
            "CC BY-NC",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
            "Creative Commons Attribution-NonCommercial",
            "Creative Commons Attribution-NonCommercial-ShareAlike",
            "Creative Commons Attribution-NonCommercial-NoDerivatives",
        )
    ),
    "public-domain": LicenseFamily(
        ("CC0", "CC0 1.0 Universal", "Unlicense", "Public Domain Dedication"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
        ),
    ),
    "proprietary": LicenseFamily(
        (),
        (
            "All rights reserved.",
            "Proprietary and confidential.",
            "No part of this publication may be reproduced, distributed or transmitted in any form or by any means "
            "without prior written permission",
        ),
    ),
}

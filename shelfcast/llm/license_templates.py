"""Default notice templates for the license scanner."""

# Standard notices and key clauses of common licenses, keyed by SPDX identifier.
_NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Distributed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Apache License, Version 2.0, January 2004",
        "www.apache.org/licenses/LICENSE-2.0",
    ),
    "GPL-2.0": (
        "GNU General Public License, version 2",
        "under the terms of the GNU General Public License as published by the Free Software"
        " Foundation; either version 2 of the License",
    ),
    "GPL-3.0": (
        "GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software"
        " Foundation, either version 3 of the License",
    ),
    "LGPL-2.1": (
        "GNU Lesser General Public License, version 2.1",
        "under the terms of the GNU Lesser General Public License as published by the Free"
        " Software Foundation; either version 2.1 of the License",
    ),
    "AGPL-3.0": (
        "GNU Affero General Public License, version 3",
        "under the terms of the GNU Affero General Public License as published by the Free"
        " Software Foundation, either version 3 of the License",
    ),
    "MPL-2.0": ("subject to the terms of the Mozilla Public License, v. 2.0",),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "BSD-3-Clause": (
        "nor the names of its contributors may be used to endorse or promote products derived from"
        " this software without specific prior written permission",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
}

TEMPLATES: tuple[tuple[str, str], ...] = (
    *(
        (license_id, notice)
        for license_id, notices in _NOTICES.items()
        for notice in notices
    ),
    *(
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in _NOTICES
    ),
    ("All-Rights-Reserved", "All rights reserved."),
)

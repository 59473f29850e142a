"""Text templates for detecting common licenses."""

# The file header notice recommended by the GNU licenses.
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {name} as published by the Free Software Foundation, either version {version} of the "
    "License, or (at your option) any later version. This program is distributed in the hope that "
    "it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."
)

# The conditions shared by the BSD licenses, and the extra clause that identifies BSD-3-Clause.
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)


def _name_templates(*names: str) -> tuple[str, ...]:
    """Build the one-line "Licensed/Released under the ..." statements for each license name."""
    return tuple(
        f"{verb} under the {name}"
        for name in names
        for verb in ("Licensed", "Released")
    )


def _gnu_templates(name: str, version: str) -> tuple[str, ...]:
    return *_name_templates(f"{name}, version {version}"), _GNU_NOTICE.format(
        name=name, version=version
    )


def _creative_commons_templates(code: str, name: str) -> tuple[str, ...]:
    return _name_templates(
        f"CC {code} 4.0", f"Creative Commons {name} 4.0 International License"
    )


# Maps each SPDX identifier to statements naming the license and to its standard notice or grant.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": _gnu_templates("GNU Affero General Public License", "3"),
    "Apache-2.0": (
        *_name_templates("Apache License, Version 2.0"),
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License. Unless "
        "required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ),
    "BSD-2-Clause": (*_name_templates("BSD 2-Clause License"), _BSD_CONDITIONS),
    "BSD-3-Clause": (
        *_name_templates("BSD 3-Clause License"),
        f"{_BSD_CONDITIONS} {_BSD_THIRD_CLAUSE}",
    ),
    "CC-BY-4.0": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": _name_templates("CC0 1.0 Universal Public Domain Dedication"),
    "GPL-2.0": _gnu_templates("GNU General Public License", "2"),
    "GPL-3.0": _gnu_templates("GNU General Public License", "3"),
    "ISC": (
        *_name_templates("ISC License"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    "LGPL-2.1": _gnu_templates("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu_templates("GNU Lesser General Public License", "3"),
    "LicenseRef-Proprietary": (
        "All rights reserved.",
        "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential.",
    ),
    "MIT": (
        *_name_templates("MIT License"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    "MPL-2.0": (
        *_name_templates("Mozilla Public License, version 2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software, either in source "
        "code form or as a compiled binary, for any purpose, commercial or non-commercial.",
    ),
}

# English stop words, which do not help identify a license.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with"
).split()

"""Text templates for common licences: short notices, file headers and opening paragraphs.

Keys are SPDX identifiers. A licence file matches if its full text, or any paragraph, is similar to
one of these templates.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and
fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential
damages (including, but not limited to, procurement of substitute goods or services; loss of use,
data, or profits; or business interruption) however caused and on any theory of liability, whether
in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of
the use of this software, even if advised of the possibility of such damage.
"""
_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at
"""


def _gnu_templates(name: str, version: str, date: str) -> list[str]:
    return [
        f"This work is licensed under the GNU {name} Public License, version {version}.",
        f"GNU {name} Public License, Version {version}, {date}",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        f" the GNU {name} Public License as published by the Free Software Foundation, either"
        f" version {version} of the License, or (at your option) any later version.",
    ]


def _creative_commons_templates(abbreviation: str, name: str) -> list[str]:
    return [
        f"Licensed under CC {abbreviation} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
    ]


ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

TEMPLATES = {
    "AGPL-3.0": _gnu_templates("Affero General", "3", "19 November 2007"),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Apache License, Version 2.0, January 2004",
        _APACHE_HEADER,
    ],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
        _BSD_CONDITIONS + _BSD_DISCLAIMER,
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    ],
    "CC-BY-4.0": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-SA-4.0": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "GPL-2.0": _gnu_templates("General", "2", "June 1991"),
    "GPL-3.0": _gnu_templates("General", "3", "29 June 2007"),
    "ISC": ["Licensed under the ISC License.", _ISC_GRANT],
    "LGPL-2.1": _gnu_templates("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": _gnu_templates("Lesser General", "3", "29 June 2007"),
    "MIT": [
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        _MIT_GRANT,
    ],
    "MPL-2.0": ["Mozilla Public License Version 2.0", _MOZILLA_HEADER],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    ALL_RIGHTS_RESERVED: ["All rights reserved."],
}

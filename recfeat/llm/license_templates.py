"""Text templates for common licences by SPDX identifier: titles, notices and short permission grants."""

# Fallback that applies only when a file matches no other licence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_NO_ENDORSEMENT = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """
This software is provided by the copyright holders and contributors "as is" and any express or implied warranties,
including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are
disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental,
special, exemplary, or consequential damages."""
_APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at. Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY
KIND, either express or implied. See the License for the specific language governing permissions and limitations
under the License."""
_MPL_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at."""
_GNU_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""

# Name, version and date of the GNU licences, and the conditions of the Creative Commons licences.
_GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
}
_CREATIVE_COMMONS_CONDITIONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

_LICENSE_TEXTS = {
    "Apache-2.0": [
        "Apache License Version 2.0, January 2004",
        "Licensed under the Apache License, Version 2.0",
        _APACHE_NOTICE,
    ],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License",
        _BSD_GRANT + _BSD_DISCLAIMER,
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License",
        _BSD_GRANT + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    ],
    "CC0-1.0": ["CC0 1.0 Universal", "Dedicated to the public domain under CC0 1.0"],
    "ISC": ["Licensed under the ISC License", _ISC_GRANT],
    "MIT": ["Licensed under the MIT License", _MIT_GRANT],
    "MPL-2.0": ["Mozilla Public License Version 2.0", _MPL_NOTICE],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    **{
        identifier: [
            f"{name} Version {version}, {date}",
            f"Licensed under the {name}, version {version}",
            _GNU_NOTICE.format(name=name, version=version),
        ]
        for identifier, (name, version, date) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{code}-4.0": [
            f"Licensed under CC {code} 4.0",
            f"This work is licensed under a Creative Commons {conditions} 4.0 International License",
        ]
        for code, conditions in _CREATIVE_COMMONS_CONDITIONS.items()
    },
}

TEMPLATES = (
    *(
        (identifier, text)
        for identifier, texts in _LICENSE_TEXTS.items()
        for text in texts
    ),
    *(
        (identifier, f"SPDX-License-Identifier: {identifier}")
        for identifier in _LICENSE_TEXTS
    ),
    (ALL_RIGHTS_RESERVED, "All rights reserved"),
)

"""License text templates and common one-line notices, labelled with their SPDX identifiers."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the
Free Software Foundation, either version {version} of the License, or (at your option) any later version."""

_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU_LICENSES = (
    ("GPL", "GNU General Public License", "2.0"),
    ("GPL", "GNU General Public License", "3.0"),
    ("LGPL", "GNU Lesser General Public License", "2.1"),
    ("LGPL", "GNU Lesser General Public License", "3.0"),
    ("AGPL", "GNU Affero General Public License", "3.0"),
)

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_TEXT_TEMPLATES = (
    ("MIT", _MIT),
    ("MIT", "under the MIT License"),
    ("ISC", _ISC),
    ("ISC", "under the ISC License"),
    ("BSD-2-Clause", _BSD),
    ("BSD-2-Clause", "under the BSD 2-Clause License"),
    ("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    ("BSD-3-Clause", "under the BSD 3-Clause License"),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("MPL-2.0", _MOZILLA),
    ("Unlicense", _UNLICENSE),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    *(
        template
        for short_name, name, version in _GNU_LICENSES
        for template in (
            (
                f"{short_name}-{version}-or-later",
                _GNU.format(name=name, version=version),
            ),
            (
                f"{short_name}-{version}-or-later",
                f"under the {name}, version {version} or later",
            ),
            (f"{short_name}-{version}-only", f"under the {name}, version {version}"),
        )
    ),
    *(
        (f"CC-{terms}-{version}", notice)
        for terms, name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for notice in (
            f"under CC {terms} {version}",
            f"Creative Commons {name} {version}",
        )
    ),
)

_SPDX_TEMPLATES = tuple(
    (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
    for spdx_id in dict(_TEXT_TEMPLATES)
)

TEMPLATES: tuple[tuple[str, str], ...] = _TEXT_TEMPLATES + _SPDX_TEMPLATES

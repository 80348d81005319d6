"""Default templates for license detection, keyed by SPDX identifier.

Templates cover a license's common one-line notices, the title of its full text, and the standard
header or text that its steward publishes for use in source files.
"""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: 1. Redistributions
    of source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""
_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor
    the names of its contributors may be used to endorse or promote products derived from this
    software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
    ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
    MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
    COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
    EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
    GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND
    ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE
    OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""


def _bsd_templates(num_clauses: int, conditions: str) -> tuple[str, ...]:
    title = f"BSD {num_clauses}-Clause License"
    return (
        f"Licensed under the {title}.",
        title,
        conditions,
        f"{conditions}\n{_BSD_DISCLAIMER}",
    )


def _gnu_templates(
    variant: str, version: str, date: str, software_type: str = "program"
) -> tuple[str, ...]:
    return (
        f"Licensed under the GNU {variant} Public License, version {version}.",
        f"GNU {variant} Public License Version {version}, {date}",
        f"""This {software_type} is free software; you can redistribute it and/or modify it under the terms
        of the GNU {variant} Public License as published by the Free Software Foundation; either
        version {version} of the License, or (at your option) any later version.""",
    )


TEMPLATES = {
    "MIT": (
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
        EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS
        FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
        HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
        CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE
        USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    ),
    "BSD-2-Clause": _bsd_templates(2, _BSD_CONDITIONS),
    "BSD-3-Clause": _bsd_templates(3, f"{_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT}"),
    "ISC": (
        "Licensed under the ISC License.",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL
        WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
        AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
        CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
        WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
        CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "GPL-1.0": _gnu_templates("General", "1", "February 1989"),
    "GPL-2.0": _gnu_templates("General", "2", "June 1991"),
    "GPL-3.0": _gnu_templates("General", "3", "29 June 2007"),
    "AGPL-3.0": _gnu_templates("Affero General", "3", "19 November 2007"),
    "LGPL-2.0": _gnu_templates("Library General", "2", "June 1991", "library"),
    "LGPL-2.1": _gnu_templates("Lesser General", "2.1", "February 1999", "library"),
    "LGPL-3.0": _gnu_templates("Lesser General", "3", "29 June 2007", "library"),
    "GFDL-1.2": ("GNU Free Documentation License Version 1.2, November 2002",),
    "GFDL-1.3": ("GNU Free Documentation License Version 1.3, 3 November 2008",),
    "PSF-2.0": ("Python Software Foundation License Version 2",),
    "MPL-1.1": ("Mozilla Public License Version 1.1",),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "Mozilla Public License Version 2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "Licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC0-1.0": (
        "Dedicated to the public domain under CC0 1.0 Universal.",
        "Creative Commons Legal Code CC0 1.0 Universal",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "LicenseRef-Reserved": ("All rights reserved.",),
}
# Many open licenses also start with "All rights reserved", so it applies only if no other matches.
FALLBACK_LICENSE = "LicenseRef-Reserved"

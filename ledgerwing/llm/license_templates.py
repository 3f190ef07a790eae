"""Text templates for common public license notices, keyed by SPDX identifier."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text variant. Braces mark distinguishing words that are all required to match."""

    license: str
    text: str


ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# License names as they appear after "licensed under" in a notice.
_LICENSE_NAMES = {
    "MIT": ["the {MIT} License"],
    "ISC": ["the {ISC} License"],
    "Apache-2.0": ["the {Apache} License, Version {2.0}", "the {Apache 2.0} License"],
    "BSD-2-Clause": ["the {BSD 2}-Clause License"],
    "BSD-3-Clause": ["the {BSD 3}-Clause License"],
    "MPL-2.0": ["the {Mozilla} Public License, Version {2.0}"],
    "CC0-1.0": ["{CC0} 1.0"],
}
_GNU_LICENSES = {
    "GPL-2.0": ("{GNU General} Public License", "2"),
    "GPL-3.0": ("{GNU General} Public License", "3"),
    "LGPL-2.1": ("{GNU Lesser} General Public License", "2.1"),
    "LGPL-3.0": ("{GNU Lesser} General Public License", "3"),
    "AGPL-3.0": ("{GNU Affero} General Public License", "3"),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = "BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"

# Grant clauses of licenses that are usually quoted in full, and standard license headers.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, {sublicense}, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without {fee} is hereby granted, provided that the above copyright notice and this
permission notice appear in all copies."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
{permitted} provided that the following conditions are met: Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """{Neither} the name of the copyright holder nor the names of its contributors
may be used to {endorse} or promote products derived from this software without specific prior
written permission."""
_UNLICENSE_GRANT = (
    """This is free and {unencumbered} software released into the public domain."""
)
_MPL_HEADER = """This Source Code Form is subject to the terms of the {Mozilla} Public License,
v. {2.0}."""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the %s as published by the Free Software Foundation, either version {%s} of the License"""


def standard_templates() -> list[LicenseTemplate]:
    """Return notice, tag, header and grant templates for common software and content licenses."""
    names = dict(_LICENSE_NAMES)
    for license_id, (name, version) in _GNU_LICENSES.items():
        short_name = license_id.split("-")[0]
        names[license_id] = [
            f"the {variant} version {{{version}}}"
            for variant in (name, f"{{{short_name}}}")
        ]
    for terms in _CC_LICENSES:
        full_name = "-".join(_CC_TERMS[term] for term in terms.split("-"))
        for version in ("3.0", "4.0"):
            names[f"CC-{terms}-{version}"] = [
                f"{{CC {terms} {version}}}",
                f"a Creative Commons {{{full_name} {version}}} License",
            ]
    return [
        *(
            LicenseTemplate(key, f"licensed {{under}} {name}")
            for key in names
            for name in names[key]
        ),
        *(LicenseTemplate(key, f"{{SPDX-License-Identifier: {key}}}") for key in names),
        *(
            LicenseTemplate(key, _GNU_HEADER % parts)
            for key, parts in _GNU_LICENSES.items()
        ),
        LicenseTemplate("MIT", _MIT_GRANT),
        LicenseTemplate("ISC", _ISC_GRANT),
        LicenseTemplate("BSD-2-Clause", _BSD_GRANT),
        LicenseTemplate("BSD-3-Clause", f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE}"),
        LicenseTemplate("Unlicense", _UNLICENSE_GRANT),
        LicenseTemplate("MPL-2.0", _MPL_HEADER),
        LicenseTemplate(ALL_RIGHTS_RESERVED, "{All rights reserved}"),
    ]

"""What licenses are recognized by: their standard texts, usual headers and short notices.

A license, named by its SPDX identifier, is stated in one of several ways; a way is a list of passages
that must all be there.  Passages that tell close relatives apart (a version, one more condition)
stand by themselves.  Punctuation and case don't matter; a passage has at least five words.
"""

_GPL = "under the terms of the GNU {}General Public License as published by the Free Software Foundation"
_CC = "Creative Commons {} 4.0 International"
_BSD_OPENING = ("Redistribution and use in source and binary forms, with or without modification, "
                "are permitted provided that the following conditions are met")
_BSD_CONDITIONS = _BSD_OPENING + """:
Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""


def _gnu(kind: str, version: str, heading: str) -> list[list[str]]:
    """The notice in source files, the mention of a version, and the heading of the full text."""
    spoken = f"GNU {kind}General Public License"
    return [[_GPL.format(kind), f"version {version} of the License"],
            [f"under the {spoken}", f"{spoken}, version {version}"],
            [heading, f"{spoken} version"]]


LICENSES: dict[str, list[list[str]]] = {
    "AGPL-3.0": _gnu("Affero ", "3", "GNU Affero General Public License Version 3, 19 November 2007"),
    "Apache-2.0": [["Licensed under the Apache License, Version 2.0"],
                   ["Apache License Version 2.0, January 2004"]],
    "BSD": [[_BSD_OPENING]],
    "BSD-2-Clause": [[_BSD_CONDITIONS]],
    "BSD-3-Clause": [[_BSD_CONDITIONS, "nor the names of its contributors may be used to endorse or promote "
                                       "products derived from this software without specific prior written permission"]],
    "BSL-1.0": [["Distributed under the Boost Software License, Version 1.0"],
                ["Boost Software License - Version 1.0 - August 17th, 2003"]],
    "CC-BY-4.0": [["Licensed under CC BY 4.0"], [_CC.format("Attribution")]],
    "CC-BY-NC-4.0": [["Licensed under CC BY-NC 4.0"], [_CC.format("Attribution-NonCommercial")]],
    "CC-BY-SA-4.0": [["Licensed under CC BY-SA 4.0"], [_CC.format("Attribution-ShareAlike")]],
    "GPL-2.0": _gnu("", "2", "GNU General Public License Version 2, June 1991"),
    "GPL-3.0": _gnu("", "3", "GNU General Public License Version 3, 29 June 2007"),
    "ISC": [["""Permission to use, copy, modify, and/or distribute this software for any purpose with or without
                fee is hereby granted, provided that the above copyright notice and this permission notice appear
                in all copies."""]],
    "LGPL-2.1": _gnu("Lesser ", "2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    "LGPL-3.0": _gnu("Lesser ", "3", "GNU Lesser General Public License Version 3, 29 June 2007"),
    "MIT": [["Released under the MIT License"], ["Licensed under the MIT License"],
            ["""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
                associated documentation files (the "Software"), to deal in the Software without restriction,
                including without limitation the rights to use, copy, modify, merge, publish, distribute,
                sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
                furnished to do so, subject to the following conditions: The above copyright notice and this
                permission notice shall be included in all copies or substantial portions of the Software."""]],
    "MPL-2.0": [["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
                ["Mozilla Public License, Version 2.0"]],
    "Unlicense": [["This is free and unencumbered software released into the public domain"]],
    "Zlib": [["""Permission is granted to anyone to use this software for any purpose, including commercial
                 applications, and to alter it and redistribute it freely, subject to the following
                 restrictions"""]],
}

# Licenses whose text is part of another's: only the fullest one found is reported.
CONTAINED_IN = {"BSD": ["BSD-2-Clause", "BSD-3-Clause"], "BSD-2-Clause": ["BSD-3-Clause"]}

"""Notices by which works state their licence, for the licence scan.

Identifiers are those of the SPDX list.
"""

#: Names under which a licence is mentioned.
NAMES = {
    "MIT": ("MIT License", "MIT", "Expat License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License v2.0",
                "MPL 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License", "2-clause BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License", "Modified BSD License", "3-clause BSD License"),
    "ISC": ("ISC License", "ISC"),
    "Zlib": ("zlib License",),
    "Unlicense": ("Unlicense",),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0", "Boost Software License"),
    "EPL-1.0": ("Eclipse Public License, version 1.0", "Eclipse Public License v1.0", "Eclipse Public License 1.0"),
    "EPL-2.0": ("Eclipse Public License, version 2.0", "Eclipse Public License v2.0", "Eclipse Public License 2.0"),
    "CC0-1.0": ("CC0 1.0", "CC0", "Creative Commons Zero v1.0", "CC0 1.0 Universal"),
}

#: The GNU licences: short name, what stands before General Public License, and versions.
GNU = (("GPL", "", ("2", "3")), ("LGPL", "Lesser ", ("2.1", "3")), ("AGPL", "Affero ", ("3",)))
for short, kind, versions in GNU:
    for version in versions:
        NAMES[f"{short}-{version if '.' in version else version + '.0'}"] = tuple(
            name for v in dict.fromkeys((version, version if "." in version else f"{version}.0"))
            for name in (*(f"GNU {kind}General Public License{sign}{v}" for sign in (", version ", " v", " ")),
                         f"GNU {short} v{v}", f"GNU {short} {v}", f"{short}v{v}", f"{short} v{v}", f"{short} {v}"))

#: Parts of the Creative Commons licences, in the order in which they are named.
CREATIVE_COMMONS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
for parts in (("BY",), ("BY", "SA"), ("BY", "NC"), ("BY", "ND"), ("BY", "NC", "SA"), ("BY", "NC", "ND")):
    for version in ("2.0", "2.5", "3.0", "4.0"):
        short, full = "-".join(parts), "-".join(CREATIVE_COMMONS[part] for part in parts)
        NAMES[f"CC-{short}-{version}"] = (
            f"CC {short} {version}", f"CC-{short} {version}",
            *(f"Creative Commons {full} {version}{where}{end}"
              for where in ("", " Generic", " Unported", " International") for end in ("", " License")))

#: Ends of sentences that mention a licence by name; other words may stand before them.
MENTIONS = tuple(f"{how} under {the}{{name}}"
                 for how in ("licensed", "released", "distributed", "available", "published", "provided", "offered")
                 for the in ("", "the ", "a ", "an ", "the terms of the ", "the terms of ",
                             "the terms and conditions of the "))

#: Words that start a remark after the licence's name.
REMARKS = ("see", "which", "as", "found", "and", "or", "with", "for", "by", "in", "unless", "that", "license")

#: Lines that hold nothing but a licence's name or identifier.
LINES = ("{name}", "The {name}", "License {name}", "License type {name}", "License the {name}")

#: Stands for the name of a holder in a notice.
HOLDER = "{holder}"

#: Forms of the sentence that tells the three-clause from the two-clause BSD licence.
NO_ENDORSEMENT = tuple(
    f"{who} may {be}used to endorse or promote products derived from this software without {how}permission"
    for who, be in (*((f"Neither the {name} of {HOLDER} nor the names of {its}contributors", "be ")
                      for name in ("name", "names") for its in ("its ", "their ", "his ", "her ", "the ", "any ", "")),
                    (f"The name of {HOLDER}", "not be "), (f"The names of {HOLDER}", "not be "))
    for how in ("specific prior written ", "specific, prior written ", "specific written ", "prior written "))

#: Longer notices, each a sequence of sentences.
NOTICES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
        and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions: The above copyright notice and this permission notice shall be
        included in all copies or substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in
        all copies.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code must retain
        the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
        binary form must reproduce the above copyright notice, this list of conditions and the following
        disclaimer in the documentation and/or other materials provided with the distribution.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code must retain
        the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
        binary form must reproduce the above copyright notice, this list of conditions and the following
        disclaimer in the documentation and/or other materials provided with the distribution. Neither the
        name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
        of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
        as a compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
    "Zlib": """Permission is granted to anyone to use this software for any purpose, including commercial
        applications, and to alter it and redistribute it freely, subject to the following restrictions:""",
}

#: Notices that are one sentence, whatever stands between its parts.
SENTENCES = {
    f"{short}-{version if '.' in version else version + '.0'}-{extent}":
        "free software; you can redistribute it and/or modify it under the terms of the GNU "
        f"{kind}General Public License as published by the Free Software Foundation; {which.format(version)}"
    for short, kind, versions in GNU for version in versions
    for extent, which in (("only", "version {} of the License"),
                          ("or-later", "either version {} of the License, or (at your option) any later version"))
}

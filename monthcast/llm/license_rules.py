"""Signatures of licences, in the order in which they are tried at a place.

Each line is ``label: pattern``. Patterns are regular expressions over lower-case
words with one space between them. Each starts with a plain word, its keyword, which
is rare enough to pass few other texts: so sentences are quoted from that word on.
``@2.0`` stands for a version as people write it: ``2``, ``2 0``, ``v2``, ``version 2 0``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

#: Sentences of the licences themselves or of their notices.
WORDING = """
mit: permission is hereby granted free of charge to any person obtaining a copy of this software
ncsa: permission is hereby granted free of charge to any person obtaining a copy of the software and associated documentation files
boost-1: permission is hereby granted free of charge to any person or organization obtaining a copy of the software
ofl-1.1: permission is hereby granted free of charge to any person obtaining a copy of the font software
unicode: permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
isc: permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee
0bsd: permission to use copy modify and(?: or)? distribute this software for any purpose is hereby granted
postgresql: permission to use copy modify and distribute this software and its documentation for any purpose without fee
hpnd: permission to use copy modify and distribute this software and its documentation for any purpose
fdl: permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation
zlib: permission is granted to anyone to use this software for any purpose including commercial applications
zlib: plainly marked as such and must not be misrepresented as being the original software
bsd: redistribution and use in source and binary forms with or without modification are permitted
bsd: redistributions of source code must retain the above copyright notice
bsd: redistributions in binary form must reproduce the above copyright notice
bsd-3: endorse or promote products derived from this software without specific prior written permission
bsd-4: advertising materials mentioning features or use of this software must display
apache-2: applicable law or agreed to in writing software distributed under the license is distributed
apache-2: compliance with the license you may obtain a copy of the license at
agpl: redistribute it and or modify it under the terms of the gnu affero general public
lgpl: redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public
gpl: redistribute it and or modify it under the terms of the gnu general public
gpl: merchantability or fitness for a particular purpose see the gnu general public
lgpl: merchantability or fitness for a particular purpose see the gnu (?:lesser|library) general public
agpl: merchantability or fitness for a particular purpose see the gnu affero general public
gpl: verbatim copies of this license document but changing it is not allowed
mpl-1.1: subject to the mozilla public license version 1 1
mpl-2: subject to the terms of the mozilla public license v 2 0
cddl: subject to the terms of the common development and distribution license
epl: accompanying materials are (?:made available|provided) under the terms of (?:the|this) eclipse public license
cpl-1: accompanying program is provided under the terms of this common public license
ipl-1: accompanying program is provided under the terms of this ibm public license
unlicense: unencumbered software released into the public domain
wtfpl: fuck you want to public license
cc0-1: waived all copyright and related or neighboring rights
artistic: intent of this document is to state the conditions under which a package may be copied
psf-2: psf hereby grants licensee a nonexclusive royalty free world wide license
vim: restrictions on distributing unmodified copies of vim
beerware: retain this notice you can do whatever you want with this stuff
proprietary: unauthorized copying of this file via any medium is strictly prohibited
proprietary: reproduced stored in a retrieval system or transmitted in any form
proprietary: confidential and proprietary information of
"""

#: Names with a version or variant.
VERSIONS = """
agpl-3: gnu affero general public licen[sc]e@3.0
agpl-1: gnu affero general public licen[sc]e@1.0
lgpl-2.1: gnu (?:lesser|library) general public licen[sc]e@2.1
lgpl-2: gnu (?:lesser|library) general public licen[sc]e@2.0
lgpl-3: gnu (?:lesser|library) general public licen[sc]e@3.0
gpl-3: gnu general public licen[sc]e@3.0
gpl-2: gnu general public licen[sc]e@2.0
gpl-1: gnu general public licen[sc]e@1.0
fdl-1.3: gnu free documentation licen[sc]e@1.3
fdl-1.2: gnu free documentation licen[sc]e@1.2
fdl-1.1: gnu free documentation licen[sc]e@1.1
agpl-3: gnu agpl@3.0
lgpl-3: gnu lgpl@3.0
lgpl-2.1: gnu lgpl@2.1
lgpl-2: gnu lgpl@2.0
gpl-3: gnu gpl@3.0
gpl-2: gnu gpl@2.0
agpl-3: affero general public licen[sc]e@3.0
agpl-3: agpl@3.0
agpl-1: agpl@1.0
lgpl-3: lgpl@3.0
lgpl-2.1: lgpl@2.1
lgpl-2: lgpl@2.0
gpl-3: gpl@3.0
gpl-2: gpl@2.0
gpl-1: gpl@1.0
agpl-3: agplv3
lgpl-3: lgplv3
lgpl-2.1: lgplv2(?: 1)?
gpl-3: gplv3
gpl-2: gplv2
fdl-1.3: gfdl@1.3
fdl-1.2: gfdl@1.2
apache-2: apache(?: software)? licen[sc]e@2.0
apache-1.1: apache(?: software)? licen[sc]e@1.1
apache-1: apache(?: software)? licen[sc]e@1.0
apache-2: apache@2.0(?: licen[sc]e)?
apache-2: asl@2.0
bsd-2: bsd 2 clause
bsd-3: bsd 3 clause
bsd-4: bsd 4 clause
bsd-2: simplified bsd licen[sc]e
bsd-3: revised bsd licen[sc]e
bsd-2: freebsd licen[sc]e
0bsd: 0bsd
mit-0: mit no attribution
mit-0: mit 0 licen[sc]e
mpl-2: mozilla public licen[sc]e@2.0
mpl-1.1: mozilla public licen[sc]e@1.1
mpl-1: mozilla public licen[sc]e@1.0
mpl-2: mpl@2.0
mpl-1.1: mpl@1.1
epl-2: eclipse public licen[sc]e@2.0
epl-1: eclipse public licen[sc]e@1.0
epl-2: epl@2.0
epl-1: epl@1.0
edl-1: eclipse distribution licen[sc]e@1.0
cpl-1: cpl@1.0
ipl-1: ibm public licen[sc]e@1.0
cddl-1.1: cddl@1.1
cddl-1: cddl@1.0
eupl-1.2: european union public licen[sc]e@1.2
eupl-1.1: european union public licen[sc]e@1.1
eupl-1.2: eupl@1.2
eupl-1.1: eupl@1.1
cecill-2.1: cecill@2.1
cecill-2: cecill@2.0
osl-3: osl@3.0
afl-3: afl@3.0
artistic-2: artistic licen[sc]e@2.0
artistic-1: artistic licen[sc]e@1.0
boost-1: boost software licen[sc]e@1.0
boost-1: bsl@1.0
busl-1.1: busl@1.1
elastic-2: elastic licen[sc]e@2.0
sspl-1: sspl@1.0
ofl-1.1: sil open font licen[sc]e@1.1
ofl-1.1: ofl@1.1
psf-2: python software foundation licen[sc]e@2.0
ms-pl: microsoft public licen[sc]e
ms-rl: microsoft reciprocal licen[sc]e
upl-1: universal permissive licen[sc]e@1.0
ecl-2: educational community licen[sc]e@2.0
lppl-1.3: latex project public licen[sc]e@1.3c?
qpl-1: q public licen[sc]e@1.0
php-3: php licen[sc]e@3.01?
zpl-2: zope public licen[sc]e@2.[01]
npl-1.1: netscape public licen[sc]e@1.1
odbl-1: odbl@1.0
ogl-3: ogl@3.0
cc0-1: cc0@1.0
cc-by-nc-sa: cc by nc sa
cc-by-nc-nd: cc by nc nd
cc-by-nc: cc by nc
cc-by-sa: cc by sa
cc-by-nd: cc by nd
cc-by: cc by [1-4] [05]
cc-by-nc-sa: creative commons attribution non ?commercial share ?alike
cc-by-nc-nd: creative commons attribution non ?commercial no ?deriv(?:ative|ative work)?s
cc-by-nc: creative commons attribution non ?commercial
cc-by-sa: creative commons attribution share ?alike
cc-by-nd: creative commons attribution no ?deriv(?:ative|ative work)?s
cc-by: creative commons attribution
cc0-1: creative commons (?:cc0|zero|public domain)
cc-by-nc-sa: creativecommons org licenses by nc sa
cc-by-nc-nd: creativecommons org licenses by nc nd
cc-by-nc: creativecommons org licenses by nc
cc-by-sa: creativecommons org licenses by sa
cc-by-nd: creativecommons org licenses by nd
cc-by: creativecommons org licenses by
cc0-1: creativecommons org publicdomain zero
"""

#: Names alone, which often only speak of a licence.
NAMES = """
agpl: gnu affero general public licen[sc]e
lgpl: gnu (?:lesser|library) general public licen[sc]e
gpl: gnu general public licen[sc]e
fdl: gnu free documentation licen[sc]e
gpl: gnu gpl
lgpl: gnu lgpl
agpl: affero general public licen[sc]e
agpl: agpl
lgpl: lgpl
gpl: gpl
fdl: gfdl
mit: mit licen[sc]ed?
mit: mit x11 licen[sc]e
mit: x11 licen[sc]e
mit: expat licen[sc]e
isc: isc licen[sc]e
bsd: bsd licen[sc]ed?
bsd: bsd style licen[sc]e
apache: apache(?: software)? licen[sc]ed?
mpl: mozilla public licen[sc]e
epl: eclipse public licen[sc]e
cddl: cddl
eupl: european union public licen[sc]e
eupl: eupl
cecill: cecill
artistic: artistic licen[sc]e
artistic: perl artistic
boost-1: boost software licen[sc]e
zlib: zlib licen[sc]e
zlib: zlib libpng licen[sc]e
libpng: libpng licen[sc]e
ofl-1.1: sil open font licen[sc]e
ofl-1.1: ofl
psf-2: python software foundation licen[sc]e
psf-2: psf licen[sc]e
unlicense: unlicense
wtfpl: wtfpl
beerware: beerware
beerware: beer ware licen[sc]e
openssl: openssl licen[sc]e
postgresql: postgresql licen[sc]e
ncsa: ncsa open source licen[sc]e
php: php licen[sc]e
ruby: ruby licen[sc]e
vim: vim licen[sc]e
curl: curl licen[sc]e
jsonlicense: json licen[sc]e
w3c: w3c software(?: notice and)? licen[sc]e
unicode: unicode licen[sc]e
intel: intel open source licen[sc]e
sspl: sspl
busl: busl
elastic: elastic licen[sc]e
odbl: odbl
odc-by: odc by
creative-commons: creative commons licen[sc]ed?
public-domain: dedicated to the public domain
proprietary: rights reserved
proprietary: proprietary licen[sc]e
"""


@dataclass(frozen=True)
class LicenseRule:
    """``priority`` 1 is the highest; ``score`` is how surely a hit means that the licence applies."""

    label: str
    pattern: str
    priority: int
    score: float

    @property
    def keyword(self) -> str:
        return self.pattern.split(" ")[0].split("(")[0]


def _version(match: re.Match) -> str:
    major, minor = match[1].split(".", 1)
    tail = "(?: 0)?" if minor == "0" else f" {minor}"
    return rf"(?: version| ver| v)? v?{major}{tail}(?! [0-9]\b)"


def _rules(table: str, priority: int, score: float) -> list[LicenseRule]:
    lines = (line.split(": ", 1) for line in table.strip().splitlines())
    return [LicenseRule(label, re.sub(r"@([0-9]\.[0-9a-z?\[\]]+)", _version, pattern), priority, score) for label, pattern in lines]


RULES = _rules(WORDING, 1, 1.0) + _rules(VERSIONS, 2, 0.9) + _rules(NAMES, 3, 0.6)

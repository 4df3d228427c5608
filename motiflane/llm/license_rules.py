"""Signature rules for license mentions.

One rule a line: label, keyword, pattern. Patterns are regular expressions over words in
lower case with single spaces between them ("GPL-3.0" reads "gpl 3 0"), and match whole
words. A rule is only tried on texts that have its keyword as a word. Where two rules match
the same words, the one listed first counts, so specific rules stand before general ones.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str


# Phrases that are always reported, also inside a longer match of another rule.
BASE_RULES = (
    Rule("gpl", "gnu", "gnu general public license"),
    Rule("apache", "apache", "apache license"),
    Rule("cc-by", "cc", "cc by"),
    Rule("mit", "mit", "mit license"),
)

_RULES = """
agpl-3.0-or-later | affero | (?:gnu )?affero general public license(?: as published by the free software foundation)?(?: either)? version 3(?: 0)?(?: of the license)? or (?:at your option )?any later version
agpl-3.0-only | affero | (?:gnu )?affero general public license version 3(?: 0)? only
agpl-3.0 | affero | (?:gnu )?affero general public license(?: version| v)? v?3(?: 0)?
agpl-1.0 | affero | affero general public license(?: version| v)? 1(?: 0)?
agpl | affero | (?:gnu )?affero (?:general public )?licen[sc]e
agpl-3.0-or-later | agpl | agpl 3 0 or later
agpl-3.0-only | agpl | agpl 3 0 only
agpl-3.0 | agpl | agpl(?: version)? (?:v ?)?3(?: 0)?
agpl-3.0 | agplv3 | agplv3
agpl | agpl | (?:under|the) (?:the )?agpl
lgpl-3.0-or-later | lesser | (?:gnu )?lesser general public license(?: as published by the free software foundation)?(?: either)? version 3(?: 0)?(?: of the license)? or (?:at your option )?any later version
lgpl-2.1-or-later | lesser | (?:gnu )?lesser general public license(?: as published by the free software foundation)?(?: either)? version 2 1(?: of the license)? or (?:at your option )?any later version
lgpl-3.0 | lesser | (?:gnu )?lesser general public license(?: version)? (?:v ?)?3(?: 0)?
lgpl-2.1 | lesser | (?:gnu )?lesser general public license(?: version)? (?:v ?)?2 1
lgpl | lesser | (?:gnu )?lesser general public licen[sc]e
lgpl-2.0-or-later | library | (?:gnu )?library general public license(?: as published by the free software foundation)?(?: either)? version 2(?: 0)?(?: of the license)? or (?:at your option )?any later version
lgpl-2.0 | library | (?:gnu )?library general public license(?: version)? 2(?: 0)?
lgpl | library | (?:gnu )?library general public licen[sc]e
lgpl-3.0-or-later | lgpl | lgpl 3 0 or later
lgpl-3.0-only | lgpl | lgpl 3 0 only
lgpl-2.1-or-later | lgpl | lgpl 2 1 or later
lgpl-2.1-only | lgpl | lgpl 2 1 only
lgpl-3.0 | lgpl | lgpl(?: version)? (?:v ?)?3(?: 0)?
lgpl-2.1 | lgpl | lgpl(?: version)? (?:v ?)?2 1
lgpl-3.0 | lgplv3 | lgplv3
lgpl-2.1 | lgplv2 | lgplv2(?: 1)?
lgpl | lgpl | (?:under|the) (?:the )?lgpl
gpl-3.0-or-later | gnu | gnu general public license(?: as published by the free software foundation)?(?: either)? version 3(?: 0)?(?: of the license)? or (?:at your option )?any later version
gpl-2.0-or-later | gnu | gnu general public license(?: as published by the free software foundation)?(?: either)? version 2(?: 0)?(?: of the license)? or (?:at your option )?any later version
gpl-3.0-only | gnu | gnu general public license version 3(?: 0)? only
gpl-2.0-only | gnu | gnu general public license version 2(?: 0)? only
gpl-3.0 | gnu | gnu general public license(?: version)? (?:v ?)?3(?: 0)?
gpl-2.0 | gnu | gnu general public license(?: version)? (?:v ?)?2(?: 0)?
gpl-1.0 | gnu | gnu general public license(?: version)? (?:v ?)?1(?: 0)?
gpl-3.0 | gnu | gnu gpl(?: version)? (?:v ?)?3(?: 0)?
gpl-2.0 | gnu | gnu gpl(?: version)? (?:v ?)?2(?: 0)?
gpl | gnu | gnu gpl
gpl-3.0-or-later | gpl | gpl 3 0 or later
gpl-3.0-only | gpl | gpl 3 0 only
gpl-2.0-or-later | gpl | gpl 2 0 or later
gpl-2.0-only | gpl | gpl 2 0 only
gpl-2.0-with-classpath-exception | classpath | gpl(?: version)? 2(?: 0)? with(?: the)? classpath exception
gpl-3.0 | gpl | gpl(?: version)? (?:v ?)?3(?: 0)?
gpl-2.0 | gpl | gpl(?: version)? (?:v ?)?2(?: 0)?
gpl-3.0 | gplv3 | gplv3
gpl-2.0 | gplv2 | gplv2
gpl | gpl | (?:under|the) (?:the )?gpl
gfdl-1.3 | documentation | (?:gnu )?free documentation license version 1 3
gfdl-1.2 | documentation | (?:gnu )?free documentation license version 1 2
gfdl-1.1 | documentation | (?:gnu )?free documentation license version 1 1
gfdl | documentation | (?:gnu )?free documentation licen[sc]e
gfdl | gfdl | gfdl(?: 1 [123])?
apache-2.0 | apache | licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
apache-2.0 | apache | apache(?: software)? licen[sc]e(?: version)? (?:v ?)?2(?: 0)?
apache-1.1 | apache | apache(?: software)? licen[sc]e(?: version)? 1 1
apache-1.0 | apache | apache(?: software)? licen[sc]e(?: version)? 1 0
apache-2.0 | apache | apache 2 0
apache | apache | apache software licen[sc]e
mit-0 | mit | mit no attribution(?: license)?
mit-0 | mit | mit 0
mit-modern | mit | mit license modern variant
mit | mit | (?:the )?mit licen[sc]e(?: mit)?
mit | mit | (?:under|licen[sc]e) (?:the )?mit
mit | charge | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | noninfringement | the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement
x11 | x11 | x11 licen[sc]e
x11 | consortium | except as contained in this notice the name of the x consortium shall not be used
expat | expat | expat licen[sc]e
isc | isc | (?:the )?isc licen[sc]e
isc | fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
0bsd | fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
0bsd | 0bsd | 0bsd
0bsd | bsd | bsd zero clause(?: license)?
bsd-4-clause | bsd | (?:bsd 4 clause|4 clause bsd|four clause bsd|original bsd)(?: license)?
bsd-3-clause-clear | bsd | bsd 3 clause clear(?: license)?
bsd-3-clause | bsd | (?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)(?: license)?
bsd-2-clause-patent | bsd | bsd 2 clause (?:plus )?patent(?: license)?
bsd-2-clause | bsd | (?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd)(?: license)?
bsd-1-clause | bsd | bsd 1 clause(?: license)?
bsd | bsd | bsd(?: style)? licen[sc]e
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd-3-clause | endorse | neither the name of (?:[^ ]+ ){1,12}nor the names of its contributors may be used to endorse or promote products
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledgement
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0-1.0 | creative | creative commons (?:cc0|zero)(?: 1 0)?(?: universal)?
cc-by-nc-nd-4.0 | cc | cc by nc nd 4 0
cc-by-nc-nd-3.0 | cc | cc by nc nd 3 0
cc-by-nc-nd-2.0 | cc | cc by nc nd 2 0
cc-by-nc-nd | cc | cc by nc nd
cc-by-nc-sa-4.0 | cc | cc by nc sa 4 0
cc-by-nc-sa-3.0 | cc | cc by nc sa 3 0
cc-by-nc-sa-2.0 | cc | cc by nc sa 2 0
cc-by-nc-sa | cc | cc by nc sa
cc-by-nc-4.0 | cc | cc by nc 4 0
cc-by-nc-3.0 | cc | cc by nc 3 0
cc-by-nc-2.0 | cc | cc by nc 2 0
cc-by-nc | cc | cc by nc
cc-by-nd-4.0 | cc | cc by nd 4 0
cc-by-nd-3.0 | cc | cc by nd 3 0
cc-by-nd | cc | cc by nd
cc-by-sa-4.0 | cc | cc by sa 4 0
cc-by-sa-3.0 | cc | cc by sa 3 0
cc-by-sa-2.5 | cc | cc by sa 2 5
cc-by-sa-2.0 | cc | cc by sa 2 0
cc-by-sa | cc | cc by sa
cc-by-4.0 | cc | cc by 4 0
cc-by-3.0 | cc | cc by 3 0
cc-by-2.5 | cc | cc by 2 5
cc-by-2.0 | cc | cc by 2 0
cc-by-nc-nd-4.0 | creative | creative commons attribution non ?commercial no ?deriv(?:ative|ativework|ativ)?s?(?: works)? 4 0(?: international)?(?: license)?
cc-by-nc-nd | creative | creative commons attribution non ?commercial no ?deriv(?:ative|ativework|ativ)?s?(?: works)?
cc-by-nc-sa-4.0 | creative | creative commons attribution non ?commercial share ?alike 4 0(?: international)?(?: license)?
cc-by-nc-sa | creative | creative commons attribution non ?commercial share ?alike
cc-by-nc-4.0 | creative | creative commons attribution non ?commercial 4 0(?: international)?(?: license)?
cc-by-nc | creative | creative commons attribution non ?commercial
cc-by-nd-4.0 | creative | creative commons attribution no ?deriv(?:ative)?s?(?: works)? 4 0(?: international)?(?: license)?
cc-by-nd | creative | creative commons attribution no ?deriv(?:ative)?s?(?: works)?
cc-by-sa-4.0 | creative | creative commons attribution share ?alike 4 0(?: international)?(?: license)?
cc-by-sa-3.0 | creative | creative commons attribution share ?alike 3 0(?: unported)?(?: license)?
cc-by-sa | creative | creative commons attribution share ?alike
cc-by-4.0 | creative | creative commons attribution 4 0(?: international)?(?: license)?
cc-by-3.0 | creative | creative commons attribution 3 0(?: unported)?(?: license)?
cc-by | creative | creative commons attribution(?: license)?
creative-commons | creative | creative commons licen[sc]e
cc-by-nc-nd | creativecommons | creativecommons org licenses by nc nd(?: [1234] [05])?
cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa(?: [1234] [05])?
cc-by-nc | creativecommons | creativecommons org licenses by nc(?: [1234] [05])?
cc-by-nd | creativecommons | creativecommons org licenses by nd(?: [1234] [05])?
cc-by-sa | creativecommons | creativecommons org licenses by sa(?: [1234] [05])?
cc-by | creativecommons | creativecommons org licenses by(?: [1234] [05])?
cc0-1.0 | creativecommons | creativecommons org publicdomain zero(?: 1 0)?
mpl-2.0 | mozilla | (?:this source code form is subject to the terms of the )?mozilla public licen[sc]e(?: version)? (?:v ?)?2(?: 0)?
mpl-1.1 | mozilla | mozilla public licen[sc]e(?: version)? 1 1
mpl-1.0 | mozilla | mozilla public licen[sc]e(?: version)? 1 0
mpl | mozilla | mozilla public licen[sc]e
mpl-2.0 | mpl | mpl(?: version)? 2 0
mpl-1.1 | mpl | mpl(?: version)? 1 1
epl-2.0 | eclipse | eclipse public licen[sc]e(?: version| v)? 2 0
epl-1.0 | eclipse | eclipse public licen[sc]e(?: version| v)? 1 0
epl | eclipse | eclipse public licen[sc]e
edl-1.0 | eclipse | eclipse distribution licen[sc]e(?: version| v)?(?: 1 0)?
epl-2.0 | epl | epl 2 0
epl-1.0 | epl | epl 1 0
cddl-1.1 | distribution | common development and distribution licen[sc]e(?: cddl)?(?: version)? 1 1
cddl-1.0 | distribution | common development and distribution licen[sc]e(?: cddl)?(?: version)? 1 0
cddl | distribution | common development and distribution licen[sc]e
cddl-1.1 | cddl | cddl 1 1
cddl-1.0 | cddl | cddl 1 0
cpl-1.0 | common | common public licen[sc]e(?: version)?(?: 1 0)?
ipl-1.0 | ibm | ibm public licen[sc]e(?: version)?(?: 1 0)?
cpal-1.0 | attribution | common public attribution licen[sc]e(?: version)?(?: 1 0)?
eupl-1.2 | union | european union public licen[sc]e(?: version| v)? 1 2
eupl-1.1 | union | european union public licen[sc]e(?: version| v)? 1 1
eupl | union | european union public licen[sc]e
eupl-1.2 | eupl | eupl(?: v)? 1 2
eupl-1.1 | eupl | eupl(?: v)? 1 1
osl-3.0 | open | open software licen[sc]e(?: version| v)? 3 0
osl-2.1 | open | open software licen[sc]e(?: version| v)? 2 1
osl | open | open software licen[sc]e
afl-3.0 | academic | academic free licen[sc]e(?: version| v)? 3 0
afl-2.1 | academic | academic free licen[sc]e(?: version| v)? 2 1
afl | academic | academic free licen[sc]e
artistic-2.0 | artistic | (?:the )?artistic licen[sc]e(?: version)? 2 0
artistic-1.0 | artistic | (?:the )?artistic licen[sc]e(?: version)? 1 0
artistic | artistic | (?:the )?artistic licen[sc]e
perl | perl | (?:under )?the same terms as perl(?: itself)?
ruby | ruby | (?:the )?ruby licen[sc]e
php-3.01 | php | php licen[sc]e(?: version)? 3 01
php | php | php licen[sc]e(?: version)?(?: 3 0)?
psf-2.0 | python | python software foundation licen[sc]e(?: version)?(?: 2)?
python-2.0 | python | python licen[sc]e(?: version)?(?: 2 0)?
zlib | zlib | zlib(?: libpng)? licen[sc]e
zlib | misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
libpng | libpng | (?:png reference library|libpng) licen[sc]e(?: version 2)?
bsl-1.0 | boost | boost software licen[sc]e(?: version)?(?: 1 0)?
busl-1.1 | business | business source licen[sc]e(?: version)?(?: 1 1)?
sspl-1.0 | server | server side public licen[sc]e(?: version| v)?(?: 1)?
sspl-1.0 | sspl | sspl(?: 1 0)?
elastic-2.0 | elastic | elastic licen[sc]e(?: version)?(?: 2 0)?
commons-clause | clause | commons clause(?: license condition)?(?: v ?1 0)?
polyform-noncommercial | polyform | polyform noncommercial licen[sc]e(?: 1 0 0)?
polyform-shield | polyform | polyform shield licen[sc]e(?: 1 0 0)?
parity-7.0 | parity | parity public licen[sc]e(?: 7 0 0)?
prosperity-3.0 | prosperity | prosperity public licen[sc]e(?: 3 0 0)?
unlicense | unlicense | (?:the )?unlicense
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | wtfpl | (?:the )?wtfpl(?: version 2| v2)?
wtfpl | fuck | do what the fuck you want to public licen[sc]e
beerware | beerware | beerware licen[sc]e
beerware | beer | beer ware licen[sc]e
blueoak-1.0.0 | oak | blue oak model licen[sc]e(?: 1 0 0)?
upl-1.0 | universal | universal permissive licen[sc]e(?: version| v)?(?: 1 0)?
ncsa | illinois | university of illinois (?:ncsa )?open source licen[sc]e
ncsa | ncsa | ncsa (?:open source )?licen[sc]e
ecl-2.0 | educational | educational community licen[sc]e(?: version)?(?: 2 0)?
ms-pl | microsoft | microsoft public licen[sc]e(?: ms pl)?
ms-rl | microsoft | microsoft reciprocal licen[sc]e(?: ms rl)?
ms-pl | ms | ms pl
ms-rl | ms | ms rl
lppl-1.3c | latex | latex project public licen[sc]e(?: version)? 1 3c
lppl | latex | latex project public licen[sc]e(?: version 1 [0123])?
ofl-1.1 | sil | sil open font licen[sc]e(?: version)?(?: 1 1)?
ofl-1.1 | ofl | ofl 1 1
ubuntu-font-1.0 | ubuntu | ubuntu font licen[sc]e(?: version)?(?: 1 0)?
bitstream-vera | bitstream | bitstream vera(?: fonts?)? (?:copyright|licen[sc]e)
odbl-1.0 | database | open database licen[sc]e(?: odbl)?(?: v ?1 0)?
odbl-1.0 | odbl | odbl(?: 1 0)?
odc-by-1.0 | commons | open data commons attribution licen[sc]e(?: v ?1 0)?
pddl-1.0 | dedication | public domain dedication and licen[sc]e(?: v ?1 0)?
cdla-permissive | community | community data licen[sc]e agreement permissive(?: version [12] 0)?
cdla-sharing | community | community data licen[sc]e agreement sharing(?: version 1 0)?
ogl-uk-3.0 | government | open government licen[sc]e(?: v ?| version )?3 0
ogl-uk | government | open government licen[sc]e
vim | vim | vim licen[sc]e
openssl | openssl | openssl licen[sc]e
curl | curl | curl licen[sc]e
tcl | tcl | tcl tk licen[sc]e
postgresql | postgresql | postgresql licen[sc]e
unicode-dfs | unicode | unicode (?:inc )?licen[sc]e agreement data files and software
w3c | w3c | w3c software (?:notice and|and document notice and)? ?licen[sc]e
ijg | jpeg | independent jpeg group s? ?(?:software|licen[sc]e)
json | evil | the software shall be used for good not evil
cecill-2.1 | cecill | cecill(?: free software)? licen[sc]e(?: agreement)?(?: version)? 2 1
cecill-b | cecill | cecill b(?: license)?
cecill-c | cecill | cecill c(?: license)?
cecill | cecill | cecill(?: free software)? licen[sc]e
mulan-psl-2.0 | mulan | mulan (?:permissive software licen[sc]e|psl)(?: v ?2| version 2)?
openrail | openrail | (?:creativeml |bigscience )?openrail(?: m)?(?: license)?
bigscience-rail-1.0 | rail | bigscience rail licen[sc]e(?: v ?1 0)?
llama-community | llama | llama (?:[23](?: [123])? )?community licen[sc]e(?: agreement)?
public-domain | domain | (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain | domain | this (?:work|file|code|software) is in the public domain
all-rights-reserved | reserved | copyright (?:[^ ]+ ){1,12}all rights reserved
proprietary | proprietary | (?:this (?:software|file|document) is )?proprietary and confidential
spdx-tag | spdx | spdx licen[sc]e identifier [^ ]+
"""


def method_rules() -> list[Rule]:
    """The rules in order of priority."""
    return [Rule(*(field.strip() for field in line.split(" | ", 2))) for line in _RULES.strip().splitlines()]

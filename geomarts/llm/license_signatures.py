"""License signatures, in order of precedence within a strength.

One line per signature: label | strength | keyword | regular expression.  Texts
are matched as lower-case words with single spaces, so "Version 2.0" reads
"version 2 0".  Strength 0 is an explicit grant or identifier, 1 a license's
full name, 2 a phrase that only hints at a license.  The expression is tried
only in texts that contain the keyword.
"""

from __future__ import annotations

from typing import NamedTuple

SIGNATURES = r"""
apache-2.0 | 0 | apache | licensed (under|to you under) (the )?apache license,? version 2( 0)?
apache-2.0 | 0 | apache | (released|distributed|available|published) under (the )?apache( software)? license (version |v ?)?2( 0)?
apache-2.0 | 0 | apache | spdx license identifier apache 2 0
apache-2.0 | 0 | apache | www apache org licenses license 2 0
apache-2.0 | 1 | apache | apache (software )?license (version |v)?2( 0)?
apache-2.0 | 1 | apache | apache 2( 0)? license
apache-1.1 | 0 | apache | apache (software )?license (version |v)?1 1
apache-1.0 | 0 | apache | apache (software )?license (version |v)?1 0
apache | 1 | apache | apache (software )?license
mit | 0 | mit | (licensed|released|distributed|available|published|provided) under (the )?(terms of the )?mit license
mit | 0 | mit | spdx license identifier mit
mit | 0 | mit | opensource org licenses mit( license)?
mit | 0 | permission | permission is hereby granted free of charge to any person obtaining a copy of this software
mit | 1 | mit | (the )?mit license
mit | 1 | expat | expat license
mit-0 | 0 | attribution | mit no attribution( license)?
mit-0 | 0 | mit | spdx license identifier mit 0
x11 | 1 | x11 | x11 license
x11 | 0 | consortium | except as contained in this notice the name of the x consortium
isc | 0 | isc | (licensed|released|distributed) under (the )?isc license
isc | 0 | isc | spdx license identifier isc
isc | 0 | permission | permission to use copy modify and or distribute this software for any purpose with or without fee
isc | 1 | isc | isc license
0bsd | 0 | bsd | spdx license identifier 0bsd
0bsd | 1 | bsd | (zero clause bsd|bsd zero clause|0 clause bsd)( license)?
bsd-2-clause | 0 | bsd | spdx license identifier bsd 2 clause
bsd-3-clause | 0 | bsd | spdx license identifier bsd 3 clause
bsd-4-clause | 0 | bsd | spdx license identifier bsd 4 clause
bsd-2-clause | 1 | bsd | (simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd)( license)?
bsd-3-clause | 1 | bsd | (new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)( license)?
bsd-4-clause | 1 | bsd | (original bsd|bsd 4 clause|4 clause bsd|four clause bsd)( license)?
bsd-3-clause | 0 | neither | neither the name of .{1,80} nor the names of its contributors may be used to endorse
bsd-4-clause | 0 | advertising | all advertising materials mentioning features or use of this software must display
bsd | 0 | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd | 0 | bsd | (licensed|released|distributed) under (the |a )?bsd( style)? license
bsd | 1 | bsd | bsd( style)? license
gpl-3.0 | 0 | gnu | licensed under (the )?(terms of the )?gnu general public license,? (version |v)3( 0)?
gpl-3.0 | 0 | gpl | spdx license identifier gpl 3 0( only| or later)?
gpl-3.0 | 0 | general | general public license as published by the free software foundation either version 3
gpl-3.0 | 1 | general | (gnu )?general public license (version |v)3( 0)?
gpl-3.0 | 1 | gpl | (gnu )?gpl ?(version |v)?3( 0)?
gpl-3.0 | 1 | gplv3 | (gnu )?gplv3
gpl-2.0 | 0 | gnu | licensed under (the )?(terms of the )?gnu general public license,? (version |v)2( 0)?
gpl-2.0 | 0 | gpl | spdx license identifier gpl 2 0( only| or later)?
gpl-2.0 | 0 | general | general public license as published by the free software foundation either version 2
gpl-2.0 | 1 | general | (gnu )?general public license (version |v)2( 0)?
gpl-2.0 | 1 | gpl | (gnu )?gpl ?(version |v)?2( 0)?
gpl-2.0 | 1 | gplv2 | (gnu )?gplv2
gpl-1.0 | 1 | general | (gnu )?general public license (version |v)1( 0)?
gpl-classpath | 0 | classpath | (gnu )?classpath exception
gpl | 0 | gnu | (licensed|released|distributed) under (the )?(terms of the )?gnu (general public license|gpl)
gpl | 1 | gnu | gnu (general public license|gpl)
lgpl-3.0 | 0 | lgpl | spdx license identifier lgpl 3 0( only| or later)?
lgpl-2.1 | 0 | lgpl | spdx license identifier lgpl 2 1( only| or later)?
lgpl-2.0 | 0 | lgpl | spdx license identifier lgpl 2 0( only| or later)?
lgpl-3.0 | 1 | lesser | (gnu )?lesser general public license (version |v)3( 0)?
lgpl-2.1 | 1 | lesser | (gnu )?lesser general public license (version |v)2 1
lgpl-2.0 | 1 | library | (gnu )?library general public license (version |v)2( 0)?
lgpl-3.0 | 1 | lgpl | (gnu )?lgpl ?(version |v)?3( 0)?
lgpl-2.1 | 1 | lgpl | (gnu )?lgpl ?(version |v)?2 1
lgpl | 1 | lesser | (gnu )?lesser general public license
lgpl | 1 | library | (gnu )?library general public license
lgpl | 2 | lgpl | (gnu )?lgpl
agpl-3.0 | 0 | agpl | spdx license identifier agpl 3 0( only| or later)?
agpl-3.0 | 1 | affero | (gnu )?affero general public license (version |v)3( 0)?
agpl-3.0 | 1 | agpl | (gnu )?agpl ?(version |v)?3( 0)?
agpl-1.0 | 1 | affero | affero general public license (version |v)?1( 0)?
agpl | 1 | affero | (gnu )?affero general public license
agpl | 2 | agpl | (gnu )?agpl
gfdl-1.3 | 1 | documentation | (gnu )?free documentation license (version |v)1 3
gfdl-1.2 | 1 | documentation | (gnu )?free documentation license (version |v)1 2
gfdl-1.1 | 1 | documentation | (gnu )?free documentation license (version |v)1 1
gfdl | 1 | documentation | (gnu )?free documentation license
gfdl | 2 | gfdl | (gnu )?gfdl
mpl-2.0 | 0 | mozilla | subject to the terms of the mozilla public license v(ersion)? ?2 0
mpl-2.0 | 0 | mpl | spdx license identifier mpl 2 0
mpl-2.0 | 1 | mozilla | mozilla public license (version |v ?)?2( 0)?
mpl-1.1 | 1 | mozilla | mozilla public license (version |v ?)?1 1
mpl-1.0 | 1 | mozilla | mozilla public license (version |v ?)?1 0
mpl | 1 | mozilla | mozilla public license
npl-1.1 | 1 | netscape | netscape public license( version)?( 1 1)?
epl-2.0 | 0 | epl | spdx license identifier epl 2 0
epl-1.0 | 0 | epl | spdx license identifier epl 1 0
epl-2.0 | 1 | eclipse | eclipse public license (version |v ?)?2( 0)?
epl-1.0 | 1 | eclipse | eclipse public license (version |v ?)?1( 0)?
epl | 1 | eclipse | eclipse public license
edl-1.0 | 1 | eclipse | eclipse distribution license( (version |v ?)?1 0)?
cpl-1.0 | 1 | common | common public license( (version )?1 0)?
ipl-1.0 | 1 | ibm | ibm public license( (version )?1 0)?
cddl-1.1 | 1 | common | common development and distribution license (version |v)?1 1
cddl-1.0 | 1 | common | common development and distribution license( (version |v)?1 0)?
cddl | 2 | cddl | cddl( 1 [01])?
cpal-1.0 | 1 | common | common public attribution license( version)?( 1 0)?
eupl-1.2 | 1 | union | european union public licen[cs]e (version |v ?)?1 2
eupl-1.1 | 1 | union | european union public licen[cs]e (version |v ?)?1 1
eupl | 1 | union | european union public licen[cs]e
eupl | 2 | eupl | eupl( v?1 [012])?
cecill-2.1 | 1 | cecill | cecill (free software license agreement )?(version |v ?)?2 1
cecill-b | 1 | cecill | cecill b( license)?
cecill-c | 1 | cecill | cecill c( license)?
cecill | 1 | cecill | cecill( free software license( agreement)?)?
artistic-2.0 | 1 | artistic | artistic license (version |v)?2( 0)?
artistic-1.0 | 1 | artistic | artistic license (version |v)?1( 0)?
artistic | 1 | artistic | artistic license
perl | 0 | perl | under the same terms as perl itself
python-2.0 | 1 | python | python software foundation license( version)?( 2)?
python-2.0 | 2 | psf | psf license( agreement)?
php-3.01 | 1 | php | php license (version |v)?3 01
php-3.0 | 1 | php | php license( (version |v)?3 0)?
ruby | 1 | ruby | ruby license
zlib | 0 | zlib | spdx license identifier zlib
zlib | 0 | provided | this software is provided as is without any express or implied warranty in no event will the authors be held liable
zlib | 1 | zlib | zlib( libpng)? license
libpng | 1 | libpng | libpng license( version 2)?
boost-1.0 | 0 | bsl | spdx license identifier bsl 1 0
boost-1.0 | 0 | boost | distributed under the boost software license( version 1 0)?
boost-1.0 | 1 | boost | boost software license( (version |v)?1 0)?
unlicense | 0 | unencumbered | this is free and unencumbered software released into the public domain
unlicense | 0 | unlicense | spdx license identifier unlicense
unlicense | 1 | unlicense | (the )?unlicense
wtfpl | 1 | want | do what the f[a-z]* you want to public license
wtfpl | 2 | wtfpl | wtfpl( v?(ersion )?2)?
beerware | 1 | beer | beer ?ware license
beerware | 1 | beerware | beerware license
ofl-1.1 | 0 | ofl | spdx license identifier ofl 1 1
ofl-1.1 | 1 | sil | sil open font license( (version |v)?1 1)?
ofl | 1 | font | open font license
ncsa | 1 | illinois | university of illinois( ncsa)? open source license
ncsa | 1 | ncsa | ncsa open source license
upl-1.0 | 1 | universal | universal permissive license( (version |v)?1 0)?
postgresql | 1 | postgresql | postgresql license
openssl | 1 | openssl | openssl license
curl | 1 | curl | curl license
ms-pl | 1 | microsoft | microsoft public license
ms-rl | 1 | microsoft | microsoft reciprocal license
osl-3.0 | 1 | open | open software license( (version |v ?)?3 0)?
afl-3.0 | 1 | academic | academic free license( (version |v ?)?3 0)?
qpl-1.0 | 1 | public | q public license( version)?( 1 0)?
apsl-2.0 | 1 | apple | apple public source license( version)?( 2 0)?
w3c | 1 | w3c | w3c (software|document)( notice and)?( and document)? license
lppl-1.3c | 1 | latex | latex project public license( version)?( 1 3c?)?
odc-by | 1 | attribution | open data commons attribution license
odbl | 1 | database | open (data commons )?(open )?database license
odbl | 2 | odbl | odbl( v?1 0)?
pddl | 1 | dedication | public domain dedication and license
ogl-uk-3.0 | 1 | government | open government licen[cs]e( (version |v)?3 0)?
cdla-permissive | 1 | community | community data license agreement permissive( version)?( [12] 0)?
cdla-sharing | 1 | community | community data license agreement sharing( version)?( 1 0)?
bsl-1.1 | 1 | business | business source license( (version |v)?1 1)?
sspl-1.0 | 1 | server | server side public license( (version |v)?1)?
elastic-2.0 | 1 | elastic | elastic license( (version |v)?2( 0)?)?
commons-clause | 1 | clause | commons clause( license condition)?
polyform | 1 | polyform | polyform (noncommercial|small business|shield|perimeter|strict|internal use) license( 1 0 0)?
hippocratic | 1 | hippocratic | hippocratic license( (version )?[123] [01])?
openrail | 1 | rail | (bigscience |creativeml )?open ?rail( m| s)?( license)?
openrail | 1 | openrail | (bigscience |creativeml )?openrail( m| s)?( license)?
cc0-1.0 | 0 | cc0 | spdx license identifier cc0 1 0
cc0-1.0 | 0 | publicdomain | creativecommons org publicdomain zero 1 0
cc0-1.0 | 1 | cc0 | (creative commons )?cc0( 1 0)?( universal)?
cc0-1.0 | 1 | zero | creative commons zero( (version |v)?1 0)?
cc-by-nc-nd | 0 | creativecommons | creativecommons org licenses by nc nd( [1234] [05])?
cc-by-nc-sa | 0 | creativecommons | creativecommons org licenses by nc sa( [1234] [05])?
cc-by-nc | 0 | creativecommons | creativecommons org licenses by nc( [1234] [05])?
cc-by-nd | 0 | creativecommons | creativecommons org licenses by nd( [1234] [05])?
cc-by-sa | 0 | creativecommons | creativecommons org licenses by sa( [1234] [05])?
cc-by-plain | 0 | creativecommons | creativecommons org licenses by( [1234] [05])?
cc-by-nc-nd | 0 | licensed | licensed under (a |the )?cc by nc nd( [1234] [05])?
cc-by-nc-sa | 0 | licensed | licensed under (a |the )?cc by nc sa( [1234] [05])?
cc-by-nc | 0 | licensed | licensed under (a |the )?cc by nc( [1234] [05])?
cc-by-nd | 0 | licensed | licensed under (a |the )?cc by nd( [1234] [05])?
cc-by-sa | 0 | licensed | licensed under (a |the )?cc by sa( [1234] [05])?
cc-by-nc-nd | 1 | cc by | cc by nc nd( [1234] [05])?
cc-by-nc-sa | 1 | cc by | cc by nc sa( [1234] [05])?
cc-by-nc | 1 | cc by | cc by nc( [1234] [05])?
cc-by-nd | 1 | cc by | cc by nd( [1234] [05])?
cc-by-sa | 1 | cc by | cc by sa( [1234] [05])?
cc-by-nc-nd | 1 | attribution | creative commons attribution non ?commercial no ?deriv(ative)?s?( works)?( [1234] [05])?
cc-by-nc-sa | 1 | attribution | creative commons attribution non ?commercial share ?alike( [1234] [05])?
cc-by-nc | 1 | attribution | creative commons attribution non ?commercial( [1234] [05])?
cc-by-nd | 1 | attribution | creative commons attribution no ?deriv(ative)?s?( works)?( [1234] [05])?
cc-by-sa | 1 | attribution | creative commons attribution share ?alike( [1234] [05])?
cc-by-plain | 1 | attribution | creative commons attribution( [1234] [05])?( international| unported)?
creative-commons | 2 | creative | creative commons( licen[cs]e)?
public-domain | 0 | domain | (released|dedicated|placed) (in|to|into) the public domain
public-domain | 2 | domain | (is |are )?in the public domain
proprietary | 0 | confidential | proprietary and confidential
proprietary | 0 | prohibited | unauthori[sz]ed (copying|use|reproduction|distribution) .{0,60}strictly prohibited
proprietary | 1 | proprietary | proprietary licen[cs]e
proprietary | 1 | reproduced | no part of this .{1,40} may be reproduced
proprietary | 1 | permission | (used|reprinted|reproduced) (with|by) permission
end-user-license | 1 | user | end user licen[cs]e agreement
end-user-license | 2 | eula | (this )?eula
copyright-notice | 1 | copyright | copyright (c )?(19|20)[0-9][0-9]( (19|20)[0-9][0-9])?
copyright-notice | 2 | copyright | copyright (holder|owner|notice)s?
warranty-disclaimer | 2 | warranty | without (any )?warranty( of any kind)?
warranty-disclaimer | 2 | warranties | without warranties or conditions of any kind
open-source | 2 | licen | (licensed|released) under an? open source licen[cs]e
"""

# Phrases that are always reported under their label, whatever else covers them.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


class Signature(NamedTuple):
    """A parsed signature; ``order`` is its place in the list."""

    order: int
    label: str
    strength: int
    keyword: str
    regex: str


def signatures(text: str = SIGNATURES) -> list[Signature]:
    """The signatures of a list in the format above."""
    out = []
    for line in filter(str.strip, text.splitlines()):
        label, strength, keyword, regex = (part.strip() for part in line.split(" | ", 3))
        out.append(Signature(len(out), label, int(strength), keyword, regex))
    return out

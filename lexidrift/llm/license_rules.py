"""Signature rules for licence notices.

Each line names a licence and gives the patterns of its notices, separated by
``;``.  Patterns are regular expressions over lower-cased words with one space
between them (``Apache-2.0`` reads ``apache 2 0``) and match whole words only.
Earlier lines and earlier patterns have priority.
"""

SIGNATURES = r"""
agpl-3.0-or-later | gnu affero general public license (?:version 3|v3) or (?:any )?later; agpl ?v?3(?: 0)? or later; agpl 3 0\+?
agpl-3.0 | gnu affero general public license (?:as published by .{0,60})?(?:version 3|v3); affero gpl (?:version )?v?3; agpl ?v?3(?: 0)?(?: only)?
agpl | gnu affero general public license; affero general public license; affero gpl
lgpl-3.0 | gnu lesser general public license (?:version 3|v3); lesser gpl (?:version )?v?3; lgpl ?v?3(?: 0)?(?: only)?
lgpl-2.1 | gnu lesser general public license (?:version 2 1|v2 1); lesser gpl (?:version )?v?2 1; lgpl ?v?2 1(?: only)?
lgpl-2.0 | gnu library general public license(?: version 2| v2)?; library gpl (?:version )?v?2; lgpl ?v?2 0(?: only)?
lgpl | gnu lesser general public license; lesser general public license; gnu lgpl
gpl-3.0-or-later | gnu general public license (?:version 3|v3) or (?:any )?later; gpl ?v?3(?: 0)? or later; version 3 of the license or at your option any later version
gpl-3.0 | gnu general public license (?:as published by .{0,60})?(?:version 3|v3); gnu gpl (?:version )?v?3; gpl ?v?3(?: 0)?(?: only)?
gpl-2.0-or-later | gnu general public license (?:version 2|v2) or (?:any )?later; gpl ?v?2(?: 0)? or later; version 2 of the license or at your option any later version
gpl-2.0-classpath | gpl ?v?2(?: 0)? with classpath exception; classpath exception to the gpl; gnu classpath exception
gpl-2.0 | gnu general public license (?:as published by .{0,60})?(?:version 2|v2); gnu gpl (?:version )?v?2; gpl ?v?2(?: 0)?(?: only)?
gpl-1.0 | gnu general public license (?:version 1|v1); gpl ?v?1(?: 0)?(?: only)?
gfdl-1.3 | gnu free documentation license (?:version 1 3|v1 3); gfdl ?v?1 3
gfdl-1.2 | gnu free documentation license (?:version 1 2|v1 2); gfdl ?v?1 2
gfdl | gnu free documentation license; gnu fdl
apache-2.0 | apache license (?:version |v)?2(?: 0)?; apache software license (?:version |v)?2(?: 0)?; apache 2 0; apache org licenses license 2 0; asl ?2 0
apache-1.1 | apache license (?:version |v)?1 1; apache software license (?:version |v)?1 1; apache 1 1
apache-1.0 | apache license (?:version |v)?1 0; apache software license (?:version |v)?1 0; apache 1 0
mit-0 | mit no attribution(?: license)?; mit 0 license
x11 | x11 license; mit x11(?: license)?
expat | expat license; mit expat(?: license)?
mit | permission is hereby granted free of charge to any person obtaining a copy; opensource org licenses mit; released under the mit license; licensed under (?:the )?mit
bsd-4-clause | bsd 4 clause(?: license)?; four clause bsd license; original bsd license
bsd-3-clause-clear | bsd 3 clause clear(?: license)?; clear bsd license
bsd-3-clause | bsd 3 clause(?: license)?; three clause bsd license; (?:new|revised|modified) bsd license; neither the name of .{0,80} nor the names of its contributors may be used
bsd-2-clause-patent | bsd 2 clause plus patent; bsd 2 clause patent license
bsd-2-clause | bsd 2 clause(?: license)?; two clause bsd license; (?:simplified|freebsd) (?:bsd )?license
0bsd | 0bsd; bsd zero clause license; zero clause bsd
bsd | bsd license; bsd style license; redistribution and use in source and binary forms with or without modification are permitted
isc | isc license; permission to use copy modify and or distribute this software for any purpose with or without fee
mpl-2.0 | mozilla public license (?:version |v)?2(?: 0)?; mpl ?v?2 0; mozilla org mpl 2 0
mpl-1.1 | mozilla public license (?:version |v)?1 1; mpl ?v?1 1
mpl | mozilla public license
epl-2.0 | eclipse public license (?:version |v)?2(?: 0)?; epl ?v?2 0
epl-1.0 | eclipse public license (?:version |v)?1(?: 0)?; epl ?v?1 0
epl | eclipse public license
edl-1.0 | eclipse distribution license(?: version| v)? ?1 0; eclipse distribution license
cddl-1.1 | common development and distribution license (?:version |v)?1 1; cddl ?v?1 1
cddl-1.0 | common development and distribution license(?: version 1 0| v1 0)?; cddl ?v?1 0
cpl-1.0 | common public license(?: version 1 0| v1 0)?; cpl ?v?1 0
ipl-1.0 | ibm public license(?: version 1 0| v1 0)?
eupl-1.2 | european union public licen[cs]e (?:version |v)?1 2; eupl ?v?1 2
eupl-1.1 | european union public licen[cs]e (?:version |v)?1 1; eupl ?v?1 1
cecill-2.1 | cecill (?:free software license agreement )?(?:version |v)?2 1
cecill-b | cecill b(?: free software license agreement)?
cecill-c | cecill c(?: free software license agreement)?
artistic-2.0 | artistic license (?:version |v)?2(?: 0)?; artistic 2 0
artistic-1.0 | artistic license (?:version |v)?1(?: 0)?; artistic 1 0; perl artistic license
bsl-1.0 | boost software license(?: version 1 0| v1 0)?; bsl 1 0; boost org license 1 0
busl-1.1 | business source license(?: version)?(?: 1 1)?; busl 1 1
sspl-1.0 | server side public license(?: version 1| v1)?; sspl(?: ?v?1)?
elastic-2.0 | elastic license (?:version |v)?2(?: 0)?; elastic 2 0 license
zlib | zlib license; zlib libpng license; this software is provided as is without any express or implied warranty in no event will the authors be held liable
libpng | libpng license; png reference library license
unlicense | the unlicense; unlicense org; this is free and unencumbered software released into the public domain
wtfpl | wtfpl; do what the fuck you want to public license
cc0-1.0 | cc0(?: 1 0)?(?: universal)?; creative commons zero(?: v?1 0)?; creativecommons org publicdomain zero 1 0
pddl-1.0 | open data commons public domain dedication(?: and)? license; pddl 1 0
odbl-1.0 | open (?:data commons open )?database license(?: v?1 0)?; odbl(?: ?v?1 0)?
odc-by-1.0 | open data commons attribution license(?: v?1 0)?; odc by(?: 1 0)?
cc-by-nc-nd-4.0 | cc by nc nd (?:v ?)?4 0; creative commons attribution non ?commercial no ?deriv(?:ative)?s 4 0; creativecommons org licenses by nc nd 4 0
cc-by-nc-nd-3.0 | cc by nc nd (?:v ?)?3 0; creative commons attribution non ?commercial no ?deriv(?:ative)?s 3 0; creativecommons org licenses by nc nd 3 0
cc-by-nc-nd | cc by nc nd; creative commons attribution non ?commercial no ?deriv(?:ative)?s; creativecommons org licenses by nc nd
cc-by-nc-sa-4.0 | cc by nc sa (?:v ?)?4 0; creative commons attribution non ?commercial share ?alike 4 0; creativecommons org licenses by nc sa 4 0
cc-by-nc-sa-3.0 | cc by nc sa (?:v ?)?3 0; creative commons attribution non ?commercial share ?alike 3 0; creativecommons org licenses by nc sa 3 0
cc-by-nc-sa | cc by nc sa; creative commons attribution non ?commercial share ?alike; creativecommons org licenses by nc sa
cc-by-nc-4.0 | cc by nc (?:v ?)?4 0; creative commons attribution non ?commercial 4 0; creativecommons org licenses by nc 4 0
cc-by-nc-3.0 | cc by nc (?:v ?)?3 0; creative commons attribution non ?commercial 3 0; creativecommons org licenses by nc 3 0
cc-by-nc | cc by nc; creative commons attribution non ?commercial; creativecommons org licenses by nc
cc-by-nd-4.0 | cc by nd (?:v ?)?4 0; creative commons attribution no ?deriv(?:ative)?s 4 0; creativecommons org licenses by nd 4 0
cc-by-nd | cc by nd; creative commons attribution no ?deriv(?:ative)?s; creativecommons org licenses by nd
cc-by-sa-4.0 | cc by sa (?:v ?)?4 0; creative commons attribution share ?alike 4 0; creativecommons org licenses by sa 4 0
cc-by-sa-3.0 | cc by sa (?:v ?)?3 0; creative commons attribution share ?alike 3 0; creativecommons org licenses by sa 3 0
cc-by-sa | cc by sa; creative commons attribution share ?alike; creativecommons org licenses by sa
cc-by-4.0 | cc by (?:v ?)?4 0; creative commons attribution (?:international )?4 0; creativecommons org licenses by 4 0
cc-by-3.0 | cc by (?:v ?)?3 0; creative commons attribution (?:unported )?3 0; creativecommons org licenses by 3 0
cc | creative commons license; creative commons attribution
ofl-1.1 | sil open font license(?: version 1 1| v1 1)?; ofl ?1 1; scripts sil org ofl
ubuntu-font-1.0 | ubuntu font licen[cs]e(?: version)?(?: 1 0)?
ncsa | university of illinois ncsa open source license; ncsa open source license
postgresql | postgresql licen[cs]e
openssl | openssl license; openssl toolkit license
python-2.0 | python software foundation license(?: version)?(?: 2)?; psf license(?: agreement)?(?: version)?(?: 2)?
php-3.01 | php license(?: version| v)?(?: ?3 01)?
ruby | ruby license; ruby s license
vim | vim license
w3c | w3c software notice and license; w3c software(?: and document)? license
unicode | unicode license agreement; unicode terms of use license
ms-pl | microsoft public license; ms pl
ms-rl | microsoft reciprocal license; ms rl
osl-3.0 | open software license (?:version |v)?3 0; osl 3 0
afl-3.0 | academic free license (?:version |v)?3 0; afl 3 0
upl-1.0 | universal permissive license(?: version| v)?(?: ?1 0)?; upl 1 0
json | json license; the software shall be used for good not evil
beerware | beer ?ware license
openrail-m | (?:creativeml |bigscience )?open ?rail(?: m)? license; (?:creativeml|bigscience) openrail m; responsible ai license
public-domain | (?:released|placed|dedicated) (?:in|into|to) the public domain; public domain dedication
all-rights-reserved | all rights reserved
proprietary | proprietary and confidential; unauthorized copying of this file .{0,40}is strictly prohibited; commercial license agreement; end user license agreement
"""

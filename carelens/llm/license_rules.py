"""Signatures of licences: what their names look like in running text.

A name is written as lower-case words; a space stands for any run of punctuation and white space, so 'cc by'
also finds 'CC-BY'. A version is written as <2.0> and found as '2.0', 'v2.0', 'version 2.0' or, for whole
versions, '2'. The second field is a word or part of one that every match holds.
"""

from __future__ import annotations

# (label, keyword, name)
NAMES = [
    # GNU licences
    ("agpl-1.0", "affero", r"affero general public licen[cs]e <1.0>"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero (?:general public licen[cs]e|gpl) <3.0>"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl <3.0>"),
    ("gpl-1.0", "general public", r"general public licen[cs]e <1.0>"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public licen[cs]e <2.0>(?: only)?"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl <2.0>(?: only)?"),
    ("gpl-2.0-or-later", "later", r"(?:gnu )?(?:general public licen[cs]e|gpl) <2.0> or (?:at your option )?(?:any )?later(?: version)?"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public licen[cs]e <3.0>(?: only)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl <3.0>(?: only)?"),
    ("gpl-3.0-or-later", "later", r"(?:gnu )?(?:general public licen[cs]e|gpl) <3.0> or (?:at your option )?(?:any )?later(?: version)?"),
    ("lgpl-2.0", "library", r"(?:gnu )?library general public licen[cs]e <2.0>"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public licen[cs]e <2.1>"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl <2.1>"),
    ("lgpl-3.0", "lesser", r"(?:gnu )?lesser general public licen[cs]e <3.0>"),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl <3.0>"),
    ("gfdl-1.1", "documentation", r"(?:gnu )?free documentation licen[cs]e <1.1>"),
    ("gfdl-1.2", "documentation", r"(?:gnu )?free documentation licen[cs]e <1.2>"),
    ("gfdl-1.3", "documentation", r"(?:gnu )?free documentation licen[cs]e <1.3>"),
    # Permissive licences
    ("mit", "mit", r"(?:the )?mit (?:open source )?licen[cs]ed?"),
    ("mit", "mit", r"licen[cs]ed under (?:the )?(?:terms of the )?mit"),
    ("mit", "permission is hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit-0", "no attribution", r"mit no attribution"),
    ("expat", "expat", r"expat licen[cs]e"),
    ("x11", "x11", r"x11 licen[cs]e"),
    ("isc", "isc", r"isc licen[cs]e"),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("apache-1.0", "apache", r"apache (?:software )?licen[cs]e <1.0>"),
    ("apache-1.1", "apache", r"apache (?:software )?licen[cs]e <1.1>"),
    ("apache-2.0", "apache", r"(?:the )?apache (?:software )?(?:licen[cs]e )?<2.0>(?: licen[cs]e)?"),
    ("0bsd", "bsd", r"(?:zero clause bsd|bsd zero clause|0bsd|bsd 0 clause)(?: licen[cs]e)?"),
    ("bsd-1-clause", "bsd", r"(?:1|one) clause bsd|bsd (?:1|one) clause"),
    ("bsd-2-clause", "bsd", r"(?:(?:2|two) clause|simplified|freebsd) bsd|bsd (?:2|two) clause"),
    ("bsd-3-clause", "bsd", r"(?:(?:3|three) clause|new|revised|modified) bsd|bsd (?:3|three) clause"),
    ("bsd-4-clause", "bsd", r"(?:(?:4|four) clause|original|old) bsd|bsd (?:4|four) clause"),
    ("bsd-3-clause", "redistribution and use", r"neither the name of .{1,200}? may be used to endorse or promote products derived from this software"),
    ("bsd-2-clause", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e"),
    ("libpng", "libpng", r"libpng licen[cs]e"),
    ("bsl-1.0", "boost", r"boost software licen[cs]e(?: <1.0>)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain"),
    ("wtfpl", "wtfpl", r"wtfpl|do what the fuck you want to public licen[cs]e"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa (?:open source )?licen[cs]e"),
    ("python-2.0", "python", r"python (?:software foundation )?licen[cs]e(?: <2.0>)?"),
    ("php-3.01", "php", r"php licen[cs]e(?: <3.01>)?"),
    ("ruby", "ruby", r"ruby licen[cs]e"),
    ("artistic-1.0", "artistic", r"artistic licen[cs]e <1.0>"),
    ("artistic-2.0", "artistic", r"artistic licen[cs]e <2.0>"),
    ("openssl", "openssl", r"openssl licen[cs]e"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("curl", "curl", r"curl licen[cs]e"),
    ("unicode-3.0", "unicode", r"unicode licen[cs]e(?: (?:agreement|<3.0>))?"),
    ("icu", "icu", r"icu licen[cs]e"),
    ("w3c", "w3c", r"w3c software (?:notice|and document) (?:and )?licen[cs]e"),
    ("afl-3.0", "academic", r"academic free licen[cs]e <3.0>"),
    ("ecl-2.0", "educational", r"educational community licen[cs]e <2.0>"),
    ("upl-1.0", "universal", r"universal permissive licen[cs]e(?: <1.0>)?"),
    ("blueoak-1.0.0", "blue oak", r"blue oak model licen[cs]e"),
    ("mulan-2.0", "mulan", r"mulan p(?:ermissive )?s(?:oftware )?l(?:icen[cs]e)?(?: <2.0>)?"),
    ("vim", "vim", r"vim licen[cs]e"),
    ("beerware", "beer", r"beer ?ware licen[cs]e"),
    # Weak and strong copyleft of others
    ("mpl-1.0", "mozilla", r"mozilla public licen[cs]e <1.0>"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[cs]e <1.1>"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[cs]e <2.0>"),
    ("mpl-2.0", "mpl", r"mpl <2.0>"),
    ("epl-1.0", "eclipse", r"eclipse public licen[cs]e <1.0>"),
    ("epl-2.0", "eclipse", r"eclipse public licen[cs]e <2.0>"),
    ("edl-1.0", "eclipse", r"eclipse distribution licen[cs]e <1.0>"),
    ("cddl-1.0", "distribution licen", r"common development and distribution licen[cs]e(?: cddl)?(?: <1.0>)?"),
    ("cddl-1.1", "distribution licen", r"common development and distribution licen[cs]e(?: cddl)? <1.1>"),
    ("cpl-1.0", "common public", r"common public licen[cs]e <1.0>"),
    ("ipl-1.0", "ibm", r"ibm public licen[cs]e <1.0>"),
    ("eupl-1.1", "european union", r"european union public licen[cs]e <1.1>"),
    ("eupl-1.2", "european union", r"european union public licen[cs]e <1.2>"),
    ("osl-3.0", "open software", r"open software licen[cs]e <3.0>"),
    ("apsl-2.0", "apple", r"apple public source licen[cs]e <2.0>"),
    ("qpl-1.0", "q public", r"q public licen[cs]e"),
    ("cecill-2.1", "cecill", r"cecill(?: free software licen[cs]e agreement)?(?: <2.1>)?"),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[cs]e"),
    ("sspl-1.0", "server side", r"server side public licen[cs]e(?: <1.0>)?"),
    ("busl-1.1", "business source", r"business source licen[cs]e(?: <1.1>)?"),
    ("elastic-2.0", "elastic", r"elastic licen[cs]e(?: <2.0>)?"),
    ("polyform-noncommercial-1.0", "polyform", r"polyform noncommercial licen[cs]e(?: <1.0>)?"),
    ("commons-clause", "commons clause", r"commons clause(?: licen[cs]e condition)?"),
    # Data, content, fonts and models
    ("cc0-1.0", "cc0", r"cc0(?: <1.0>)?(?: universal)?"),
    ("public-domain", "public domain", r"(?:released into|dedicated to|in) the public domain"),
    ("pddl-1.0", "public domain", r"(?:open data commons )?public domain dedication and licen[cs]e"),
    ("odbl-1.0", "open database", r"open (?:data commons )?(?:open )?database licen[cs]e"),
    ("odc-by-1.0", "open data commons", r"open data commons attribution licen[cs]e"),
    ("cdla-permissive-2.0", "community data", r"community data licen[cs]e agreement permissive"),
    ("cdla-sharing-1.0", "community data", r"community data licen[cs]e agreement sharing"),
    ("ogl-3.0", "open government", r"open government licen[cs]e(?: <3.0>)?"),
    ("ofl-1.1", "open font", r"(?:sil )?open font licen[cs]e(?: <1.1>)?"),
    ("openrail", "openrail", r"(?:creativeml |bigscience )?(?:open ?rail(?: m)?|rail) licen[cs]e"),
    ("free-art-1.3", "free art", r"free art licen[cs]e(?: <1.3>)?"),
    # Notices without a named licence
    ("copyright", "copyright", r"copyright (?:c )?(?:19|20)[0-9][0-9]"),
    ("proprietary", "proprietary", r"proprietary and confidential|confidential and proprietary"),
    ("no-redistribution", "without", r"may not be (?:reproduced|copied|redistributed) .{0,80}?without (?:the )?(?:prior )?(?:express )?(?:written )?permission"),
]

# Families named without a version; any versioned name that holds one of these takes its place.
FAMILIES = [
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e"),
    ("lgpl", "general public", r"(?:gnu )?(?:lesser|library) general public licen[cs]e"),
    ("gpl", "general public", r"gnu general public licen[cs]e"),
    ("gfdl", "documentation", r"gnu free documentation licen[cs]e"),
    ("apache", "apache", r"apache (?:software )?licen[cs]e"),
    ("bsd", "bsd", r"bsd(?: style)? licen[cs]e"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e"),
    ("epl", "eclipse", r"eclipse public licen[cs]e"),
    ("creative-commons", "creative commons", r"creative commons(?: [a-z]+){0,4} licen[cs]e"),
]

# The elements of Creative Commons licences, as short and full names; each exists in every listed version.
CC_ELEMENTS = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nd": "attribution no ?deriv(?:ative)?s(?: works)?",
    "by-nc": "attribution non ?commercial",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s(?: works)?",
}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

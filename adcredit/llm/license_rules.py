"""Signature rules of the license scan.

A rule is (label, priority, keyword, pattern).  The pattern is a regular expression over
lower-cased text in which a space stands for any run of characters other than letters
and digits.  It is only tried on texts that hold the keyword.  Priorities: 95 a license's
own wording, 90 an SPDX tag, 80 a notice that grants a license, 70 a link, 60 a name,
40 a general statement.
"""

RULES = [
    # The licenses' own wording.
    ("mit", 95, "free of charge", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", 95, "warranty of any kind", r"the software is provided as is without warranty of any kind express or implied"),
    ("isc", 95, "with or without fee", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"),
    ("bsd", 95, "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", 95, "endorse", r"neither the name of .{1,80}? may be used to endorse or promote products"),
    ("bsd-4-clause", 95, "advertising materials", r"all advertising materials mentioning features or use of this software must display"),
    ("zlib", 95, "misrepresented", r"the origin of this software must not be misrepresented"),
    ("unlicense", 95, "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", 95, "you just do", r"you just do what the \w+ you want to"),
    ("boost-1.0", 95, "machine executable", r"machine executable object code generated by a source language processor"),
    ("gpl-2.0", 95, "59 temple", r"free software foundation inc 59 temple place"),
    ("gpl", 95, "redistribute it", r"you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", 95, "redistribute it", r"you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("agpl-3.0", 95, "redistribute it", r"you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("mpl-2.0", 95, "mozilla", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1.1", 95, "mozilla", r"the contents of this file are subject to the mozilla public license version 1 1"),
    ("epl-1.0", 95, "accompanying materials", r"accompanying materials are made available under the terms of the eclipse public license v1 0"),
    ("epl-2.0", 95, "accompanying materials", r"accompanying materials are made available under the terms of the eclipse public license (?:v )?2 0"),
    ("cddl-1.0", 95, "common development", r"the contents of this file are subject to the terms of the common development and distribution license"),
    ("apache-2.0", 95, "except in compliance", r"you may not use this file except in compliance with the license"),
    ("apache-1.1", 95, "apache software foundation", r"this product includes software developed by the apache software foundation"),
    ("openssl", 95, "openssl", r"this product includes software developed by the openssl project"),
    ("ofl-1.1", 95, "reserved font", r"reserved font name"),
    ("artistic-2.0", 95, "standard version", r"you may distribute verbatim copies of the source form of the standard version"),
    ("cc0-1.0", 95, "waives", r"affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("postgresql", 95, "without a written agreement", r"for any purpose without fee and without a written agreement is hereby granted"),
    # SPDX tags.
    ("mit", 90, "spdx", r"spdx license identifier mit(?: 0)?"),
    ("apache-2.0", 90, "spdx", r"spdx license identifier apache 2 0"),
    ("gpl-2.0", 90, "spdx", r"spdx license identifier gpl 2 0(?: only| or later)?"),
    ("gpl-3.0", 90, "spdx", r"spdx license identifier gpl 3 0(?: only| or later)?"),
    ("lgpl-2.1", 90, "spdx", r"spdx license identifier lgpl 2 1(?: only| or later)?"),
    ("lgpl-3.0", 90, "spdx", r"spdx license identifier lgpl 3 0(?: only| or later)?"),
    ("agpl-3.0", 90, "spdx", r"spdx license identifier agpl 3 0(?: only| or later)?"),
    ("bsd-2-clause", 90, "spdx", r"spdx license identifier bsd 2 clause"),
    ("bsd-3-clause", 90, "spdx", r"spdx license identifier bsd 3 clause"),
    ("isc", 90, "spdx", r"spdx license identifier isc"),
    ("mpl-2.0", 90, "spdx", r"spdx license identifier mpl 2 0"),
    ("epl-2.0", 90, "spdx", r"spdx license identifier epl 2 0"),
    ("cc0-1.0", 90, "spdx", r"spdx license identifier cc0 1 0"),
    ("cc-by-4.0", 90, "spdx", r"spdx license identifier cc by 4 0"),
    ("cc-by-sa-4.0", 90, "spdx", r"spdx license identifier cc by sa 4 0"),
    ("unlicense", 90, "spdx", r"spdx license identifier unlicense"),
    ("zlib", 90, "spdx", r"spdx license identifier zlib"),
    ("boost-1.0", 90, "spdx", r"spdx license identifier bsl 1 0"),
    ("other-spdx", 60, "spdx", r"spdx license identifier [0-9a-z]+"),
    # Notices that grant a license.
    ("mit", 80, "mit", r"(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of the )?mit(?: x11)?(?: license)?"),
    ("apache-2.0", 80, "apache", r"(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of the )?apache(?: software)? license(?: version)?(?: v)? ?2(?: 0)?"),
    ("apache-1.1", 80, "apache", r"(?:licensed|released|distributed|available) under (?:the )?(?:terms of the )?apache(?: software)? license(?: version)? 1 1"),
    ("apache", 75, "apache", r"(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of the )?apache(?: software)? license"),
    ("gpl-2.0", 80, "general public", r"general public license(?: as published by the free software foundation)? (?:either )?(?:version|v) ?2"),
    ("gpl-3.0", 80, "general public", r"general public license(?: as published by the free software foundation)? (?:either )?(?:version|v) ?3"),
    ("gpl", 75, "general public", r"(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of the )?(?:gnu )?general public license"),
    ("gpl", 80, "gpl", r"(?:licensed|released|distributed|available|published) under (?:the )?(?:gnu )?gpl(?: license)?"),
    ("gpl-2.0", 82, "gpl", r"(?:licensed|released|distributed|available) under (?:the )?(?:gnu )?gpl(?: version)? ?v?2"),
    ("gpl-3.0", 82, "gpl", r"(?:licensed|released|distributed|available) under (?:the )?(?:gnu )?gpl(?: version)? ?v?3"),
    ("lgpl-2.1", 82, "lesser general", r"lesser general public license (?:version|v) ?2 1"),
    ("lgpl-3.0", 82, "lesser general", r"lesser general public license (?:version|v) ?3"),
    ("lgpl", 80, "lgpl", r"(?:licensed|released|distributed|available) under (?:the )?(?:gnu )?lgpl"),
    ("agpl-3.0", 82, "affero", r"affero general public license (?:version|v) ?3"),
    ("agpl", 80, "agpl", r"(?:licensed|released|distributed|available) under (?:the )?(?:gnu )?agpl"),
    ("bsd", 80, "bsd", r"(?:licensed|released|distributed|available) under (?:the |a )?(?:terms of the )?bsd(?: style)?(?: license)?"),
    ("bsd-2-clause", 82, "bsd", r"(?:simplified|freebsd|2 clause|two clause) bsd(?: license)?"),
    ("bsd-3-clause", 82, "bsd", r"(?:modified|new|revised|3 clause|three clause) bsd(?: license)?"),
    ("bsd-4-clause", 82, "bsd", r"(?:original|old|4 clause|four clause) bsd(?: license)?"),
    ("isc", 80, "isc", r"(?:licensed|released|distributed) under (?:the )?isc license"),
    ("mpl-2.0", 80, "mozilla public", r"mozilla public license(?: version)?(?: v)? ?2(?: 0)?"),
    ("mpl-1.1", 80, "mozilla public", r"mozilla public license(?: version)?(?: v)? ?1 1"),
    ("epl-1.0", 80, "eclipse public", r"eclipse public license(?: version)?(?: v)? ?1(?: 0)?"),
    ("epl-2.0", 80, "eclipse public", r"eclipse public license(?: version)?(?: v)? ?2(?: 0)?"),
    ("eupl-1.1", 80, "european union public", r"european union public licen[cs]e(?: version)?(?: v)? ?1 1"),
    ("eupl-1.2", 80, "european union public", r"european union public licen[cs]e(?: version)?(?: v)? ?1 2"),
    ("cc-by-4.0", 80, "cc by", r"(?:licensed|released|available) under (?:a |the )?cc by 4 0"),
    ("cc-by-3.0", 80, "cc by", r"(?:licensed|released|available) under (?:a |the )?cc by 3 0"),
    ("cc-by-sa-4.0", 82, "cc by", r"(?:licensed|released|available) under (?:a |the )?cc by sa 4 0"),
    ("cc-by-sa-3.0", 82, "cc by", r"(?:licensed|released|available) under (?:a |the )?cc by sa 3 0"),
    ("cc-by-nc-4.0", 82, "cc by", r"(?:licensed|released|available) under (?:a |the )?cc by nc 4 0"),
    ("cc-by-nc-3.0", 82, "cc by", r"(?:licensed|released|available) under (?:a |the )?cc by nc 3 0"),
    ("cc-by-nd-4.0", 82, "cc by", r"(?:licensed|released|available) under (?:a |the )?cc by nd 4 0"),
    ("cc-by-nc-sa-4.0", 84, "cc by", r"(?:licensed|released|available) under (?:a |the )?cc by nc sa 4 0"),
    ("cc-by-nc-nd-4.0", 84, "cc by", r"(?:licensed|released|available) under (?:a |the )?cc by nc nd 4 0"),
    ("cc0-1.0", 80, "cc0", r"(?:licensed|released|available|dedicated) under (?:the )?cc0(?: 1 0)?"),
    ("cc-by", 78, "creative commons", r"creative commons attribution(?: license)?"),
    ("cc-by-4.0", 80, "creative commons", r"creative commons attribution 4 0(?: international)?"),
    ("cc-by-3.0", 80, "creative commons", r"creative commons attribution 3 0(?: unported)?"),
    ("cc-by-sa", 79, "creative commons", r"creative commons attribution share ?alike"),
    ("cc-by-sa-4.0", 82, "creative commons", r"creative commons attribution share ?alike 4 0(?: international)?"),
    ("cc-by-sa-3.0", 82, "creative commons", r"creative commons attribution share ?alike 3 0(?: unported)?"),
    ("cc-by-nc", 79, "creative commons", r"creative commons attribution non ?commercial"),
    ("cc-by-nc-4.0", 82, "creative commons", r"creative commons attribution non ?commercial 4 0(?: international)?"),
    ("cc-by-nc-sa", 81, "creative commons", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc-sa-4.0", 84, "creative commons", r"creative commons attribution non ?commercial share ?alike 4 0"),
    ("cc-by-nc-nd", 81, "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s"),
    ("cc-by-nd", 79, "creative commons", r"creative commons attribution no ?deriv(?:ative)?s"),
    ("cc0-1.0", 80, "creative commons", r"creative commons (?:zero|cc0|public domain dedication)"),
    ("unlicense", 80, "unlicense", r"(?:licensed|released) under (?:the )?unlicense"),
    ("boost-1.0", 80, "boost software", r"boost software license(?: version)?(?: 1 0)?"),
    ("wtfpl", 80, "wtfpl", r"(?:licensed|released) under (?:the )?wtfpl"),
    ("artistic-2.0", 80, "artistic license", r"artistic license(?: version)? 2(?: 0)?"),
    ("artistic-1.0", 80, "artistic license", r"artistic license(?: version)? 1(?: 0)?"),
    ("python-2.0", 80, "python software", r"python software foundation license(?: version)?(?: 2)?"),
    ("php-3.01", 80, "php license", r"php license(?: version)? 3 01"),
    ("gfdl-1.2", 80, "free documentation", r"gnu free documentation license(?: version)? 1 2"),
    ("gfdl-1.3", 80, "free documentation", r"gnu free documentation license(?: version)? 1 3"),
    ("odbl-1.0", 80, "open database", r"open database license(?: version)?(?: v)?(?: 1 0)?"),
    ("odc-by-1.0", 80, "open data commons", r"open data commons attribution license"),
    ("pddl-1.0", 80, "open data commons", r"open data commons public domain dedication"),
    ("ogl-uk-3.0", 80, "open government", r"open government licen[cs]e(?: v)? ?3(?: 0)?"),
    ("openrail", 80, "rail", r"(?:bigscience |creativeml )?open ?rail(?: m)?(?: license)?"),
    ("public-domain", 80, "public domain", r"(?:released|placed|dedicated|put) (?:in|into|to) the public domain"),
    ("proprietary", 80, "proprietary", r"proprietary and confidential"),
    ("proprietary", 80, "unauthorized copying", r"unauthorized copying of this (?:file|document|work)"),
    ("proprietary", 80, "written permission", r"without (?:the )?(?:prior |express )*written permission of"),
    ("business-source", 80, "business source", r"business source license(?: 1 1)?"),
    ("sspl-1.0", 80, "server side public", r"server side public license"),
    ("elastic-2.0", 80, "elastic license", r"elastic license(?: 2 0)?"),
    ("commons-clause", 80, "commons clause", r"commons clause"),
    # Links to a license's text.
    ("mit", 70, "opensource.org", r"opensource org licen[cs]es mit(?: license)?(?: php| html)?"),
    ("apache-2.0", 70, "apache.org", r"apache org licenses license 2 0"),
    ("gpl", 70, "gnu.org", r"gnu org (?:licenses gpl|copyleft gpl)"),
    ("lgpl", 70, "gnu.org", r"gnu org (?:licenses lgpl|copyleft lesser)"),
    ("agpl", 70, "gnu.org", r"gnu org licenses agpl"),
    ("gfdl", 70, "gnu.org", r"gnu org licenses fdl"),
    ("mpl-2.0", 70, "mozilla.org", r"mozilla org mpl 2 0"),
    ("mpl", 68, "mozilla.org", r"mozilla org mpl"),
    ("epl", 70, "eclipse.org", r"eclipse org legal epl"),
    ("bsd-3-clause", 70, "opensource.org", r"opensource org licen[cs]es bsd 3 clause"),
    ("bsd-2-clause", 70, "opensource.org", r"opensource org licen[cs]es bsd 2 clause"),
    ("isc", 70, "opensource.org", r"opensource org licen[cs]es isc"),
    ("cc-by-4.0", 70, "creativecommons", r"creativecommons org licenses by 4 0"),
    ("cc-by-3.0", 70, "creativecommons", r"creativecommons org licenses by 3 0"),
    ("cc-by-sa-4.0", 70, "creativecommons", r"creativecommons org licenses by sa 4 0"),
    ("cc-by-sa-3.0", 70, "creativecommons", r"creativecommons org licenses by sa 3 0"),
    ("cc-by-nc-4.0", 70, "creativecommons", r"creativecommons org licenses by nc 4 0"),
    ("cc-by-nc-sa-4.0", 70, "creativecommons", r"creativecommons org licenses by nc sa 4 0"),
    ("cc-by-nc-nd-4.0", 70, "creativecommons", r"creativecommons org licenses by nc nd 4 0"),
    ("cc-by-nd-4.0", 70, "creativecommons", r"creativecommons org licenses by nd 4 0"),
    ("cc0-1.0", 70, "creativecommons", r"creativecommons org publicdomain zero 1 0"),
    ("public-domain", 70, "creativecommons", r"creativecommons org publicdomain mark 1 0"),
    ("unlicense", 70, "unlicense.org", r"unlicense org"),
    ("boost-1.0", 70, "boost.org", r"boost org license 1 0 txt"),
    ("wtfpl", 70, "wtfpl.net", r"wtfpl net"),
    ("odbl-1.0", 70, "opendatacommons", r"opendatacommons org licenses odbl"),
    # Names with a version, without a word on who grants what.
    ("apache-2.0", 65, "apache", r"apache(?: software)? licen[cs]e(?: version)?(?: v)? ?2(?: 0)?"),
    ("apache-1.1", 65, "apache", r"apache(?: software)? licen[cs]e(?: version)?(?: v)? ?1 1"),
    ("apache-1.0", 64, "apache", r"apache(?: software)? licen[cs]e(?: version)?(?: v)? ?1 0"),
    ("gpl-2.0", 65, "gpl", r"(?:gnu )?gpl(?: version)?(?: v)? ?2(?: 0)?"),
    ("gpl-3.0", 65, "gpl", r"(?:gnu )?gpl(?: version)?(?: v)? ?3(?: 0)?"),
    ("gpl-1.0", 65, "general public", r"general public licen[cs]e (?:version|v) ?1"),
    ("lgpl-2.0", 65, "library general", r"library general public licen[cs]e (?:version|v) ?2"),
    ("lgpl-2.1", 65, "lgpl", r"(?:gnu )?lgpl(?: version)?(?: v)? ?2 1"),
    ("lgpl-3.0", 65, "lgpl", r"(?:gnu )?lgpl(?: version)?(?: v)? ?3(?: 0)?"),
    ("agpl-3.0", 65, "agpl", r"(?:gnu )?agpl(?: version)?(?: v)? ?3(?: 0)?"),
    ("mpl-1.0", 65, "mozilla public", r"mozilla public licen[cs]e(?: version)?(?: v)? ?1 0"),
    ("mpl-2.0", 65, "mpl", r"mpl(?: version)?(?: v)? ?2(?: 0)?"),
    ("mpl-1.1", 65, "mpl", r"mpl(?: version)?(?: v)? ?1 1"),
    ("epl-2.0", 65, "epl", r"epl(?: version)?(?: v)? ?2(?: 0)?"),
    ("epl-1.0", 65, "epl", r"epl(?: version)?(?: v)? ?1(?: 0)?"),
    ("cddl-1.1", 65, "common development", r"common development and distribution licen[cs]e(?: cddl)?(?: version)?(?: v)? ?1 1"),
    ("cddl-1.0", 64, "common development", r"common development and distribution licen[cs]e(?: cddl)?(?: version)?(?: v)? ?1 0"),
    ("bsd-0-clause", 65, "bsd", r"(?:zero clause|0 clause) bsd(?: licen[cs]e)?"),
    ("ofl-1.1", 65, "open font", r"open font licen[cs]e(?: version)?(?: v)? ?1 1"),
    ("cc-by-2.0", 65, "creative commons", r"creative commons attribution 2 0(?: generic)?"),
    ("cc-by-2.5", 65, "creative commons", r"creative commons attribution 2 5(?: generic)?"),
    ("cecill-2.1", 65, "cecill", r"cecill(?: free software licen[cs]e agreement)?(?: version)?(?: v)? ?2 1"),
    ("osl-3.0", 65, "osl", r"osl(?: version)?(?: v)? ?3(?: 0)?"),
    ("vim", 60, "vim", r"vim licen[cs]e"),
    ("cecill", 60, "cecill", r"cecill(?: b| c)?(?: licen[cs]e)?"),
    ("perl", 60, "perl", r"same terms as perl(?: itself)?"),
    ("tcl", 60, "tcl", r"tcl tk licen[cs]e"),
    ("imagemagick", 60, "imagemagick", r"imagemagick licen[cs]e"),
    ("libpng", 60, "libpng", r"libpng licen[cs]e"),
    ("curl", 60, "curl", r"curl licen[cs]e"),
    ("unicode", 60, "unicode", r"unicode(?: data files and software)? licen[cs]e"),
    ("w3c", 60, "w3c", r"w3c(?: software(?: notice)?(?: and)?(?: document)?)? licen[cs]e"),
    # Names on their own.
    ("mit", 60, "mit", r"mit licen[cs]e[d]?"),
    ("mit", 60, "expat", r"expat licen[cs]e"),
    ("x11", 60, "x11", r"x11 licen[cs]e"),
    ("apache", 60, "apache", r"apache(?: software)? licen[cs]e"),
    ("apache-2.0", 62, "apache", r"apache(?: license)? 2(?: 0)? licen[cs]e"),
    ("gpl", 60, "general public", r"(?:gnu )?general public licen[cs]e"),
    ("gpl-2.0", 60, "gplv2", r"(?:gnu )?gplv2"),
    ("gpl-3.0", 60, "gplv3", r"(?:gnu )?gplv3"),
    ("gpl", 58, "gpl", r"gnu gpl"),
    ("lgpl", 62, "general public", r"(?:gnu )?(?:lesser|library) general public licen[cs]e"),
    ("agpl", 62, "affero", r"(?:gnu )?affero general public licen[cs]e"),
    ("lgpl", 58, "lgpl", r"(?:gnu )?lgpl(?:v2|v3)?"),
    ("agpl", 58, "agpl", r"(?:gnu )?agpl(?:v3)?"),
    ("bsd", 60, "bsd", r"bsd licen[cs]e"),
    ("isc", 60, "isc", r"isc licen[cs]e"),
    ("mpl", 60, "mozilla", r"mozilla public licen[cs]e"),
    ("epl", 60, "eclipse", r"eclipse public licen[cs]e"),
    ("cddl", 60, "cddl", r"cddl(?: 1 0| 1 1)?"),
    ("cpl-1.0", 60, "common public", r"common public licen[cs]e"),
    ("eupl", 60, "eupl", r"eupl(?: 1 1| 1 2)?"),
    ("zlib", 60, "zlib", r"zlib(?: libpng)? licen[cs]e"),
    ("cc-by-nc", 60, "cc by", r"cc by nc"),
    ("cc-by-sa", 60, "cc by", r"cc by sa"),
    ("cc-by-nd", 60, "cc by", r"cc by nd"),
    ("cc-by", 58, "cc by", r"cc by"),
    ("cc0", 60, "cc0", r"cc0"),
    ("artistic", 60, "artistic", r"artistic licen[cs]e"),
    ("python", 60, "psf", r"psf licen[cs]e"),
    ("ruby", 60, "ruby", r"ruby licen[cs]e"),
    ("php", 60, "php", r"php licen[cs]e"),
    ("gfdl", 60, "free documentation", r"(?:gnu )?free documentation licen[cs]e"),
    ("ofl", 60, "open font", r"(?:sil )?open font licen[cs]e"),
    ("ms-pl", 60, "microsoft", r"microsoft public licen[cs]e"),
    ("ms-rl", 60, "microsoft", r"microsoft reciprocal licen[cs]e"),
    ("upl-1.0", 60, "universal permissive", r"universal permissive licen[cs]e"),
    ("ncsa", 60, "ncsa", r"(?:university of illinois )?ncsa open source licen[cs]e"),
    ("osl-3.0", 60, "open software", r"open software licen[cs]e(?: 3 0)?"),
    ("afl-3.0", 60, "academic free", r"academic free licen[cs]e(?: 3 0)?"),
    ("apsl-2.0", 60, "apple public", r"apple public source licen[cs]e"),
    ("json", 60, "not evil", r"the software shall be used for good not evil"),
    ("beerware", 60, "beer", r"beer ?ware licen[cs]e"),
    ("mulan-2.0", 60, "mulan", r"mulan (?:permissive|psl)(?: software license)?"),
    ("llama", 60, "llama", r"llama \d(?: \d)? community licen[cs]e"),
    # General statements.
    ("all-rights-reserved", 40, "all rights reserved", r"all rights reserved"),
    ("all-rights-reserved", 42, "rights reserved", r"copyright .{1,60}? all rights reserved"),
    ("some-rights-reserved", 40, "some rights reserved", r"some rights reserved"),
    ("public-domain", 40, "public domain", r"public domain"),
    ("copyright", 30, "copyright", r"copyright(?: c)? (?:19|20)\d\d"),
    ("open-source", 30, "open source", r"open source licen[cs]e"),
    ("free-software", 30, "free software", r"free software licen[cs]e"),
    ("unknown-license", 20, "licensed under", r"licensed under"),
    ("unknown-license", 20, "license", r"see (?:the )?license(?: file)?(?: for details| for more)?"),
]

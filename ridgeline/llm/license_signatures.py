"""The licenses that a scan knows, and the regular expressions that recognise them.

Expressions match a text's lower-cased words with single spaces between them, so
punctuation and line breaks never matter. ``license`` also stands for ``licence``.
"""

from __future__ import annotations

import re
from typing import NamedTuple

# Label, a word that every mention holds (or several, any of them), the name by which the license
# is known anywhere, the shorter name that is clear only in a license notice, and the versions.
LICENSES = [
    ("0bsd", "0bsd zero", "zero clause bsd(?: license)?", "0bsd", ""),
    ("aal", "attribution aal", "attribution assurance license", "aal", ""),
    ("afl", "academic afl", "academic free license", "afl", "1.1 1.2 2.0 2.1 3.0"),
    ("agpl", "affero agpl", "(?:gnu )?affero (?:general public license|gpl)", "(?:gnu )?agpl", "1.0 3.0"),
    ("apache", "apache", "apache (?:software )?license", "apache", "1.0 1.1 2.0"),
    ("apsl", "apple apsl", "apple public source license", "apsl", "1.0 1.1 1.2 2.0"),
    ("artistic", "artistic", "artistic license", "artistic", "1.0 2.0"),
    ("beerware", "beer beerware", "beer ?ware license", "beerware", ""),
    ("bittorrent", "bittorrent", "bittorrent open source license", "bittorrent", "1.0 1.1"),
    ("blueoak", "blue blueoak", "blue oak model license", "blueoak", "1.0"),
    ("bsd-1-clause", "bsd", "(?:bsd 1 clause|1 clause bsd)(?: license)?", "bsd 1 clause", ""),
    ("bsd-2-clause", "bsd freebsd", "(?:(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: license)?|freebsd license)", "bsd 2 clause", ""),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: license)?", "bsd 3 clause", ""),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)(?: license)?", "bsd 4 clause", ""),
    ("bsd", "bsd", "bsd (?:style )?license", "bsd", ""),
    ("bsl", "boost bsl", "boost software license", "(?:boost|bsl)", "1.0"),
    ("busl", "business busl", "business source license", "busl", "1.1"),
    ("bzip2", "bzip2", "bzip2 license", "bzip2", ""),
    ("cal", "cryptographic", "cryptographic autonomy license", "cal", "1.0"),
    ("catosl", "catosl", "computer associates trusted open source license", "catosl", "1.1"),
    ("cc0", "cc0 creative", "(?:cc0|creative commons zero)(?: universal| license)?", "cc0", "1.0"),
    ("cc-by", "cc creative", "(?:cc by|creative commons attribution)(?: international| license)?", "cc by", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-sa", "cc creative", "(?:cc by sa|creative commons attribution share ?alike)(?: license)?", "cc by sa", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc", "cc creative", "(?:cc by nc|creative commons attribution non ?commercial)(?: license)?", "cc by nc", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nd", "cc creative", "(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s)(?: license)?", "cc by nd", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc-sa", "cc creative", "(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: license)?", "cc by nc sa", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc-nd", "cc creative", "(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s)(?: license)?", "cc by nc nd", "1.0 2.0 2.5 3.0 4.0"),
    ("cddl", "cddl distribution", "common development and distribution license", "cddl", "1.0 1.1"),
    ("cdla", "cdla community", "community data license agreement", "cdla(?: permissive| sharing)?", "1.0 2.0"),
    ("cecill", "cecill", "cecill(?: free software)?(?: license)?", "cecill", "1.0 1.1 2.0 2.1"),
    ("cecill-b", "cecill", "cecill b(?: license)?", "cecill b", "1.0"),
    ("cecill-c", "cecill", "cecill c(?: license)?", "cecill c", "1.0"),
    ("cern-ohl", "cern", "cern open hardware licen[cs]e", "cern ohl", "1.1 1.2 2.0"),
    ("cpal", "cpal attribution", "common public attribution license", "cpal", "1.0"),
    ("cpl", "cpl common", "common public license", "cpl", "1.0"),
    ("curl", "curl", "curl license", "curl", ""),
    ("ecl", "educational ecl", "educational community license", "ecl", "1.0 2.0"),
    ("efl", "eiffel", "eiffel forum license", "efl", "1.0 2.0"),
    ("elastic", "elastic", "elastic license", "elastic", "1.0 2.0"),
    ("epl", "eclipse epl", "eclipse public license", "epl", "1.0 2.0"),
    ("eupl", "eupl european", "european union public license", "eupl", "1.0 1.1 1.2"),
    ("fair", "fair", "fair license", "fair license", ""),
    ("gfdl", "gfdl documentation", "(?:gnu )?free documentation license", "(?:gnu )?(?:gfdl|fdl)", "1.1 1.2 1.3"),
    ("gpl", "general gpl", "(?:gnu )?general public license", "(?:gnu )?gpl", "1.0 2.0 3.0"),
    ("hpnd", "historical hpnd", "historical permission notice and disclaimer", "hpnd", ""),
    ("icu", "icu", "icu license", "icu", ""),
    ("ijg", "jpeg ijg", "independent jpeg group license", "ijg", ""),
    ("imagemagick", "imagemagick", "imagemagick license", "imagemagick", ""),
    ("intel", "intel", "intel open source license", "intel open source license", ""),
    ("ipa", "ipa", "ipa font license", "ipa font license", ""),
    ("ipl", "ibm ipl", "ibm public license", "ipl", "1.0"),
    ("isc", "isc", "isc license", "isc", ""),
    ("jasper", "jasper", "jasper license", "jasper", "2.0"),
    ("json", "json", "json license", "json license", ""),
    ("lgpl", "lesser library lgpl", "(?:gnu )?(?:lesser|library) (?:general public license|gpl)", "(?:gnu )?lgpl", "2.0 2.1 3.0"),
    ("libpng", "libpng", "libpng(?: reference library)? license", "libpng", "2.0"),
    ("libtiff", "libtiff", "libtiff license", "libtiff", ""),
    ("lppl", "latex lppl", "latex project public license", "lppl", "1.0 1.1 1.2 1.3"),
    ("lpl", "lucent lpl", "lucent public license", "lpl", "1.0 1.02"),
    ("mit-0", "mit", "mit no attribution(?: license)?", "mit 0", ""),
    ("mit", "mit expat", "(?:mit|expat) license", "(?:mit|expat)", ""),
    ("motosoto", "motosoto", "motosoto license", "motosoto", ""),
    ("mpl", "mozilla mpl", "mozilla public license", "mpl", "1.0 1.1 2.0"),
    ("ms-pl", "microsoft ms", "microsoft public license", "ms pl", ""),
    ("ms-rl", "microsoft ms", "microsoft reciprocal license", "ms rl", ""),
    ("mulan", "mulan", "mulan (?:permissive software|psl) license", "mulan ?psl", "1.0 2.0"),
    ("naist", "naist", "nara institute license", "naist", ""),
    ("nasa", "nasa", "nasa open source agreement", "nasa", "1.3"),
    ("ncsa", "ncsa illinois", "(?:university of illinois )?ncsa open source license", "ncsa", ""),
    ("ngpl", "nethack", "nethack general public license", "ngpl", ""),
    ("nosl", "netizen", "netizen open source license", "nosl", "1.0"),
    ("npl", "netscape npl", "netscape public license", "npl", "1.0 1.1"),
    ("oclc", "oclc", "oclc research public license", "oclc", "2.0"),
    ("odbl", "odbl database", "open (?:data commons )?(?:open )?database license", "odbl", "1.0"),
    ("odc-by", "odc commons", "open data commons attribution license", "odc by", "1.0"),
    ("ofl", "ofl font", "(?:sil )?open font license", "(?:sil )?ofl", "1.0 1.1"),
    ("ogl", "ogl government", "open government license", "ogl(?: uk)?", "1.0 2.0 3.0"),
    ("openssl", "openssl", "openssl license", "openssl", ""),
    ("osl", "osl open", "open software license", "osl", "1.0 1.1 2.0 2.1 3.0"),
    ("pddl", "pddl domain", "public domain dedication and license", "pddl", "1.0"),
    ("php", "php", "php license", "php", "3.0 3.01"),
    ("polyform", "polyform", "polyform [a-z]+ license", "polyform", "1.0"),
    ("postgresql", "postgresql", "postgresql license", "postgresql", ""),
    ("psf", "python psf", "python software foundation license", "psf", "2.0"),
    ("qpl", "qpl qt", "q public license", "qpl", "1.0"),
    ("rpl", "reciprocal rpl", "reciprocal public license", "rpl", "1.1 1.5"),
    ("ruby", "ruby", "ruby license", "ruby", ""),
    ("sleepycat", "sleepycat", "sleepycat license", "sleepycat", ""),
    ("sspl", "sspl server", "server side public license", "sspl", "1.0"),
    ("sugarcrm", "sugarcrm", "sugarcrm public license", "sugarcrm", "1.1"),
    ("unicode", "unicode", "unicode(?: data files and software)? license", "unicode license", ""),
    ("unlicense", "unlicense", "unlicense", "unlicense", ""),
    ("upl", "universal upl", "universal permissive license", "upl", "1.0"),
    ("vim", "vim", "vim license", "vim", ""),
    ("w3c", "w3c", "w3c (?:software (?:notice and )?)?license", "w3c", ""),
    ("watcom", "watcom", "sybase open watcom public license", "watcom", "1.0"),
    ("wtfpl", "wtfpl", "wtfpl", "wtfpl", "2.0"),
    ("x11", "x11", "x11 license", "x11", ""),
    ("zlib", "zlib", "zlib(?: libpng)? license", "zlib", ""),
    ("zpl", "zope zpl", "zope public license", "zpl", "1.1 2.0 2.1"),
]

# Label, a word that the passage holds, and a passage of the license itself.
PASSAGES = [
    ("agpl-3.0", "interact", "interact with it remotely through a computer network"),
    ("apache-2.0", "irrevocable", "perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("apache-2.0", "compliance", "you may not use this file except in compliance with the license"),
    ("artistic", "artistic", "the artistic license preamble"),
    ("beerware", "beer", "(?:you can buy me a|buy me a) beer in return"),
    ("bsd", "redistributions", "redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions", "redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-3-clause", "endorse", "may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software"),
    ("bsl-1.0", "executable", "machine executable object code generated by a source language processor"),
    ("busl", "production", "non production use of the licensed work"),
    ("cc0-1.0", "waives", "waives all of his or her rights to the work worldwide under copyright law"),
    ("cc-by", "credit", "you must give appropriate credit provide a link to the license"),
    ("cc-by-sa", "contributions", "you must distribute your contributions under the same license as the original"),
    ("cc-by-nc", "commercial", "you may not use the material for commercial purposes"),
    ("cc-by-nd", "modified", "you may not distribute the modified material"),
    ("epl", "contributor", "contributor hereby grants recipient a non exclusive worldwide royalty free copyright license"),
    ("gfdl", "invariant", "with no invariant sections no front cover texts and no back cover texts"),
    ("gpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "merchantability", "without even the implied warranty of merchantability or fitness for a particular purpose see the gnu general public license"),
    ("gpl-2.0", "verbatim", "you may copy and distribute verbatim copies of the program s source code"),
    ("gpl-3.0", "propagate", "to propagate a work means to do anything with it"),
    ("isc", "fee", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("lgpl", "library", "a work that uses the library"),
    ("mit", "charge", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "substantial", "shall be included in all copies or substantial portions of the software"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("ofl", "fonts", "the fonts and derivatives however cannot be released under any other type of license"),
    ("openssl", "openssl", "this product includes software developed by the openssl project"),
    ("postgresql", "documentation", "use copy modify and distribute this software and its documentation for any purpose without fee"),
    ("sspl-1.0", "service", "make the functionality of the program or a modified version available to third parties as a service"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "want", "do what the fuck you want to public license"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("zlib", "arising", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("public-domain", "domain", "(?:released into|dedicated to|placed in) the public domain"),
    ("proprietary", "confidential", "(?:proprietary and confidential|confidential and proprietary)"),
    ("proprietary", "permission", "may not be (?:reproduced|copied|distributed)(?: [^ ]+){0,12} without (?:the )?(?:prior |express )*(?:written )?permission"),
]

# Plain phrases: always reported, also inside a longer detection.
PHRASES = [("cc-by", "cc", "cc by"), ("gpl", "general", "general public license"), ("reserved", "reserved", "all rights reserved")]

GRANT = (
    "(?:license[sd]?|released|distributed|redistributed|published|available|provided|covered|shared|offered)"
    "(?: [^ ]+){0,3}? (?:under|by) (?:(?:the|an?) )?(?:terms (?:and conditions )?of )?(?:(?:the|an?) )?"
)
SITES = "(?:apache|opensource|creativecommons|gnu|mozilla|eclipse|spdx|choosealicense) (?:org|com) (?:[^ ]+ )?licenses?"


class Signature(NamedTuple):
    """One rule. Of overlapping detections, those with the higher rank stay; ``weight`` says how sure one is."""

    label: str
    kind: str
    rank: int
    weight: float
    keywords: frozenset[bytes]
    pattern: re.Pattern[bytes]


def _signature(label: str, kind: str, rank: int, weight: float, keywords: str, words: str) -> Signature:
    words = re.sub(r"license", "licen[cs]e", words)
    return Signature(label, kind, rank, weight, frozenset(keywords.encode().split()), re.compile(f"(?<![^ ])(?:{words})(?![^ ])".encode()))


def _version(number: str) -> str:
    major, minor = number.split(".")
    return f" ?(?:version |v ?)?{major}" + ("(?: 0)?" if minor == "0" else f" {minor}")


def signatures() -> list[Signature]:
    """All rules: license passages, notices, identifiers, links and names, for each license and version."""
    rules = [_signature(label, "phrase", 0, 0.4, word, phrase) for label, word, phrase in PHRASES]
    rules += [_signature(label, "passage", 4, 1.0, word, passage) for label, word, passage in PASSAGES]
    for label, keywords, name, short, versions in LICENSES:
        either = f"(?:{name}|{short})"
        for number in [*versions.split(), ""]:
            full = f"{label}-{number}" if number else label
            version = _version(number) if number else ""
            # The version may be part of the word, as in gplv3.
            joined = [f"{word}{v}{number.split('.')[0]}" for word in keywords.split() for v in ("", "v") if number]
            words = " ".join([*keywords.split(), *joined])
            path = re.sub("^cc ", "(?:cc )?", re.sub("[-.]", " ", full))
            rules += [
                _signature(full, "notice", 4, 1.0, words, f"{GRANT}{either}{version}(?: licenses?)?(?: or (?:any )?later(?: version)?)?"),
                _signature(full, "identifier", 4, 1.0, "identifier", f"license identifier {re.sub('[-.]', ' ', full)}(?: only| or later)?"),
                _signature(full, "link", 3, 0.9, "licenses license licence", f"{SITES} {path}"),
                _signature(full, "name", 2, 0.7, words, (either if number else name) + version),
            ]
    return rules

"""License statements in texts, by ordered signature rules.

A rule is a regular expression over a text's words, with keywords, a label and a priority.  Every match
of a rule holds one of its keywords, so only rules with a keyword in the text are run.  Of
overlapping detections, one that lies inside another with a higher priority, or
inside a longer one of its own priority, is suppressed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class Rule(NamedTuple):
    label: str
    #: Beginnings of words, separated by |; every match holds one of them.
    keywords: str
    pattern: str
    priority: int
    firm: bool = False


#: Phrases whose every place is reported, whatever surrounds them.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

#: Label, keywords, and the license's name as a pattern over lower-case words with single spaces.
NAMES = (
    ("mit", "mit|expat|x11", "(?:mit|expat|x11)"),
    ("mit-0", "mit", "mit (?:no attribution|0)"),
    ("apache-1.1", "apache", "apache (?:software )?(?:license )?(?:version |v)?1 1"),
    ("apache-2.0", "apache", "apache (?:software )?(?:license )?(?:version |v)?2(?: 0)?"),
    ("gpl-1.0", "general public license|gpl", "(?:gnu )?(?:general public license|gpl)(?: version| v)? ?1(?: 0)?"),
    ("gpl-2.0", "general public license|gpl", "(?:gnu )?(?:general public license|gpl)(?: version| v)? ?2(?: 0)?(?: only| or later)?"),
    ("gpl-3.0", "general public license|gpl", "(?:gnu )?(?:general public license|gpl)(?: version| v)? ?3(?: 0)?(?: only| or later)?"),
    ("lgpl-2.1", "lesser general|library general|lgpl", "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)(?: version| v)? ?2(?: [01])?(?: only| or later)?"),
    ("lgpl-3.0", "lesser general|lgpl", "(?:gnu )?(?:lesser general public license|lgpl)(?: version| v)? ?3(?: 0)?(?: only| or later)?"),
    ("agpl-3.0", "affero general|agpl", "(?:gnu )?(?:affero general public license|agpl)(?: version| v)? ?3(?: 0)?(?: only| or later)?"),
    ("gfdl", "free documentation", "(?:gnu )?free documentation license(?: version)?(?: 1 [123])?"),
    ("bsd-2-clause", "bsd|freebsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("0bsd", "bsd|0bsd", "(?:0bsd|bsd zero clause|zero clause bsd)"),
    ("isc", "isc", "isc"),
    ("mpl-1.1", "mozilla public|mpl", "(?:mozilla public license|mpl)(?: version| v)? ?1 1"),
    ("mpl-2.0", "mozilla public|mpl", "(?:mozilla public license|mpl)(?: version| v)? ?2(?: 0)?"),
    ("epl-1.0", "eclipse public|epl", "(?:eclipse public license|epl)(?: version| v)? ?1(?: 0)?"),
    ("epl-2.0", "eclipse public|epl", "(?:eclipse public license|epl)(?: version| v)? ?2(?: 0)?"),
    ("cddl", "common development|cddl", "(?:common development and distribution license|cddl)(?: version)?(?: 1 [01])?"),
    ("cpl-1.0", "common public", "common public license(?: version)?(?: 1 0)?"),
    ("eupl", "european union|eupl", "(?:european union public licen[cs]e|eupl)(?: version| v)?(?: ?1 [012])?"),
    ("artistic-1.0", "artistic license", "artistic license(?: version)? 1(?: 0)?"),
    ("artistic-2.0", "artistic license", "artistic license(?: version)? 2(?: 0)?"),
    ("boost-1.0", "boost software|bsl", "(?:boost software license|bsl)(?: version)?(?: 1 0)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("libpng", "libpng", "libpng"),
    ("openssl", "openssl", "openssl"),
    ("python-2.0", "python software|psf license|python license", "(?:python software foundation license|psf license|python license)(?: version)?(?: 2(?: 0)?)?"),
    ("php-3.01", "php license", "php license(?: version)?(?: 3(?: 0?1)?)?"),
    ("ruby", "ruby license", "ruby license"),
    ("ofl-1.1", "open font|ofl", "(?:sil open font license|open font license|ofl)(?: version)?(?: 1 [01])?"),
    ("odbl-1.0", "open database|odbl", "(?:open database license|odbl)(?: version| v)?(?: ?1 0)?"),
    ("odc-by-1.0", "open data commons|odc by", "(?:open data commons attribution license|odc by)(?: version| v)?(?: ?1 0)?"),
    ("pddl-1.0", "public domain|pddl", "(?:public domain dedication and license|pddl)(?: version| v)?(?: ?1 0)?"),
    ("cc0-1.0", "cc0|creative commons|cc zero", "(?:cc0|creative commons zero|cc zero)(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc by|creative commons", "(?:cc by|creative commons attribution)(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by|creative commons", "(?:cc by sa|creative commons attribution share ?alike)(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by|creative commons", "(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s?)(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by|creative commons", "(?:cc by nc|creative commons attribution non ?commercial)(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by|creative commons", "(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc by|creative commons", "(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s?)(?: [1-4] [05])?"),
    ("ms-pl", "microsoft public|ms pl", "(?:microsoft public license|ms pl)"),
    ("ms-rl", "microsoft reciprocal|ms rl", "(?:microsoft reciprocal license|ms rl)"),
    ("elastic-2.0", "elastic license", "elastic license(?: version)?(?: 2(?: 0)?)?"),
    ("sspl-1.0", "server side|sspl", "(?:server side public license|sspl)(?: version| v)?(?: ?1)?"),
    ("busl-1.1", "business source|busl", "(?:business source license|busl)(?: version)?(?: 1 1)?"),
    ("openrail", "openrail", "(?:creativeml |bigscience )?openrail(?: m)?(?: license)?"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)?"),
    ("postgresql", "postgresql license", "postgresql license"),
    ("upl-1.0", "universal permissive|upl", "(?:universal permissive license|upl)(?: version| v)?(?: ?1 0)?"),
    ("afl-3.0", "academic free|afl", "(?:academic free license|afl)(?: version| v)?(?: ?3 0)?"),
    ("osl-3.0", "open software|osl", "(?:open software license|osl)(?: version| v)?(?: ?3 0)?"),
)

#: The ways in which a text names its license, strongest first.  %s is the name.
FORMS = (
    (5, "spdx license identifier %s"),
    (4, "(?:(?:re)?licen[sc]ed|released|distributed|published|available|provided|covered|redistribute it|used) (?:to you )?(?:only )?under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?(?:gnu )?%s(?: licen[sc]e)?(?: version [0-9]+(?: [0-9]+)?)?"),
    (3, "(?:subject to|governed by|according to|see|licen[sc]e) (?:the )?(?:terms of )?(?:the )?%s(?: licen[sc]e)?"),
    (2, "%s (?:licen[sc]ed?|terms)"),
)

#: Sentences of license texts and general notices.
SENTENCES = (
    Rule("mit", "permission is hereby", "permission is hereby granted free of charge to any person obtaining a copy", 5),
    Rule("isc", "permission to use", "permission to use copy modify and or distribute this software for any purpose", 5),
    Rule("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted", 5),
    Rule("apache-2.0", "you may not use", "you may not use this (?:file|work) except in compliance with the license", 5),
    Rule("gpl", "free software", "this program is free software you can redistribute it and or modify", 5),
    Rule("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain", 5),
    Rule("zlib", "this software is provided", "this software is provided as is without any express or implied warranty", 3),
    Rule("warranty-disclaimer", "warrant", "without warrant(?:y|ies) (?:or conditions )?of any kind", 1),
    Rule("public-domain", "public domain", "(?:released into|dedicated to|placed in|in) the public domain", 3),
    Rule("proprietary", "all rights", "all rights reserved", 2),
    Rule("proprietary", "proprietary", "proprietary and confidential", 3),
    Rule("copyright", "copyright", "copyright (?:c )?(?:19|20)[0-9]{2}", 1),
)

RULES = (
    *(Rule(label, phrase, phrase, 2, True) for label, phrase in PHRASES.items()),
    *(Rule(label, keywords, form % name, priority) for label, keywords, name in NAMES for priority, form in FORMS),
    *SENTENCES,
)


def scan(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every license statement of each document: doc_id, n_words and detections.

    A detection has label, priority, first (its first word, from 0), n (its words), firm and kept;
    suppressed ones stay in the list with kept false.  ``documents`` needs doc_id and text; other columns
    are ignored.  A word is a run of digits, letters and non-ASCII characters, A-Z as a-z.  Null and
    empty texts have no words and no detections.  Repeated rows give repeated results.
    """
    groups: dict[str, list[str]] = {}
    for r in rules:
        groups.setdefault(r.keywords, []).append(f"struct('{r.label}' as label, r'(?<= ){r.pattern}(?= )' as pattern, {r.priority} as priority, {str(r.firm).lower()} as firm)")
    listed = ", ".join(f"struct(array({', '.join(repr(f' {x}') for x in keywords.split('|'))}) as keywords, array({', '.join(own)}) as rules)" for keywords, own in groups.items())
    mentions = f" (?:{'|'.join(sorted({x for keywords in groups for x in keywords.split('|')}))})"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    rows = documents.selectExpr("cast(doc_id as long) as doc_id", "coalesce(text, '') as text")
    spaces = "length({0}) - length(replace({0}, ' ', ''))"
    # The words with single spaces between and around them; null where no rule can match.
    rows = rows.selectExpr("doc_id", f"regexp_replace(concat(' ', translate(text, '{upper}', '{lower}'), ' '), r'{GAP}', ' ') as words")
    rows = rows.selectExpr("doc_id", f"cast({spaces.format('words')} - 1 as long) as n_words", f"if(words rlike '{mentions}', words, null) as words")
    rows = rows.selectExpr("*", f"if(words is null, null, flatten(transform(filter(array({listed}), g -> exists(g.keywords, k -> contains(words, k))), g -> g.rules))) as rules")
    found = "filter(transform(rules, r -> struct(r, regexp_extract_all(words, r.pattern, 0) as hits)), x -> size(x.hits) > 0)"
    rows = rows.selectExpr("doc_id", "n_words", f"transform({found}, x -> struct(x.r, transform(x.hits, h -> {spaces.format('h')}) as inner, transform(split(words, x.r.pattern, -1), b -> {spaces.format('b')}) as outer)) as found")
    # A hit's first word comes after as many spaces as the pieces of text and the hits before it have.
    first = "aggregate(slice(x.outer, 1, i + 1), -1, (a, k) -> a + k) + aggregate(slice(x.inner, 1, i), 0, (a, k) -> a + k)"
    hit = f"struct({first} as first, n + 1 as n, x.r.priority as priority, x.r.label as label, x.r.firm as firm)"
    rows = rows.selectExpr("doc_id", "n_words", f"array_sort(flatten(coalesce(transform(found, x -> transform(x.inner, (n, i) -> {hit})), array()))) as hits")
    inside = "o.first <= h.first and o.first + o.n >= h.first + h.n and (o.priority > h.priority or o.priority = h.priority and o.n > h.n)"
    kept = f"transform(hits, h -> struct(h.label, h.priority, h.first, h.n, h.firm, h.firm or not exists(hits, o -> {inside}) as kept))"
    return rows.selectExpr("doc_id", "n_words", f"{kept} as detections")

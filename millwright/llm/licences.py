"""Licence notices recognised by their sentences.

Each sentence of a text is normalised and looked up among known licence sentences.  The
numbers of the sentences found, in text order, are matched against rules: sequences of
sentences that together state a licence, longer rules first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known sentences, normalised: lower case, words of letters and digits, single blanks.
SENTENCES = {
    "apache_the": "licensed under the apache license version 2 0 the license",
    "apache_use": "you may not use this file except in compliance with the license",
    "apache_name": "apache license",
    "apache_version": "version 2 0 january 2004",
    "spdx_apache": "spdx license identifier apache 2 0",
    "gpl3_work": "this work is licensed under the gnu general public license version 3",
    "gpl_name": "gnu general public license",
    "gpl3_version": "version 3 29 june 2007",
    "spdx_gpl3": "spdx license identifier gpl 3 0 or later",
    "spdx_gpl3_only": "spdx license identifier gpl 3 0 only",
    "mit": "mit license",
    "mit_the": "the mit license",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                 "associated documentation files the software to deal in the software without restriction including "
                 "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                 "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                 "the following conditions",
    "mit_notice": "the above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the software",
    "spdx_mit": "spdx license identifier mit",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted "
                 "provided that the following conditions are met",
    "bsd_name": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                "promote products derived from this software without specific prior written permission",
    "spdx_bsd3": "spdx license identifier bsd 3 clause",
    "cc_by_nc": "licensed under cc by nc 4 0",
    "cc_by_nc_work": "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    "cc_by": "licensed under cc by 4 0",
    "cc_by_work": "this work is licensed under a creative commons attribution 4 0 international license",
    "gpl2_version": "version 2 june 1991",
    "lgpl_name": "gnu lesser general public license",
    "lgpl21_version": "version 2 1 february 1999",
    "agpl_name": "gnu affero general public license",
    "agpl3_version": "version 3 19 november 2007",
    "later_2": "either version 2 of the license or at your option any later version",
    "later_21": "either version 2 1 of the license or at your option any later version",
    "later_3": "either version 3 of the license or at your option any later version",
    "only_2": "version 2 of the license",
    "only_21": "version 2 1 of the license",
    "only_3": "version 3 of the license",
    "mpl_form": "this source code form is subject to the terms of the mozilla public license v",
    "mpl_name": "mozilla public license version 2 0",
    "isc": "isc license",
    "isc_the": "the isc license",
    "isc_grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is "
                 "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc_grant_and": "permission to use copy modify and distribute this software for any purpose with or without fee is "
                     "hereby granted provided that the above copyright notice and this permission notice appear in all "
                     "copies",
    "cc_by_sa": "licensed under cc by sa 4 0",
    "cc_by_sa_work": "this work is licensed under a creative commons attribution sharealike 4 0 international license",
    "cc_by_sa_name": "creative commons attribution sharealike 4 0 international public license",
    "cc0_name": "cc0 1 0 universal",
    "cc0_waived": "to the extent possible under law the person who associated cc0 with this work has waived all copyright "
                  "and related or neighboring rights to this work",
    "cc0_dedicated": "to the extent possible under law the author s have dedicated all copyright and related and neighboring "
                     "rights to this software to the public domain worldwide",
    "cc0_copy": "you should have received a copy of the cc0 public domain dedication along with this software",
    "epl_name": "eclipse public license v 2 0",
    "epl_terms": "this program and the accompanying materials are made available under the terms of the eclipse public "
                 "license 2 0 which is available at https www eclipse org legal epl 2 0",
    "epl_terms_http": "this program and the accompanying materials are made available under the terms of the eclipse public "
                      "license 2 0 which is available at http www eclipse org legal epl 2 0",
    "epl_terms_v": "this program and the accompanying materials are made available under the terms of the eclipse public "
                   "license v",
    "epl_2": "2 0 which is available at https www eclipse org legal epl 2 0",
    "epl_2_http": "2 0 which is available at http www eclipse org legal epl 2 0",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial applications and "
                  "to alter it and redistribute it freely subject to the following restrictions",
    "boost_name": "boost software license version 1 0 august 17th 2003",
}

# Sequences of known sentences that state a licence; where several match, the first listed does.
RULES = [
    (("apache_name", "apache_version"), "Apache-2.0"),
    (("apache_the", "apache_use"), "Apache-2.0"),
    (("apache_the",), "Apache-2.0"),
    (("spdx_apache",), "Apache-2.0"),
    (("gpl_name", "gpl3_version"), "GPL-3.0"),
    (("gpl3_work",), "GPL-3.0"),
    (("spdx_gpl3",), "GPL-3.0"),
    (("spdx_gpl3_only",), "GPL-3.0"),
    (("mit", "mit_grant", "mit_notice"), "MIT"),
    (("mit_the", "mit_grant", "mit_notice"), "MIT"),
    (("mit_grant", "mit_notice"), "MIT"),
    (("mit_the",), "MIT"),
    (("mit",), "MIT"),
    (("spdx_mit",), "MIT"),
    (("bsd_grant", "bsd_name"), "BSD-3-Clause"),
    (("bsd_grant",), "BSD-2-Clause"),
    (("spdx_bsd3",), "BSD-3-Clause"),
    (("cc_by_nc",), "CC-BY-NC-4.0"),
    (("cc_by_nc_work",), "CC-BY-NC-4.0"),
    (("cc_by",), "CC-BY-4.0"),
    (("cc_by_work",), "CC-BY-4.0"),
    (("gpl_name", "gpl2_version"), "GPL-2.0"),
    (("lgpl_name", "lgpl21_version"), "LGPL-2.1"),
    (("lgpl_name", "gpl3_version"), "LGPL-3.0"),
    (("agpl_name", "agpl3_version"), "AGPL-3.0"),
    (("mpl_form",), "MPL-2.0"),
    (("mpl_name",), "MPL-2.0"),
    (("isc_grant",), "ISC"),
    (("isc_grant_and",), "ISC"),
    (("isc_the",), "ISC"),
    (("isc",), "ISC"),
    (("cc_by_sa",), "CC-BY-SA-4.0"),
    (("cc_by_sa_work",), "CC-BY-SA-4.0"),
    (("cc_by_sa_name",), "CC-BY-SA-4.0"),
    (("cc0_name",), "CC0-1.0"),
    (("cc0_waived",), "CC0-1.0"),
    (("cc0_dedicated",), "CC0-1.0"),
    (("cc0_copy",), "CC0-1.0"),
    (("epl_name",), "EPL-2.0"),
    (("epl_terms",), "EPL-2.0"),
    (("epl_terms_http",), "EPL-2.0"),
    (("epl_terms_v", "epl_2"), "EPL-2.0"),
    (("epl_terms_v", "epl_2_http"), "EPL-2.0"),
    (("unlicense",), "Unlicense"),
    (("zlib_grant",), "Zlib"),
    (("boost_name",), "BSL-1.0"),
]

# The notice in the files of a GNU program: the terms, and after a comma or semicolon the version.
GNU = {
    "general": {"2": "GPL-2.0", "3": "GPL-3.0"},
    "lesser general": {"2 1": "LGPL-2.1", "3": "LGPL-3.0"},
    "affero general": {"3": "AGPL-3.0"},
}
for _kind, _versions in GNU.items():
    _terms = f"you can redistribute it and or modify it under the terms of the gnu {_kind} public license"
    _published = "as published by the free software foundation"
    _key = "gnu_" + _kind.replace(" ", "_")
    SENTENCES[_key] = f"{_terms} {_published}"
    for _version, _licence in _versions.items():
        _number = _version.replace(" ", "")
        SENTENCES[f"{_key}_{_number}"] = f"{_terms} version {_version} {_published}"
        RULES.append(((f"{_key}_{_number}",), _licence))
        for _end in ("later", "only"):
            _name = f"{_end}_{_number}"
            SENTENCES[f"{_key}_{_name}"] = f"{_terms} {_published} {SENTENCES[_name]}"
            RULES += [((_key, _name), _licence), ((f"{_key}_{_name}",), _licence)]

# Names in SPDX lines that stand for a licence of another name here, former ones included.
for _names, _licence in {
    ("gpl 3 0",): "GPL-3.0",
    ("gpl 2 0", "gpl 2 0 only", "gpl 2 0 or later"): "GPL-2.0",
    ("lgpl 2 1", "lgpl 2 1 only", "lgpl 2 1 or later"): "LGPL-2.1",
    ("lgpl 3 0", "lgpl 3 0 only", "lgpl 3 0 or later"): "LGPL-3.0",
    ("agpl 3 0", "agpl 3 0 only", "agpl 3 0 or later"): "AGPL-3.0",
    ("mpl 2 0",): "MPL-2.0",
    ("isc",): "ISC",
    ("bsd 2 clause",): "BSD-2-Clause",
    ("cc by 4 0",): "CC-BY-4.0",
    ("cc by nc 4 0",): "CC-BY-NC-4.0",
    ("cc by sa 4 0",): "CC-BY-SA-4.0",
    ("cc0 1 0",): "CC0-1.0",
}.items():
    for _title in _names:
        _name = f"spdx_{_title}".replace(" ", "_")
        SENTENCES[_name] = f"spdx license identifier {_title}"
        RULES.append(((_name,), _licence))

# Short notices: "Released under the MIT License." and the like.
TITLES = {
    "Apache-2.0": ["apache license version 2 0", "apache license 2 0"],
    "GPL-2.0": ["gnu general public license version 2", "gpl 2 0 license"],
    "GPL-3.0": ["gnu general public license version 3", "gpl 3 0 license"],
    "LGPL-2.1": ["gnu lesser general public license version 2 1"],
    "LGPL-3.0": ["gnu lesser general public license version 3"],
    "AGPL-3.0": ["gnu affero general public license version 3"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license 2 0"],
    "ISC": ["isc license"],
    "MIT": ["mit license"],
    "BSD-2-Clause": ["bsd 2 clause license"],
    "BSD-3-Clause": ["bsd 3 clause license"],
    "EPL-2.0": ["eclipse public license 2 0", "eclipse public license version 2 0"],
    "Unlicense": ["unlicense"],
    "Zlib": ["zlib license"],
    "BSL-1.0": ["boost software license version 1 0"],
}
for _licence, _titles in TITLES.items():
    for _title in _titles:
        for _verb in ("licensed", "released", "distributed", "published", "available"):
            _name = f"{_verb}_{_title}".replace(" ", "_")
            SENTENCES[_name] = f"{_verb} under the {_title}"
            RULES.append(((_name,), _licence))

# Every known sentence contains one of these; texts without any need no closer look.
CUES = ("license", "redistribution", "permission", "version", "cc0", "public domain", "eclipse org")

# Parts of normalised sentences that differ from notice to notice, and what the known sentence has there.
VARIANTS = {
    # the last BSD clause names whoever holds the copyright, and the name may end a sentence: "Example Inc."
    r"^(?:.* )?nor the names of (?:its|their|any|other)(?: other)? contributors ":
        "neither the name of the copyright holder nor the names of its contributors ",
    r"(?<=license) see (?:the )?(?:file )?(?:license|licence|copying)\b.*": "",
}

# A line without letters and digits is empty, such as one that holds a comment mark alone.
_SENTENCE_END = r"(?<=[.!?:;])\s+|\n[^\p{L}\p{N}]*\n"

# The expression of an SPDX line: one licence, or several joined by operators.
_SPDX_LINE = r"(?i)SPDX-License-Identifier:[ \t]*([\w.+()-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+()-]+)*)"


def _sentence(text: Column) -> Column:
    plain = F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    for variant, known in VARIANTS.items():
        plain = F.regexp_replace(plain, variant, known)
    return plain


def _rules_found(sentences: Column) -> Column:
    """The rules matched by the known sentences among ``sentences``, as strings of their names."""
    names = F.create_map(*[F.lit(x) for name, text in SENTENCES.items() for x in (text, name)])
    known = F.array_compact(F.transform(sentences, lambda s: F.try_element_at(names, _sentence(s))))
    rules = "|".join(" ".join(rule) for rule, _ in RULES)
    return F.regexp_extract_all(F.array_join(known, " "), F.lit(rf"(?<![^ ])(?:{rules})(?![^ ])"), F.lit(0))


def _spdx_licences(text: Column) -> Column:
    """The licences that the text's SPDX lines name; a name that no known sentence holds stands for itself."""
    prefix = "spdx license identifier "
    known = F.create_map(*[F.lit(x) for rule, name in RULES if SENTENCES[rule[0]].startswith(prefix)
                           for x in (SENTENCES[rule[0]], name)])
    lines = F.transform(F.regexp_extract_all(text, F.lit(_SPDX_LINE), F.lit(1)),
                        lambda line: F.regexp_replace(line, r"(?i)\s+WITH\s+[\w.+()-]+", ""))
    names = F.filter(F.flatten(F.transform(lines, lambda line: F.split(line, r"[ \t()]+"))),
                     lambda name: name.rlike("[A-Za-z]") & ~F.upper(name).isin("AND", "OR", "NONE", "NOASSERTION"))
    return F.transform(names, lambda name: F.coalesce(
        F.try_element_at(known, _sentence(F.concat(F.lit(prefix), name))), name))


def find_licences(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The input's columns plus ``licences``, the sorted distinct SPDX names of the licences
    that the text states (empty for NULL texts and texts without a notice; an input
    column of that name is replaced).  An empty table gives an empty table.

    A sentence ends at its punctuation, at an empty line, or, for notices on a line of
    their own, at the end of the line; both readings of a text are tried.  SPDX lines
    count wherever they stand, with every licence of their expression, known or not.  A notice
    that runs over several lines is found only after an ended sentence or an empty line.
    """
    text = F.col(text_col)
    licence = F.create_map(*[F.lit(x) for rule, name in RULES for x in (" ".join(rule), name)])
    found = F.concat(_rules_found(F.split(text, _SENTENCE_END)), _rules_found(F.split(text, r"(?<=[.!?:;])\s+|\n")))
    stated = F.concat(F.transform(found, lambda rule: F.element_at(licence, rule)), _spdx_licences(text))
    licences = F.array_sort(F.array_distinct(stated))
    cue = text.rlike("(?i)" + "|".join(CUES))
    own = [f"`{c}`" for c in docs.columns if c != "licences"]
    return docs.select(*own, F.when(cue, licences).otherwise(F.array().cast("array<string>")).alias("licences"))

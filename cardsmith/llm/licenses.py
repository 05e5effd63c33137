"""Licence scan by canonical digest.

A text and the known licence texts are brought to one form: lower case, words
only, no copyright lines, one spelling for words that are spelt in several ways.
Equal forms have equal digests, and a hash join finds them. This is done for the
whole text, and for each of its lines and sentences that speaks of a licence, since
notices stand in longer texts, and standard headers run over several lines.

Long licences are the files of ``license_texts``, named by their SPDX identifiers.
"""

from __future__ import annotations

import re
from importlib import resources
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spellings that count as equal.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense", "organisation": "organization",
    "organisations": "organizations", "acknowledgement": "acknowledgment", "merchantibility": "merchantability", "noncommercial": "non commercial",
    "v": "version", "v1": "version 1", "v2": "version 2", "v3": "version 3", "v4": "version 4", "centre": "center", "favour": "favor", "programme": "program", "whilst": "while", "https": "http",
}

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_HEAD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."""

_BSD_TAIL = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# SPDX identifier and text of each short licence.
SHORT = [
    ("MIT", _MIT_GRANT),
    ("MIT", f"MIT License\n\n{_MIT_GRANT}"),
    ("MIT", f"The MIT License (MIT)\n\n{_MIT_GRANT}"),
    ("ISC", f"{_ISC_GRANT}\n\n{_ISC_DISCLAIMER}"),
    ("ISC", f"ISC License\n\n{_ISC_GRANT}\n\n{_ISC_DISCLAIMER}"),
    ("0BSD", f"Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.\n\n{_ISC_DISCLAIMER}"),
    ("BSD-2-Clause", f"{_BSD_HEAD}\n\n{_BSD_TAIL}"),
    ("BSD-2-Clause", f"BSD 2-Clause License\n\n{_BSD_HEAD}\n\n{_BSD_TAIL}"),
    ("BSD-3-Clause", f"{_BSD_HEAD}\n\n{_BSD_THIRD}\n\n{_BSD_TAIL}"),
    ("BSD-3-Clause", f"BSD 3-Clause License\n\n{_BSD_HEAD}\n\n{_BSD_THIRD}\n\n{_BSD_TAIL}"),
]

# Where the terms of a long licence begin and end, when it is given without its
# preamble or without the advice on how to apply it.
TERMS_BEGIN = re.compile(r"THE WORK \(AS DEFINED BELOW\)|By exercising the Licensed Rights")
TERMS_END = re.compile(r"(?<=END OF TERMS AND CONDITIONS)|\s+END OF TERMS AND CONDITIONS|(?:=+\s+)?Creative Commons is not a party to")
# Addresses that the Free Software Foundation has had in its licences.
FSF_ADDRESS = re.compile(r"51 Franklin St(?:reet)?, Fifth Floor, Boston, MA\s+02110-1301,?\s+USA")
FSF_ADDRESSES = ["59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA", "<https://fsf.org/>"]

# Names that notices call a licence by.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License"],
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License 2.0", "EPL 2.0"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "Creative Commons CC0 1.0 Universal License"],
}
for _id, _long, _short, _versions in (
    ("GPL", "GNU General Public License", "GPL", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", "LGPL", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", "AGPL", ("3",)),
):
    for _v in _versions:
        _full = _v if "." in _v else f"{_v}.0"
        _names = [f"{n}{v}" for n in (_long, f"GNU {_short}", _short) for v in {f", version {_v}", f", version {_full}", f" {_v}", f" {_full}"}]
        _names += [f"{n}v{v}" for n in (f"GNU {_short}", _short) for v in {_v, _full}]
        NAMES[f"{_id}-{_full}-only"] = _names
        NAMES[f"{_id}-{_full}-or-later"] = [f"{n}{later}" for n in _names for later in (" or later", ", or any later version", ", or (at your option) any later version")]
for _id, _long in (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _v, _where in (("3.0", "Unported"), ("4.0", "International")):
        NAMES[f"CC-{_id}-{_v}"] = [f"CC {_id} {_v}", *(f"Creative Commons {_long} {_v}{x}" for x in ("", " License", f" {_where}", f" {_where} License"))]

# Sentences of the standard headers, of which each names its licence.
_APACHE = 'Licensed under the Apache License, Version 2.0 (the "License");'
_GNU = "This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation{} {}version {} of the License{}."
HEADERS = [
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", f"{_APACHE} you may not use this file except in compliance with the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at http://www.boost.org/LICENSE_1_0.txt)"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
]
for (_id, _kind), _thing, _v in product((("GPL", "General"), ("LGPL", "Lesser General"), ("AGPL", "Affero General")), ("program", "library", "software", "file"), ("2", "2.1", "3")):
    _full = _v if "." in _v else f"{_v}.0"
    HEADERS.append((f"{_id}-{_full}-or-later", _GNU.format(_thing, ":", _kind, ",", "either ", _v, ", or (at your option) any later version")))
    HEADERS += [(f"{_id}-{_full}-only", _GNU.format(_thing, ":", _kind, ",", x, _v, "")) for x in ("", "only ")]


def known_licenses() -> list[tuple[str, str]]:
    """SPDX identifier and text of each known licence and notice."""
    known = [*SHORT, *HEADERS]
    for file in resources.files(__package__).joinpath("license_texts").iterdir():
        text = file.read_text("utf-8")
        begins = [0, *(m.start() for m in TERMS_BEGIN.finditer(text))][:2]
        ends = [len(text), *(m.start() for m in TERMS_END.finditer(text))]
        forms = {text[a:b] for a in begins for b in ends if a < b}
        forms |= {FSF_ADDRESS.sub(address, form) for form in forms for address in FSF_ADDRESSES}
        known += [(file.name.removesuffix(".txt"), form) for form in sorted(forms)]
    for spdx, names in NAMES.items():
        known.append((spdx, f"SPDX-License-Identifier: {spdx}"))
        known += [(spdx, f"Licensed under {name}") for name in names]
    return known


KNOWN = known_licenses()


# Lines that only say who holds the rights. A line of a wrapped licence can begin
# with the same word, or with (c) as the number of a clause.
RIGHTS = (
    r"(?m)^\W*(?:copyright\b(?!\W+(?:notices?|holders?|laws?|owners?|ownership|interests?|licen[cs]es?|treaty|convention|act|doctrines?|statement|disclaimer"
    r"|permission|protection|patent|line|like|and|or|in|on|of|if|are|also|more|then|those|including|resulting|the (?:software|library|program))\b)"
    r"|\(c\)(?!\W+(?:you|as|may|under|representations|the licen[cs]es?)\b)|©).*$|^\W*all rights reserved\W*$"
)
# The beginnings of sentences that only name a licence count as one.
STATES = r"^(?:this \w+ is )?(?:licensed|released|distributed|published|available|made available) under (?:the |an? )?"
# Between sentences: after a full stop and before a capital, at an empty line, and
# before a line that begins as notices do. Comment marks count as space.
SENTENCE_END = (
    r"(?<=[.!?])\s++(?=[^\p{L}\p{N}]{0,20}+\p{Lu})|\n[^\p{L}\p{N}\n]*+(?=\n)"
    r"|\n(?=[^\p{L}\p{N}\n]*+(?:Licen[cs]ed|Released|Distributed|This|The contents|SPDX)\b)"
)


def canonical(text: Column) -> Column:
    """The form in which equal licences are equal."""
    text = F.regexp_replace(F.lower(text), RIGHTS, " ")
    text = F.concat(F.lit(" "), F.array_join(F.split(text, r"[^\p{L}\p{N}]+"), " "), F.lit(" "))
    for spelt, as_ in SPELLINGS.items():
        text = F.replace(text, F.lit(f" {spelt} "), F.lit(f" {as_} "))
    return F.regexp_replace(F.trim(text), STATES, "licensed under ")


def scan_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", known: list[tuple[str, str]] = KNOWN) -> DataFrame:
    """One row per document: its id, ``license`` (the known licence that the whole
    text is, or null) and ``notices`` (known licences that its lines or sentences state).

    Null and empty texts have neither. Rows with equal ids share their notices.
    """
    spark = documents.sparkSession
    names = spark.createDataFrame(known, "license string, text string").select("license", F.sha2(canonical(F.col("text")), 256).alias("digest"))
    names = F.broadcast(names.groupBy("digest").agg(F.min("license").alias("license")))  # one row for each entry of ``known``
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    speaks = r"(?i)licen[cs]e|\bunder\b.*\b(?:MIT|Apache|[AL]?GPL|MPL|EPL|CC0?)"
    lines = F.array_union(F.split("text", "\n"), F.split("text", SENTENCE_END))
    lines = F.filter(lines, lambda line: line.rlike(speaks))
    notices = rows.where(F.col("text").rlike(speaks)).select("id", F.explode(lines).alias("line")).select("id", F.sha2(canonical(F.col("line")), 256).alias("digest"))
    notices = notices.join(names, "digest").groupBy(F.col("id").alias("n_id")).agg(F.sort_array(F.collect_set("license")).alias("notices"))
    whole = rows.select("id", F.sha2(canonical(F.col("text")), 256).alias("digest")).join(names, "digest", "left")
    found = whole.join(notices, F.col("id").eqNullSafe(F.col("n_id")), "left")
    return found.select(F.col("id").alias(id_col), "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))

"""Finding licence texts and notices by their canonical digest.

Texts are reduced to what licences are compared by: letters and digits in lower case, one
spelling of words that vary, no copyright lines.  The digest of the whole reduced text, and of
each of its lines, is then joined to the digests of known licence texts: the full texts in the
folder ``known_licenses``, with and without their appendix, the usual notices and SPDX lines.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spellings that mean the same in a licence.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sublicence": "sublicense", "organisation": "organization",
    "authorisation": "authorization", "authorised": "authorized", "modifies": "modify", "favour": "favor",
    "whilst": "while", "copyright holder": "copyright owner", "copyright holders": "copyright owners",
    "noncommercial": "non commercial", "v2": "version 2", "v3": "version 3",
}

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

# Licence identifier and a text or notice that grants it.
KNOWN_TEXTS = [
    ("MIT", MIT),
    ("MIT", "MIT License\n" + MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", ISC),
    ("ISC", "ISC License\n" + ISC),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License v3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]

# Names that notices use, by licence identifier.
NAMES = {
    "MIT": ["MIT License"], "ISC": ["ISC License"], "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    **{f"CC-{kind}-4.0": [f"CC {kind} 4.0"] for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")},
    **{f"{short}-{v}": [f"GNU {name}, version {n}", f"GNU {name} version {n}.0", f"GNU {name} v{n}", f"{short} version {n}", f"{short}v{n}"]
       for short, name, versions in (("GPL", "General Public License", ("1.0", "2.0", "3.0")),
                                     ("AGPL", "Affero General Public License", ("3.0",)),
                                     ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
                                     ("LGPL", "Library General Public License", ("2.0",)))
       for v in versions for n in [v.removesuffix(".0")]},
}

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at http{s}://mozilla.org/MPL/2.0/."""

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation{either} version {n} of the License{later}.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details."""


def known_texts() -> list[tuple[str, str]]:
    """Licence identifiers with every full text, header, notice and SPDX line that grants them."""
    known = list(KNOWN_TEXTS)
    for file in sorted(files("graphloom.llm").joinpath("known_licenses").iterdir(), key=lambda f: f.name):
        name, text, end = file.name.removesuffix(".txt"), file.read_text("utf-8"), "END OF TERMS AND CONDITIONS"
        forms = [text]
        if end in text:
            forms += [text.split(end)[0], text.split(end)[0] + end]
        if name.startswith("BSD"):
            # Conditions come with numbers or bullets, and the text with or without a title.
            forms.append("\n".join(line.lstrip("123. ") for line in text.split("\n")))
            forms += [head + form for form in list(forms) for head in
                      ("All rights reserved.\n", *(f"{title}\n{rest}" for title in NAMES[name] for rest in ("", "All rights reserved.\n")))]
        known += [(name, form) for form in forms]
    for name, titles in NAMES.items():
        known += [(name, f"{verb} {title}{end}") for title in titles for end in ("", " only", " or later")[:3 if "GPL" in name else 1]
                  for verb in ("Licensed under", "Licensed under the", "Released under the", "Distributed under the",
                               "This work is licensed under the", "This program is licensed under the")]
    for name in sorted({name for name, _ in known}):
        known += [(name, f"SPDX-License-Identifier: {name}{end}") for end in ("", "-only", "-or-later")[:3 if "GPL" in name else 1]]
    known += [("Apache-2.0", APACHE_HEADER), *(("MPL-2.0", MPL_HEADER.format(s=s)) for s in ("", "s"))]
    ends = ("", "\nYou should have received a copy of the GNU General Public License along with this program. "
                "If not, see <https://www.gnu.org/licenses/>.")
    known += [(f"GPL-{n}.0", GNU_HEADER.format(either=either, n=n, later=later) + end) for n in (2, 3) for end in ends
              for either, later in ((", either", ", or (at your option) any later version"), (",", ""))]
    return known


def canonical_lines(text: Column) -> Column:
    """The non-empty lines of a text in canonical form; copyright lines are left out."""
    text = F.regexp_replace(F.lower(text), r"(?m)^[^a-z\n]*(copyright|©|\(c\))[^\n]*(©|\(c\)|\d{4})[^\n]*$", "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    return F.array_remove(F.transform(F.split(text, "\n"), lambda line: F.trim(line)), "")


def one_spelling(text: Column) -> Column:
    """Canonical text with each variable word in its usual spelling."""
    for word, usual in SPELLINGS.items():
        text = F.regexp_replace(text, rf"\b{word}\b", usual)
    return text


def find_licenses(docs: DataFrame, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """Documents that are, or hold a line that is, a known licence text.

    Returns ``doc_id, license, scope``: ``scope`` is ``text`` if the whole text is the licence,
    else ``line``.  A document row gives one row per licence text it matches, however often a
    line repeats; a null or empty text matches nothing; repeated rows each match; other columns are
    ignored.  ``known`` is the list of licences, so the side sent to all tasks has a fixed size.
    """
    known = known_texts() if known is None else known
    spark = docs.sparkSession

    def units(df: DataFrame, *keep: str) -> DataFrame:
        return df.select(*keep, canonical_lines(F.coalesce(F.col("text"), F.lit(""))).alias("lines"))

    texts = units(spark.createDataFrame(known, "license string, text string"), "license").select(
        "license", one_spelling(F.array_join("lines", " ")).alias("unit")).dropDuplicates(["unit"])
    table = [(r.license, r.unit) for r in texts.collect()]
    # Other spellings change a text's length by less than half.
    longest = max(len(unit) for _, unit in table) * 3 // 2
    digests = spark.createDataFrame(table, "license string, unit string").select("license", F.sha2("unit", 256).alias("digest"))

    def short(parts: Column, scope: str) -> Column:
        parts = F.array_distinct(F.transform(F.filter(parts, lambda x: F.length(x) <= longest), one_spelling))
        return F.transform(parts, lambda x: F.struct(x.alias("unit"), F.lit(scope).alias("scope")))

    whole = short(F.array(F.array_join("lines", " ")), "text")
    # A text of one line counts once, as the text.
    parts = F.when(F.size("lines") > 1, F.concat(whole, short(F.col("lines"), "line"))).otherwise(whole)
    return (units(docs, "doc_id").select("doc_id", F.explode(parts).alias("part"))
            .select("doc_id", "part.scope", F.sha2("part.unit", 256).alias("digest"))
            .join(F.broadcast(digests), "digest").select("doc_id", "license", "scope"))

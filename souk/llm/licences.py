"""Find known licence texts by digests of their canonical form.

Case, punctuation, copyright lines and spellings that mean the same are evened out, then the
whole text is hashed and joined to the digests of known texts. Beside the document as a whole,
each of its lines is looked up, because short notices stand on a line of their own. All
steps are column expressions.
"""

from __future__ import annotations

import re
from itertools import product
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.session import stored

#: Spellings that licence texts use for the same word.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense",
    "non infringement": "noninfringement", "organisation": "organization",
    "merchantibility": "merchantability", "favour": "favor", "https": "http",
}
#: Words after "copyright" or "(c)" where a line of the licence's own terms happens to begin with it.
_TERMS = (r"copyright\s+(?:(?:holders?|owners?)\b(?!:)|(?:and|are|disclaimer|doctrines|if|interest|laws?|licen[sc]e|notices?|on|or|ownership"
          r"|permission|resulting|statements?|treaty|the (?:software|library))\b)|copyright,|copyright[^\w\n]*$"
          r"|\(c\)\s+(?:you must|under no|the disclaimer|representations)\b")
_COPYRIGHT = (rf"(?m)^[^\w\n]*(?!{_TERMS})(copyright\b|\(c\)|©)[^\n]*$"
              r"|^[^\w\n]*all rights reserved[^\w\n]*$")
FOLDER = Path(__file__).with_name("licence_texts")
#: Titles that stand above a text, or are left out.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "MIT License (MIT)", "The MIT License (MIT)", "MIT", "Expat License"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)", "ISC"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "The 2-Clause BSD License", "BSD 2-Clause \"Simplified\" License",
                     "Simplified BSD License", "BSD-2-Clause", "BSD License", "The BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "The 3-Clause BSD License", "BSD 3-Clause \"New\" or \"Revised\" License",
                     "New BSD License", "Revised BSD License", "Modified BSD License", "BSD-3-Clause", "BSD License", "The BSD License"],
    "CC0-1.0": ["Creative Commons Legal Code"],
    "MPL-2.0": ["Mozilla Public License Version 2.0"],
    "Unlicense": ["The Unlicense", "Unlicense"],
}
#: What notices call a licence. Names that leave the version open are none.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License", "ISC"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD 2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD 3-Clause"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache 2.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0", "CC0"],
    "Unlicense": ["Unlicense"],
} | {f"{short}-{v}-{which}": [f"{name}{end}" for name in (
        f"GNU {kind}General Public License, version {v.removesuffix('.0')}", f"GNU {kind}General Public License version {v}",
        f"GNU {kind}General Public License v{v}", f"GNU {kind}General Public License v{v.removesuffix('.0')}",
        f"GNU {short} v{v.removesuffix('.0')}", f"{short}v{v.removesuffix('.0')}", f"{short} v{v.removesuffix('.0')}", f"{short} {v}")
        for end in ends]
     for short, kind, v in (("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3.0"), ("AGPL", "Affero ", "3.0"))
     for which, ends in (("only", ["", " only"]), ("or-later", [" or later", " or any later version"]))
} | {f"CC-{code}-4.0": [f"CC {code} 4.0", f"Creative Commons {name} 4.0 International License", f"Creative Commons {name} 4.0"]
     for code, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))}
#: Longest list of known digests, about 100 bytes each, that every executor gets whole; a longer one is joined by shuffling.
MOST_SENT = 200_000
SUBJECTS = ["", *(f"This {what} is " for what in ("work", "project", "software", "program", "code", "library", "package", "file"))]
#: Whole sentences that licences ask for in each file, and the first line of such a notice.
SENTENCES = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
#: Addresses of the Free Software Foundation in editions of its older licences.
ADDRESSES = [r"51 Franklin Street, Fifth Floor, Boston, MA\s+02110-1301,?\s+USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA"]


def canonical(text: Column) -> Column:
    """Words of the text in lower case, without copyright lines, each between spaces of its own."""
    lower = F.lower(text)
    marked = lower.contains("copyright") | lower.contains("(c)") | lower.contains("©") | lower.contains("all rights")
    plain = F.when(marked, F.regexp_replace(lower, _COPYRIGHT, "")).otherwise(lower)
    plain = F.concat(F.lit(" "), F.regexp_replace(plain, r"[^\p{L}\p{N}]+", "  "), F.lit(" "))
    for spelling, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(f" {spelling.replace(' ', '  ')} "), F.lit(f" {usual} "))
    return F.trim(plain)


def digest(text: Column) -> Column:
    """Never NULL, so that a join doesn't compute it once more to drop NULLs."""
    return F.coalesce(F.sha2(canonical(text), 256), F.lit(""))


def editions(licence: str, text: str) -> set[str]:
    """The text as it is found: under each of its titles or none, with or without numbered clauses, the older
    address, and the advice on how to apply it that follows its terms."""
    titles = TITLES.get(licence, [])
    first, _, rest = text.lstrip().partition("\n")
    bodies = {re.sub(r"^=+\n", "", rest) if first.strip() in titles else text}
    if licence.startswith("BSD"):
        bodies |= {re.sub(r"(?m)^\s*\d\. ", "", b) for b in bodies}
    bodies |= {re.sub(ADDRESSES[0], ADDRESSES[1], b) for b in bodies}
    for b in list(bodies):
        terms, end, _ = b.partition("END OF TERMS AND CONDITIONS")
        bodies |= {terms, terms + end}
    return bodies | {f"{title}\n\n{b}" for title, b in product(titles, bodies)}


def notices() -> list[tuple[str, str]]:
    """(licence, sentence) of the usual ways to name a licence on one line."""
    made = [(licence, f"{subject}{verb} under {terms}{name}")
            for licence, names in NAMES.items() for name in names for subject in SUBJECTS
            for verb in ("licensed", "released", "distributed", "available") for terms in ("", "the ", "the terms of the ")]
    made += [(licence, f"License: {name}") for licence, names in NAMES.items() for name in names]
    return made + [(licence, f"SPDX-License-Identifier: {licence}") for licence in NAMES] + SENTENCES


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, text) of the licence texts, in their usual editions, and notices that the library knows."""
    texts = [(p.name.removesuffix(".txt").split("~")[0], p.read_text("utf-8")) for p in sorted(FOLDER.glob("*.txt"))]
    rows = [(licence, edition) for licence, text in texts for edition in sorted(editions(licence, text))] + notices()
    return spark.createDataFrame(rows, "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, line, licence, digest) wherever a text or one of its lines is a text in `known`.

    Line 0 is the whole text; lines are counted from 1 and left out where the text has but one. NULL and
    wordless texts match nothing. Other columns of `docs` are ignored; repeated rows give repeated results.
    """
    digests = stored(known.select("licence", "text").filter(canonical(F.col("text")) != "").groupBy(
        digest(F.col("text")).alias("digest")).agg(F.min("licence").alias("licence")), "licence-digests")
    if digests.count() <= MOST_SENT:
        digests = F.broadcast(digests)
    lines = F.split("text", "\r?\n")
    parts = F.when(F.size(lines) > 1, F.concat(F.array("text"), lines)).otherwise(F.array("text"))
    asked = docs.filter(F.col("text").isNotNull()).select("doc_id", F.posexplode(parts).alias("line", "part")).filter(
        F.col("part").rlike(r"[\p{L}\p{N}]"))  # the many lines without words would all share one digest
    return asked.select("doc_id", "line", digest(F.col("part")).alias("digest")).join(digests, "digest").select(
        "doc_id", "line", "licence", "digest")

"""Licences named in texts, by ordered signature rules.

Every rule is a regular expression for one way to name one licence. Only rules whose own keyword
the text holds are tried. Where
detections overlap, one that lies within a detection of the same or a better priority is dropped:
a plain "BSD License" within "BSD 3-Clause License" says nothing new. All of it is column
expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII characters that are neither letters nor digits separate words; all others form them.
_SEPARATOR = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_GAP = f"[{_SEPARATOR}]+"

#: Phrases whose words must follow one another, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Licences: label, SPDX identifier, what its names look like by a keyword of each, its page.
LICENCES = [
    ("mit", "MIT", {"mit": r"(?:the )?mit", "expat": r"expat"}, "opensource.org/licenses/mit"),
    ("mit-0", "MIT-0", {"no attribution": r"mit no attribution"}, "opensource.org/licenses/mit-0"),
    ("apache-1", r"Apache-1\.[01]", {"apache": r"apache(?: software)? license,? (?:version )?1(?:\.[01])?"}, "apache.org/licenses/license-1"),
    ("apache-2", r"Apache-2\.0", {"apache": r"apache(?: software)? license,? (?:version )?2(?:\.0)?"}, "apache.org/licenses/license-2.0"),
    ("bsd-2-clause", "BSD-2-Clause", {"bsd": r"(?:bsd 2[- ]clause|simplified bsd|freebsd)"}, "opensource.org/licenses/bsd-2-clause"),
    ("bsd-3-clause", "BSD-3-Clause", {"bsd": r"(?:bsd 3[- ]clause|new bsd|modified bsd)"}, "opensource.org/licenses/bsd-3-clause"),
    ("bsd-4-clause", "BSD-4-Clause", {"bsd": r"(?:bsd 4[- ]clause|original bsd)"}, "spdx.org/licenses/bsd-4-clause"),
    ("gpl-1", r"GPL-1\.0(?:-only|-or-later)?", {"general public": r"(?:gnu )?general public license,? ?(?:version |v)?1(?:\.0)?", "gpl": r"(?:gnu )?gpl,? ?(?:version |v)?1(?:\.0)?"}, "gnu.org/licenses/old-licenses/gpl-1.0"),
    ("gpl-2", r"GPL-2\.0(?:-only|-or-later)?", {"general public": r"(?:gnu )?general public license,? ?(?:version |v)?2(?:\.0)?", "gpl": r"(?:gnu )?gpl,? ?(?:version |v)?2(?:\.0)?"}, "gnu.org/licenses/old-licenses/gpl-2.0"),
    ("gpl-3", r"GPL-3\.0(?:-only|-or-later)?", {"general public": r"(?:gnu )?general public license,? ?(?:version |v)?3(?:\.0)?", "gpl": r"(?:gnu )?gpl,? ?(?:version |v)?3(?:\.0)?"}, "gnu.org/licenses/gpl-3.0"),
    ("lgpl-2", r"LGPL-2\.[01](?:-only|-or-later)?", {"general public": r"(?:gnu )?(?:lesser|library) general public license,? ?(?:version |v)?2(?:\.[01])?", "lgpl": r"(?:gnu )?lgpl,? ?(?:version |v)?2(?:\.[01])?"}, "gnu.org/licenses/old-licenses/lgpl-2"),
    ("lgpl-3", r"LGPL-3\.0(?:-only|-or-later)?", {"general public": r"(?:gnu )?(?:lesser|library) general public license,? ?(?:version |v)?3(?:\.0)?", "lgpl": r"(?:gnu )?lgpl,? ?(?:version |v)?3(?:\.0)?"}, "gnu.org/licenses/lgpl-3.0"),
    ("agpl-3", r"AGPL-3\.0(?:-only|-or-later)?", {"affero": r"(?:gnu )?affero general public license,? ?(?:version |v)?3(?:\.0)?", "agpl": r"agpl,? ?(?:version |v)?3(?:\.0)?"}, "gnu.org/licenses/agpl-3.0"),
    ("gfdl", r"GFDL-1\.[123](?:-only|-or-later)?", {"free documentation": r"(?:gnu )?free documentation license"}, "gnu.org/licenses/fdl"),
    ("mpl-1", r"MPL-1\.[01]", {"mozilla": r"mozilla public license,? (?:version )?1(?:\.[01])?"}, "mozilla.org/mpl/1"),
    ("mpl-2", r"MPL-2\.0", {"mozilla": r"mozilla public license,? (?:version )?2(?:\.0)?"}, "mozilla.org/mpl/2.0"),
    ("epl-1", r"EPL-1\.0", {"eclipse": r"eclipse public license,? (?:version |- v ?)?1(?:\.0)?"}, "eclipse.org/legal/epl-v10"),
    ("epl-2", r"EPL-2\.0", {"eclipse": r"eclipse public license,? (?:version |- v ?)?2(?:\.0)?"}, "eclipse.org/legal/epl-2.0"),
    ("eupl", r"EUPL-1\.[012]", {"european union": r"european union public licen[cs]e"}, "joinup.ec.europa.eu/collection/eupl"),
    ("cddl", r"CDDL-1\.[01]", {"common development": r"common development and distribution license"}, "opensource.org/licenses/cddl"),
    ("isc", "ISC", {"isc": r"isc"}, "opensource.org/licenses/isc"),
    ("zlib", "Zlib", {"zlib": r"zlib(?:/libpng)?"}, "opensource.org/licenses/zlib"),
    ("boost", r"BSL-1\.0", {"boost": r"boost software license"}, "boost.org/license_1_0"),
    ("artistic", r"Artistic-[12]\.0", {"artistic": r"artistic license"}, "opensource.org/licenses/artistic-license"),
    ("unlicense", "Unlicense", {"unlicense": r"unlicense"}, "unlicense.org"),
    ("wtfpl", "WTFPL", {"do what the": r"do what the fuck you want to public license"}, "wtfpl.net"),
    ("python", r"(?:PSF|Python)-2\.0", {"python": r"python software foundation license"}, "docs.python.org/3/license"),
    ("postgresql", "PostgreSQL", {"postgresql": r"postgresql"}, "opensource.org/licenses/postgresql"),
    ("ofl", r"OFL-1\.[01]", {"open font": r"(?:sil )?open font license"}, "scripts.sil.org/ofl"),
    ("odbl", r"ODbL-1\.0", {"database license": r"open (?:data commons open )?database license"}, "opendatacommons.org/licenses/odbl"),
    ("odc-by", r"ODC-By-1\.0", {"open data commons": r"open data commons attribution license"}, "opendatacommons.org/licenses/by"),
    ("cc0", r"CC0-1\.0", {"cc0": r"cc0(?: 1\.0)?(?: universal)?"}, "creativecommons.org/publicdomain/zero"),
    ("cc-by", r"CC-BY-[1-4]\.[05]", {"cc by": r"cc[- ]by(?![- ](?:nc|sa|nd|non|share|no))", "creative commons": r"creative commons attribution(?![- ](?:nc|sa|nd|non|share|no))"}, "creativecommons.org/licenses/by/"),
    ("cc-by-sa", r"CC-BY-SA-[1-4]\.[05]", {"cc by": r"cc[- ]by[- ]sa", "creative commons": r"creative commons attribution[- ]share[- ]?alike"}, "creativecommons.org/licenses/by-sa/"),
    ("cc-by-nd", r"CC-BY-ND-[1-4]\.[05]", {"cc by": r"cc[- ]by[- ]nd", "creative commons": r"creative commons attribution[- ]no[- ]?deriv\w*"}, "creativecommons.org/licenses/by-nd/"),
    ("cc-by-nc", r"CC-BY-NC-[1-4]\.[05]", {"cc by": r"cc[- ]by[- ]nc(?![- ](?:sa|nd|share|no))", "creative commons": r"creative commons attribution[- ]non[- ]?commercial(?![- ](?:sa|nd|share|no))"}, "creativecommons.org/licenses/by-nc/"),
    ("cc-by-nc-sa", r"CC-BY-NC-SA-[1-4]\.[05]", {"cc by": r"cc[- ]by[- ]nc[- ]sa", "creative commons": r"creative commons attribution[- ]non[- ]?commercial[- ]share[- ]?alike"}, "creativecommons.org/licenses/by-nc-sa/"),
    ("cc-by-nc-nd", r"CC-BY-NC-ND-[1-4]\.[05]", {"cc by": r"cc[- ]by[- ]nc[- ]nd", "creative commons": r"creative commons attribution[- ]non[- ]?commercial[- ]no[- ]?deriv\w*"}, "creativecommons.org/licenses/by-nc-nd/"),
]
#: Names that leave the version open.
FAMILIES = [
    ("gpl", r"(?:gnu )?general public license", "general public"), ("gpl", r"(?:gnu )?gpl(?:ed)?", "gpl"),
    ("lgpl", r"(?:gnu )?(?:lesser|library) general public license", "general public"), ("lgpl", r"(?:gnu )?lgpl", "lgpl"),
    ("agpl", r"(?:gnu )?affero general public license", "affero"), ("agpl", r"(?:gnu )?agpl", "agpl"), ("apache", r"apache(?: software)? license", "apache"),
    ("bsd", r"bsd(?:[- ]style)?", "bsd"), ("mpl", r"mozilla public license", "mozilla"), ("epl", r"eclipse public license", "eclipse"),
    ("creative-commons", r"creative commons(?: licen[cs]e)?", "creative commons"),
    ("public-domain", r"(?:in|into|to) the public domain", "public domain"),
    ("all-rights-reserved", r"all rights reserved", "all rights reserved"), ("proprietary", r"proprietary and confidential", "proprietary"),
]
#: How sure a detection is, by priority; the first is the best.
CONFIDENCE = [1.0, 0.95, 0.9, 0.8, 0.6]
# White space within a line, and what a name may have between two words: where it goes on in a new
# line, comment marks may begin that line. What is taken is never given back, so long runs cost one pass.
_BLANK = r" \t\x0B\f\u0085\u00a0\u2000-\u200a\u2028\u2029\u202f\u3000"
_BREAK = rf"(?:[{_BLANK}]*+[\r\n][{_BLANK}\r\n*#/;%!|>-]*+|[{_BLANK}]++)"


def signature_rules() -> list[tuple[int, str, str, str]]:
    """Priority, label, keyword and pattern of every rule, best first; for texts in lower case.

    A text that the pattern matches holds every word of the keyword.
    """
    edge, end = r"(?<![a-z0-9])", r"(?![a-z0-9])"
    rules = []
    for label, spdx, names, page in LICENCES:
        plain = page.replace(".", r"\.")
        rules += [(0, label, "spdx-license-identifier", rf"spdx-license-identifier:\s*\(?{spdx.lower()}{end}"),
                  (1, label, page, rf"(?:https?://)?(?:www\.)?{plain}")]
        for keyword, name in names.items():
            whole = " " in name.replace("(?:the )?", "")
            rules += [(2, label, keyword, rf"(?:(?:re)?licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?{name}{end}(?: licen[cs]e)?"),
                      (2, label, "license:", rf"license:\s*{name}{end}"),
                      (3, label, keyword, rf"{edge}{name} licen[cs]e{end}"),
                      (3, label, keyword, rf"{edge}{name}{end}" if whole else rf"{edge}{name}[- ]licensed{end}")]
    for label, name, keyword in FAMILIES:
        rules += [(4, label, keyword, rf"{edge}{name}{end}" if " " in name or len(label) > 3 else rf"{edge}{name} licen[cs]e{end}")]
    spaced = lambda pattern: pattern.replace("[- ]", "(?:-| )").replace(" ", _BREAK)
    return sorted(((priority, label, keyword, spaced(pattern)) for priority, label, keyword, pattern in rules), key=lambda rule: rule[0])


def _places(text: Column, pattern: Column) -> Column:
    """Start and end of all matches of a pattern, as an array of structs, in characters."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, pattern, -1)
    # A match begins where the text between matches and all earlier matches end.
    steps = F.zip_with(between, found, lambda b, f: F.struct(F.length(b).alias("skip"), F.coalesce(F.length(f), F.lit(0)).alias("size")))
    begun = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("places"))
    grow = lambda seen, step: F.struct(
        (seen["at"] + step["skip"] + step["size"]).alias("at"),
        F.when(step["size"] > 0, F.concat(seen["places"], F.array(F.struct((seen["at"] + step["skip"]).alias("start"), (seen["at"] + step["skip"] + step["size"]).alias("end")))))
        .otherwise(seen["places"]).alias("places"))
    return F.aggregate(steps, begun, grow, lambda seen: seen["places"])


def _holds_any(text: Column, keywords: list[str]) -> Column:
    return reduce(or_, (F.contains(F.lower(text), F.lit(k)) for k in keywords))


def searched(text: Column) -> Column:
    """The text with A-Z in lower case."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, capitals, capitals.lower())


def detections(lower: str) -> Column:
    """Detections that no better one contains: `array<struct<start, end, priority, label>>`, by start.

    `lower` names a column of `searched` texts. `start` and `end` count characters.
    """
    by_keyword: dict[str, list[Column]] = {}
    for priority, label, keyword, pattern in signature_rules():
        by_keyword.setdefault(keyword, []).append(F.struct(F.lit(priority).alias("priority"), F.lit(label).alias("label"), F.lit(pattern).alias("pattern")))
    groups = F.array(*(F.struct(F.array(*map(F.lit, keyword.split())).alias("words"), F.array(*rules).alias("rules")) for keyword, rules in by_keyword.items()))
    held = F.filter(groups, lambda group: F.forall(group["words"], lambda word: F.contains(F.col(lower), word)))
    tried = F.filter(F.flatten(F.transform(held, lambda group: group["rules"])), lambda rule: F.rlike(F.col(lower), rule["pattern"]))
    found = F.flatten(F.transform(tried, lambda rule: F.transform(
        _places(F.col(lower), rule["pattern"]),
        lambda place: F.struct(place["start"].alias("start"), (-place["end"]).alias("back"), rule["priority"].alias("priority"), rule["label"].alias("label")))))
    # By start, longest first: whatever contains a detection stands before it. `reach` is how
    # far the detections so far extend, for each priority and all better ones.
    none = F.struct(F.array_repeat(F.lit(-1), len(CONFIDENCE)).alias("reach"), F.array().cast("array<struct<start:int,end:int,priority:int,label:string>>").alias("kept"))

    def add(seen: Column, one: Column) -> Column:
        inside = seen["reach"][one["priority"]] >= -one["back"]
        reach = F.transform(seen["reach"], lambda far, level: F.when(level >= one["priority"], F.greatest(far, -one["back"])).otherwise(far))
        kept = F.concat(seen["kept"], F.array(F.struct(one["start"].alias("start"), (-one["back"]).alias("end"), one["priority"].alias("priority"), one["label"].alias("label"))))
        return F.struct(reach.alias("reach"), F.when(inside, seen["kept"]).otherwise(kept).alias("kept"))

    return F.aggregate(F.array_sort(F.array_distinct(found)), none, add, lambda seen: seen["kept"])


def _count_words(text: Column) -> Column:
    return F.size(F.array_remove(F.split(text, _GAP), "")).cast("long")


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences of every document: `doc_id` and

    - `n_words`; `n_base`, the places where the words of a phrase in PHRASES follow one another;
      `first_word` and `last_word`, the numbers of their first words, null without any;
    - `base_labels`, those of the phrases, and `labels`, those of the rules too: distinct, sorted
      and joined by commas, empty if there are none;
    - `detections` as above; `score`, how sure the best is.

    Null texts count as empty. Matching ignores the case of A-Z only.
    """
    phrase = "(?i)" + f"(?<![^{_SEPARATOR}])(?:" + "|".join(p.replace(" ", _GAP) for p in PHRASES) + f")(?![^{_SEPARATOR}])"
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), searched(text).alias("lower"))
    rows = rows.withColumns({"n_words": _count_words(F.col("text")), "detections": detections("lower")})
    rarest = sorted({max(p.split(), key=len) for p in PHRASES})
    places = F.when(_holds_any(F.col("text"), rarest) & F.col("text").rlike(phrase), F.regexp_extract_all("text", F.lit(phrase), F.lit(0)))
    before = F.element_at(F.split("text", phrase, 2), 1)
    after = F.element_at(F.split("text", phrase, -1), -1)
    rows = rows.withColumn("places", places)
    said = F.transform("places", lambda p: F.lower(F.regexp_replace(p, _GAP, " ")))
    base = F.transform(said, lambda p: F.create_map(*(F.lit(x) for pair in PHRASES.items() for x in pair))[p])
    base = F.coalesce(F.array_sort(F.array_distinct(base)), F.array().cast("array<string>"))
    own = F.coalesce(F.transform("detections", lambda d: d["label"]), F.array().cast("array<string>"))
    sure = F.array_max(F.transform("detections", lambda d: F.array(*map(F.lit, CONFIDENCE))[d["priority"]]))
    return rows.select(
        "doc_id", "n_words", F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_base"),
        F.when(F.col("places").isNotNull(), _count_words(before)).alias("first_word"),
        F.when(F.col("places").isNotNull(), F.col("n_words") - _count_words(after) - _count_words(F.element_at("places", -1))).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"), F.array_join(F.array_sort(F.array_union(base, own)), ",").alias("labels"),
        "detections", F.greatest(F.coalesce(sure, F.lit(0.0)), F.when(F.col("places").isNotNull(), 0.9).otherwise(0.0)).alias("score"))

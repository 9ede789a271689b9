import re
import time

from cairn.llm import licenses

TEXTS = [
    None, "", "no words about it", "Released under the MIT License.", "UNDER-the  (mit) license under THE mit\nlicense",
    "Licensed under the Apache License, Version 2.0.", "Licensed under CC BY-NC 4.0.", "cc by nc cc by nc", "under the mit licenseé", "éunder the mit license",
    "It is under the MIT license and the Apache License version 2", "This work is licensed under the GNU General Public License, version 3.",
    "// SPDX-License-Identifier: BSD-3-Clause", "see https://creativecommons.org/licenses/by-sa/4.0/ for terms", "All rights reserved.", "İ GPL-licensed? the GPL v2!",
    "Dual: BSD License, or the BSD 3-Clause License", "a mitten and a license", "x " * 50_000 + "under the mit license" + " y" * 50_000,
]


def plain(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = [(i, label) for i in range(len(words)) for phrase, label in licenses.PHRASES.items()
             if words[i:i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases_match_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    for row in licenses.scan_licences(docs).collect():
        want = plain(TEXTS[row.doc_id])
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == want, TEXTS[row.doc_id][:80]
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1
        assert (row.score > 0) == (row.labels != "")


def test_rules_name_licences(spark):
    want = {3: "mit", 11: "gpl-3", 12: "bsd-3-clause", 13: "cc-by-sa", 14: "all-rights-reserved", 15: "gpl,gpl-2", 16: "bsd,bsd-3-clause", 17: "", 6: "cc-by-nc", 5: "apache-2"}
    docs = spark.createDataFrame([(i, TEXTS[i]) for i in want], "doc_id long, text string")
    rows = licenses.scan_licences(docs).collect()
    assert {r.doc_id: r.labels for r in rows} == want
    for row in rows:
        for found in row.detections or []:
            assert found.end > found.start and not any(
                o.start <= found.start and o.end >= found.end and o.priority <= found.priority and o != found for o in row.detections)
    assert licenses.scan_licences(docs.limit(0)).count() == 0


def test_rules_are_many_valid_and_gated():
    rules = licenses.signature_rules()
    assert len(rules) > 200 and [r[0] for r in rules] == sorted(r[0] for r in rules)
    for _, _, keyword, pattern in rules:
        assert re.compile(pattern) and keyword == keyword.lower()


def test_every_name_is_found_without_other_hints(spark):
    names = {
        "Released under the MIT": "mit", "released under Expat": "mit", "MIT No Attribution": "mit-0", "Apache License 1.1": "apache-1", "Apache\n# Software License,\n# Version 2.0": "apache-2",
        "FreeBSD": "bsd-2-clause", "BSD 3-Clause": "bsd-3-clause", "original BSD": "bsd-4-clause", "distributed under ISC": "isc", "provided under zlib": "zlib",
        "GNU General Public\n * License v1": "gpl-1", "GPL v2": "gpl-2", "GNU General\r\n// Public License, version 3": "gpl-3", "GNU Lesser General Public\nLicense 2.1": "lgpl-2",
        "LGPL v3": "lgpl-3", "GNU Affero General\tPublic License 3": "agpl-3", "Free\nDocumentation License": "gfdl", "Mozilla Public\nLicense 1.1": "mpl-1",
        "Mozilla\u00a0Public License 2.0": "mpl-2", "Eclipse Public License - v 1.0": "epl-1", "Eclipse Public\n-- License 2.0": "epl-2", "European\nUnion Public Licence": "eupl",
        "Common Development and\nDistribution License": "cddl", "Boost\nSoftware License": "boost", "Artistic\nLicense": "artistic", "released under Unlicense": "unlicense",
        "Do What The Fuck You\nWant To Public License": "wtfpl", "Python Software\nFoundation License": "python", "available under PostgreSQL": "postgresql",
        "SIL Open\nFont License": "ofl", "Open Database\nLicense": "odbl", "Open Data Commons\nAttribution License": "odc-by", "CC0 1.0": "cc0", "CC\nBY 4.0": "cc-by",
        "CC BY-SA": "cc-by-sa", "Creative Commons\nAttribution-NoDerivs": "cc-by-nd", "CC-BY-NC": "cc-by-nc", "CC BY\nNC SA": "cc-by-nc-sa", "CC-BY-NC-ND": "cc-by-nc-nd",
        "into the public\ndomain": "public-domain", "All rights\nreserved": "all-rights-reserved", "submit a disc": "", "Apache License - 2 files": "apache",
    }
    docs = spark.createDataFrame([(i, f"x {name} y") for i, name in enumerate(names)], "doc_id long, text string")
    found = {list(names)[r.doc_id]: set(r.labels.split(",")) for r in licenses.scan_licences(docs).collect()}
    assert {name: label for name, label in names.items() if label not in found[name]} == {}
    assert {label for label, *_ in licenses.LICENCES} <= set(names.values())


def test_long_runs_of_line_ends_cost_one_pass(spark):
    text = "the gnu general public" + "\n" * 200_000
    docs = spark.createDataFrame([(1, text + "no"), (2, text + " * license")], "doc_id long, text string").coalesce(1)
    begun = time.monotonic()
    found = {r.doc_id: r.labels for r in licenses.scan_licences(docs).collect()}
    assert time.monotonic() - begun < 20 and found[1] == "" and "gpl" in found[2]

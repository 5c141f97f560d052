"""Notices found by similarity, and licences inherited from the nearest directory."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import licences

MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."
PLAIN = "Nothing but prose that says little, and says it in the usual words of the day."

# Made-up files.
FILES = {
    "LICENSE": MIT,
    "a.py": PLAIN,
    "lib/b.py": PLAIN,
    "lib/own.py": f"# {APACHE}\n\n{PLAIN}",
    "lib/deep/copying.txt": f"{PLAIN}\n\n{APACHE}\n{PLAIN}",
    "lib/deep/er/c.py": PLAIN,
    "lib/deeper/d.py": "",
    "licences.md.d/e.py": None,
}


def test_files_inherit_from_the_nearest_licence_file(spark):
    files = spark.createDataFrame([(path, text, "mine", 1) for path, text in FILES.items()], "path string, text string, licence string, n int")
    got = {row.path: (row.licence, row.origin, row.licence_path) for row in licences.scan_licences(files).collect()}
    assert got == {
        "LICENSE": ("MIT", "own", "LICENSE"),
        "a.py": ("MIT", "inherited", "LICENSE"),
        "lib/b.py": ("MIT", "inherited", "LICENSE"),
        "lib/own.py": ("Apache-2.0", "own", "lib/own.py"),
        "lib/deep/copying.txt": ("Apache-2.0", "own", "lib/deep/copying.txt"),
        "lib/deep/er/c.py": ("Apache-2.0", "inherited", "lib/deep/copying.txt"),
        "lib/deeper/d.py": ("MIT", "inherited", "LICENSE"),
        "licences.md.d/e.py": ("MIT", "inherited", "LICENSE"),
    }


def test_an_unrecognised_licence_file_ends_the_inheritance(spark):
    # Made-up files.
    terms = "You may use this only on Sundays, and only if it rains."
    files = {"LICENSE": MIT, "a.py": PLAIN, "own/LICENSE.txt": terms, "own/b.py": PLAIN, "own/sub/c.py": PLAIN,
             "both/COPYING": terms, "both/LICENSE": APACHE, "both/d.py": PLAIN, "code/license.py": PLAIN, "code/e.py": PLAIN}
    got = licences.scan_licences(spark.createDataFrame(list(files.items()), "path string, text string")).collect()
    assert {row.path: (row.licence, row.origin, row.licence_path) for row in got} == {
        "LICENSE": ("MIT", "own", "LICENSE"),
        "a.py": ("MIT", "inherited", "LICENSE"),
        "own/LICENSE.txt": ("unknown", "own", "own/LICENSE.txt"),
        "own/b.py": ("unknown", "inherited", "own/LICENSE.txt"),
        "own/sub/c.py": ("unknown", "inherited", "own/LICENSE.txt"),
        "both/COPYING": ("unknown", "own", "both/COPYING"),
        "both/LICENSE": ("Apache-2.0", "own", "both/LICENSE"),
        "both/d.py": ("Apache-2.0", "inherited", "both/LICENSE"),
        "code/license.py": ("MIT", "inherited", "LICENSE"),
        "code/e.py": ("MIT", "inherited", "LICENSE"),
    }


def test_odd_rows_and_empty_tables(odd_docs, no_docs):
    files = odd_docs.withColumn("path", F.when(F.col("doc_id") > 2, F.concat_ws("/", "source", "doc_id")))
    got = licences.scan_licences(files).collect()
    assert len(got) == odd_docs.count() and {row.origin for row in got} == {"none"}
    assert licences.scan_licences(no_docs.withColumn("path", F.lit("x"))).count() == 0


def test_every_notice_matches_itself_and_key_words_miss_nothing():
    rng = np.random.default_rng(2)
    matcher = licences.NoticeMatcher(1 + rng.random(len(licences.VOCABULARY)) * 6)
    for name, notice in licences.NOTICES:
        assert matcher.match(f"// {PLAIN}\n * {notice.upper()}\n{PLAIN}") == (name, 1.0)
    keyless = [word for word in licences.VOCABULARY if word not in matcher.keys]
    weights = matcher._weights(dict.fromkeys(keyless, 1))
    assert all(sum(x * weights.get(w, 0) for w, x in vector.items()) < licences.LEAST_SIMILARITY for vector in matcher.vectors)
    assert matcher.match(PLAIN) == (None, None)


def test_related_licences_keep_their_names():
    matcher = licences.NoticeMatcher(np.ones(len(licences.VOCABULARY)))
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public "
              "License as published by the Free Software Foundation; either version {} of the License, or any later version.")
    wanted = {
        header.format("", "2"): "GPL-2.0", header.format("", "3"): "GPL-3.0", header.format("Lesser ", "2.1"): "LGPL-2.1",
        header.format("Lesser ", "3"): "LGPL-3.0", header.format("Affero ", "3"): "AGPL-3.0", header.format("", "7"): "unknown",
        "Licensed under CC BY 4.0.": "CC-BY-4.0", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0", "Licensed under CC BY-NC-SA 3.0.": "CC-BY-NC-SA-3.0",
        licences._BSD_SOURCE_BINARY + licences._BSD_DISCLAIMER: "BSD-2-Clause",
        f"{licences._BSD_SOURCE_BINARY} {licences._BSD_NAMES} {licences._BSD_DISCLAIMER}": "BSD-3-Clause",
        licences._BSD_OPENING: "unknown",
    }
    assert {text: matcher.match(text)[0] for text in wanted} == wanted


def test_notices_are_found_beside_other_words():
    matcher = licences.NoticeMatcher(np.ones(len(licences.VOCABULARY)))
    # Made-up owners.
    wanted = {
        "Copyright (c) 2020 Example Corp. All rights reserved.": "all-rights-reserved",
        "Copyright 2020 Jane Doe. Released under the MIT License.": "MIT",
        "Licensed under the MIT license.": "MIT",
        f"{PLAIN} It is distributed under the GPLv3, as is all else here. {PLAIN}": "GPL-3.0",
        "Copyright (c) 2020 Example Corp. All rights reserved. " + APACHE: "Apache-2.0",
        "/* SPDX-License-Identifier: MIT */": "MIT",
        "# SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0": "GPL-2.0 WITH Classpath-exception-2.0",
        "<!-- SPDX-License-Identifier: (EUPL-1.2 OR apache-2.0)-->": "(EUPL-1.2 OR apache-2.0)",
    }
    assert {text: matcher.match(text)[0] for text in wanted} == wanted

"""Licences of a small made-up source tree."""

import textwrap

from carepath.llm.licenses import TEXTS, file_licenses

FILES = [
    ("site/LICENSE", "MIT License\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("site/a.py", "print(1)"),
    ("site/lib/LICENSE.txt", "GNU General Public License Version 3, 29 June 2007"),
    ("site/lib/deep/er/b.py", "x = 1"),
    ("site/lib/c.py", "# Licensed under the Apache License, Version 2.0\nx = 1"),
    ("site/library/d.py", None),
    ("other/e.py", "the driving licence of my aunt was green"),
    ("other/e.py", "the driving licence of my aunt was green"),
    ("top.py", ""),
    (None, "Released under the MIT License"),
]
EXPECTED = {
    "site/LICENSE": ("MIT", None), "site/a.py": ("MIT", "site"), "site/lib/LICENSE.txt": ("GPL-3.0", None),
    "site/lib/deep/er/b.py": ("GPL-3.0", "site/lib"), "site/lib/c.py": ("Apache-2.0", None), "site/library/d.py": ("MIT", "site"),
    "other/e.py": (None, None), "top.py": (None, None), None: (None, None),
}


def test_notices_and_nearest_directory(spark):
    found = file_licenses(spark.createDataFrame(FILES, "path string, text string").repartition(3)).collect()
    assert len(found) == len(FILES)
    assert {r.path: (r.license, r.inherited_from) for r in found} == EXPECTED


def test_no_files(spark):
    assert file_licenses(spark.createDataFrame([], "path string, text string")).count() == 0


def test_complete_licence_files(spark):
    files = []
    for file in TEXTS.glob("*.txt"):
        paragraphs = ["Copyright (c) 2021 Made-up Name and contributors", *file.read_text().split("\n\n")]
        files += [(f"{file.stem}/LICENSE", "\n\n".join(textwrap.fill(p, 60) for p in paragraphs)), (f"{file.stem}/src/a.py", "x = 1")]
    found = file_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert len(found) == 20 and {r.path: r.license for r in found} == {path: path.split("/")[0] for path, _ in files}


def test_usual_file_headers(spark):
    gpl = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as "
           "published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.\n\n"
           "This program is distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY.")
    mpl = "This Source Code Form is subject to the terms of the\nMozilla Public License, v. 2.0."
    apache = ('Copyright 2021 Made-up Name\n\nLicensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file '
              "except in compliance with the License.\nYou may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0")
    comment = lambda text, mark: "".join(f"{mark} {line}\n" for line in text.split("\n")) + "import os\nprint(os.name, 'some code')\n" * 9
    texts = {"GPL-3.0": comment(gpl, "#"), "MPL-2.0": comment(mpl, "//"), "Apache-2.0": "/*\n" + comment(apache, " *"),
             "MIT": "// SPDX-License-Identifier: MIT\nint x;", "GPL-2.0": "/* SPDX-License-Identifier: GPL-2.0-or-later */",
             "ISC OR MIT": "# SPDX-License-Identifier: ISC OR MIT\n"}
    found = file_licenses(spark.createDataFrame(list(texts.items()), "path string, text string")).collect()
    assert {r.path: r.license for r in found} == {name: name for name in texts}


def test_files_of_the_same_path_keep_their_own_notices(spark):
    files = [(1, "a/b", "Released under the MIT License"), (2, "a/b", "Licensed under CC BY 4.0"), (3, "a/b", "nothing")]
    found = file_licenses(spark.createDataFrame(files, "id int, path string, text string"), "id").collect()
    assert {r.id: r.license for r in found} == {1: "MIT", 2: "CC-BY-4.0", 3: None}

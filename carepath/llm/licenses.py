"""Licences of files: notices compared with templates, inherited from the nearest licensed directory.

Lines, paragraphs and whole licence files are sparse TF-IDF vectors.  Templates
are the usual notices and the complete texts in ``license_texts``.  The licence
of the template with the largest cosine applies if that is at least
``LEAST_COSINE``; an SPDX tag names its licence itself.  A file without a notice of its own inherits the licence
of the nearest directory above it that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Usual wordings of licence notices, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 terms and conditions for use, reproduction, and distribution"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "MIT License Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
            "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
            "persons to whom the Software is furnished to do so, subject to the following conditions:"),
] + [(name, f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public License "
            f"as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.")
     for name, work, kind, version in [("GPL-2.0", "program", "General", "2"), ("GPL-3.0", "program", "General", "3"),
                                       ("LGPL-2.1", "library", "Lesser General", "2.1"), ("LGPL-3.0", "library", "Lesser General", "3")]]
TEXTS = Path(__file__).with_name("license_texts")
LEAST_COSINE = 0.6
NOTICE = r"(?i)licen[cs]|copyright|redistribution|hereby granted"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)([.-][^/]*)?$"
SPDX_TAG = r"SPDX-License-Identifier:\s*\(?([A-Za-z0-9.+-]+(?:\s+(?:AND|OR|WITH)\s+[A-Za-z0-9.+-]+)*)"
_TAG = r"<(?!https?:)[^>]*>"
_COMMENT = r"[ \t]*(?:[#*;%]|//|--)"
_TERM = r"[^\p{L}\p{N}.]+|\.(?![0-9])"


def _template_terms() -> tuple[list[tuple[str, int, str, float, float]], float]:
    """(licence, template, term, weight, idf), each template a vector of length one, and the idf of an unknown term."""
    templates = TEMPLATES + [(file.stem, file.read_text(encoding="utf-8")) for file in sorted(TEXTS.glob("*.txt"))]
    terms = [Counter(re.findall(r"[^\W_]+(?:\.\d+)*", text.lower())) for _, text in templates]
    frequency = Counter(t for words in terms for t in words)
    idf = {t: math.log((1 + len(terms)) / (1 + n)) + 1 for t, n in frequency.items()}
    rows = []
    for k, words in enumerate(terms):
        norm = math.sqrt(sum((n * idf[t]) ** 2 for t, n in words.items()))
        rows += [(templates[k][0], k, t, n * idf[t] / norm, idf[t]) for t, n in words.items()]
    return rows, math.log(1 + len(terms)) + 1


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def _passages(text: Column) -> Column:
    """The lines and paragraphs of a text.  Markup, lines without letters or digits, and the end of a comment end a paragraph."""
    apart = F.regexp_replace(text, rf"(?m)^{_COMMENT}.*\n(?!{_COMMENT})", "$0\n")
    return F.concat(F.split(text, rf"{_TAG}|\n"), F.split(apart, rf"{_TAG}|\n[^\p{{L}}\p{{N}}\n]*(?=\n)"))


def notice_licenses(files: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``license`` and ``cosine`` of the best notice of every file with one that is like a template.

    A licence file that is like a template as a whole has that licence, whatever its parts mention.
    """
    spark = files.sparkSession
    rows, unknown = _template_terms()
    weights = spark.createDataFrame(rows, "license string, template int, term string, weight double, idf double")
    idf = weights.select("term", "idf").distinct()
    marked = lambda passages, whole: F.transform(F.array_distinct(F.filter(passages, lambda b: b.rlike(NOTICE))), lambda b: F.struct(
        F.trim(b).alias("notice"), F.lit(whole).alias("whole")))
    whole = F.when(F.col("path").rlike(LICENSE_FILE), F.array(F.regexp_replace("text", _TAG, " "))).otherwise(
        F.array().cast("array<string>"))
    notices = (files.where(F.col("text").rlike(NOTICE))
               .select(*keys, F.explode(F.concat(marked(whole, True), marked(_passages(F.col("text")), False))).alias("x"))
               .select(*keys, "x.notice", "x.whole"))
    # Each distinct wording is compared once, however many files repeat it.
    terms = (notices.select("notice").distinct()
             .select("notice", F.explode(F.split(F.lower("notice"), _TERM)).alias("term")).where("term != ''")
             .groupBy("notice", "term").agg(F.count("*").alias("n")).join(F.broadcast(idf), "term", "left")
             .withColumn("value", F.col("n") * F.coalesce("idf", F.lit(unknown))).drop("idf"))
    norms = terms.groupBy("notice").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))
    best = (terms.join(F.broadcast(weights.drop("idf")), "term").groupBy("notice", "template", "license")
            .agg(F.sum(F.col("value") * F.col("weight")).alias("dot")).join(norms, "notice")
            .groupBy("notice").agg(F.max(F.struct((F.col("dot") / F.col("norm")).alias("cosine"), "license")).alias("best"))
            .where(F.col("best.cosine") >= LEAST_COSINE))
    tag = F.regexp_replace(F.regexp_extract("notice", SPDX_TAG, 1), r"(-only|-or-later|\+)(?=\s|$)", "")
    found = notices.join(best, "notice", "left").withColumn("best", F.when(
        tag != "", F.struct(F.lit(1.0).alias("cosine"), tag.alias("license"))).otherwise(F.col("best")))
    return (found.where("best IS NOT NULL").groupBy(*keys).agg(F.max(F.struct("whole", "best")).alias("x"))
            .select(*keys, "x.best.license", "x.best.cosine"))


def file_licenses(files: DataFrame, key: str | None = None) -> DataFrame:
    """The licence of every file of ``files`` (``path`` with ``/`` between directories, and ``text``).

    Returns ``path``, ``license`` (null if none is known), ``cosine`` of its own
    notice and ``inherited_from``, the directory whose licence file decides where
    the file has no notice.  Of equally good notices the later identifier in
    alphabetical order counts.  Null texts have no notice, null paths no
    directory; repeated rows are all returned and share their notices.  ``key``
    names a further column, returned too, that tells files of the same path apart.
    """
    keys = ["path", key] if key else ["path"]
    own = notice_licenses(files.where("path IS NOT NULL").select(*keys, "text"), keys)
    licensed = (own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(_directory(F.col("path")).alias("above"))
                .agg(F.max(F.struct("cosine", "license")).alias("x")).select("above", F.col("x.license").alias("inherited")))
    folder = _directory(F.col("path"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    folders = (files.where("path IS NOT NULL").select(folder.alias("folder")).distinct()
               .select("folder", F.explode(F.array_distinct(above)).alias("above")).join(licensed, "above")
               .groupBy("folder").agg(F.max(F.struct(F.length("above").alias("n"), "above", "inherited")).alias("near"))
               .select("folder", "near.above", "near.inherited"))
    own_one = F.col("license").isNotNull()
    return (files.select(*keys, folder.alias("folder")).join(own, keys, "left").join(folders, "folder", "left")
            .select(*keys, F.coalesce("license", "inherited").alias("license"), "cosine",
                    F.when(~own_one, F.col("above")).alias("inherited_from")))

"""Licences of files in a tree: stated in the file, or in the licence file of the nearest folder above it."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonality.llm.batches import task
from tonality.operators.lineage import freeze

#: Titles and standard headers of licences, by SPDX identifier: a passage on each line.
TEMPLATES = {
    "AGPL-3.0": (
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007\n"
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version."
    ),
    "Apache-2.0": (
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/\n"
        "Licensed under the Apache License, Version 2.0"
    ),
    "Artistic-1.0": "The \"Artistic License\"",
    "Artistic-2.0": "The Artistic License 2.0",
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n"
        "Use of this source code is governed by a BSD-style license"
    ),
    "BSL-1.0": (
        "Boost Software License - Version 1.0 - August 17th, 2003\n"
        "Distributed under the Boost Software License, Version 1.0."
    ),
    "CC-BY-4.0": (
        "Creative Commons Attribution 4.0 International Public License\n"
        "Licensed under the Creative Commons Attribution 4.0 International License\n"
        "Licensed under CC BY 4.0"
    ),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International Public License\n"
        "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License\n"
        "Licensed under CC BY-NC 4.0"
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International Public License\n"
        "Licensed under the Creative Commons Attribution-ShareAlike 4.0 International License\n"
        "Licensed under CC BY-SA 4.0"
    ),
    "CC0-1.0": (
        "CC0 1.0 Universal\n"
        "CC0 1.0 Universal public domain dedication"
    ),
    "EPL-1.0": (
        "Eclipse Public License - v 1.0\n"
        "made available under the terms of the Eclipse Public License v1.0"
    ),
    "EPL-2.0": (
        "Eclipse Public License - v 2.0\n"
        "made available under the terms of the Eclipse Public License 2.0"
    ),
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "GPL-1.0": (
        "GNU GENERAL PUBLIC LICENSE Version 1, February 1989\n"
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 1 of the License, or (at your option) any later version."
    ),
    "GPL-2.0": (
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991\n"
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.\n"
        "This work is licensed under the GNU General Public License, version 2"
    ),
    "GPL-3.0": (
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007\n"
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version.\n"
        "This work is licensed under the GNU General Public License, version 3"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted\n"
        "ISC License"
    ),
    "LGPL-2.0": (
        "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991\n"
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
    ),
    "LGPL-2.1": (
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999\n"
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."
    ),
    "LGPL-3.0": (
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007\n"
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files\n"
        "Released under the MIT License\n"
        "The MIT License (MIT)"
    ),
    "MPL-1.1": (
        "MOZILLA PUBLIC LICENSE Version 1.1\n"
        "The contents of this file are subject to the Mozilla Public License Version 1.1"
    ),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0\n"
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain. Unlicense",
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely\n"
        "zlib License"
    ),
}
#: A clause, anywhere in a text, that makes one licence another.
CLAUSES = {"BSD-2-Clause": (r"(?i)neither\s+(\W+\s+)?the\s+names?\s", "BSD-3-Clause")}
#: Least cosine similarity of a notice and a template.
MIN_SIMILARITY = 0.5
#: Names of files that state the licence of their folder.
LICENSE_FILE = r"(?i)^(licen[cs]e|copying)(\.\w+)?$"

_TERM = r"[a-z]+|[0-9]+(?:\.[0-9]+)*"
_NOTICE = r"(?i)licen[cs]e|copying|permi(t|ssion)|redistribut|public domain|creative commons|cc0"
_TAG = r"SPDX-License-Identifier:\s*([\w.+-]+)"
#: Between paragraphs: lines without a letter or digit.
_PARAGRAPHS = r"\n[^A-Za-z0-9\n]*\n[^A-Za-z0-9]*"


def template_weights(templates: dict[str, str]) -> list[tuple[str, str, float, float, str | None]]:
    """template, term, weight in the passage's unit vector, idf, version: TF-IDF over the passages of the templates.

    `version` is the licence's version as its name has it, without a final .0; a notice must hold it.
    """
    parts = [(name, Counter(re.findall(_TERM, re.sub(r"(\d)\.0\b", r"\1", part.lower())))) for name, text in templates.items() for part in text.split("\n")]
    names = {t: {name for name, terms in parts if t in terms} for _, terms in parts for t in terms}
    idf = {t: math.log(1 + len(templates) / len(n)) for t, n in names.items()}
    out = []
    for i, (name, terms) in enumerate(parts):
        size = math.sqrt(sum((n * idf[t]) ** 2 for t, n in terms.items()))
        version = name.rpartition("-")[2].removesuffix(".0")
        version = version if version in terms and version[0].isdigit() else None
        out += [(f"{name}\n{i}", t, n * idf[t] / size, idf[t], version) for t, n in terms.items()]
    return out


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def _likeness(templates: dict[str, str]) -> Callable[[str], tuple[float, str] | None]:
    """A function that gives the negative similarity and the name of the template most like a passage's terms, if any is like it."""
    weights, idf, rare = defaultdict(list), {}, math.log(1 + len(templates))
    for template, term, weight, term_idf, version in template_weights(templates):
        weights[term].append((template, term_idf * weight, version))
        idf[term] = term_idf

    def best(terms: str) -> tuple[float, str] | None:
        counts, common = Counter(terms.split()), defaultdict(float)
        for term, n in counts.items():
            for template, weight, version in weights.get(term, ()):
                if version is None or version in counts:
                    common[template] += n * weight
        size = math.sqrt(sum((n * idf.get(term, rare)) ** 2 for term, n in counts.items()))
        found = ((-round(value / size, 9), template.split("\n")[0]) for template, value in common.items())
        return min((f for f in found if -f[0] >= MIN_SIMILARITY), default=None)

    return best


def stated_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text", templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """path, license, similarity for files that state a licence, anywhere in the text.

    An SPDX tag settles it. Otherwise paragraphs and single lines are compared
    with the templates, and must hold the version too. The first paragraph with
    a likeness counts, as a licence's text names others further on; within it
    the most similar template, of equals the first by name.
    """
    def terms(passage: Column) -> Column:
        return F.array_join(F.regexp_extract_all(F.regexp_replace(F.lower(passage), r"(\d)\.0\b", "$1"), F.lit(f"({_TERM})"), F.lit(1)), " ")

    def notices(paragraph: Column, place: Column) -> Column:
        found = F.filter(F.concat(F.array(paragraph), F.split(paragraph, "\n")), lambda p: p.rlike(_NOTICE))
        return F.transform(found, lambda p: F.struct(place.alias("place"), terms(p).alias("terms")))

    text = files.select(files[path_col].alias("path"), files[text_col].alias("text")).where("path is not null").where(F.col("text").rlike(_NOTICE))
    clauses = F.array(*(F.col("text").rlike(clause) for clause, _ in CLAUSES.values()))
    tag = F.nullif(F.regexp_extract("text", _TAG, 1), F.lit(""))
    rows = text.select("path", tag.alias("tag"), clauses.alias("clauses"), F.length("text").alias("size"), F.flatten(F.transform(F.split("text", _PARAGRAPHS), notices)).alias("notices"))

    @task
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likeness = _likeness(templates)
        for batch in batches:
            best = []
            for notices in batch.column("notices"):
                found = [(n["place"], *like) for n in notices.as_py() if (like := likeness(n["terms"]))]
                best.append(dict(zip(("place", "order", "license"), min(found))) if found else None)
            kind = pa.struct([("place", pa.int32()), ("order", pa.float64()), ("license", pa.string())])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("path", "tag", "clauses", "size")), pa.array(best, kind)], names=["path", "tag", "clauses", "size", "best"])

    by_path = (
        rows.mapInArrow(compare, f"path {rows.schema['path'].dataType.simpleString()}, tag string, clauses array<boolean>, size int, best struct<place: int, order: double, license: string>")
        .groupBy("path")
        .agg(F.min("tag").alias("tag"), F.min("best").alias("best"), F.max_by("clauses", "size").alias("clauses"))
        .where("tag is not null or best is not null")
    )
    name = F.col("best.license")
    for i, (plain, (_, other)) in enumerate(CLAUSES.items()):
        name = F.when((F.col("best.license") == plain) & F.col("clauses")[i], other).otherwise(name)
    return by_path.select("path", F.coalesce("tag", name).alias("license"), F.when(F.col("tag").isNotNull(), 1.0).otherwise(-F.col("best.order")).alias("similarity"))


def file_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text", templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """path, license, similarity, inherited_from for every row of `files`.

    A file without a notice of its own takes the licence of the licence file in
    its folder or the nearest one above; `inherited_from` names that folder, ""
    at the top. Both stay null where nothing is stated. Paths are parted by `/`;
    a null path has no licence. Of several licence files in a folder, the first
    path by name counts.
    """
    stated = freeze(stated_licenses(files, path_col, text_col, templates))
    is_license = F.regexp_extract("path", "([^/]*)$", 1).rlike(LICENSE_FILE)
    by_folder = stated.where(is_license).groupBy(_folder(F.col("path")).alias("inherited_from")).agg(F.min_by("license", "path").alias("folder_license"))
    rows = files.select(files[path_col].alias("path")).join(stated, "path", "left")
    folders = rows.where("license is null and path is not null").select(_folder(F.col("path")).alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    nearest = (
        folders.select("folder", F.explode(F.array_distinct(above)).alias("inherited_from"))
        .join(by_folder, "inherited_from")
        .groupBy("folder")
        .agg(F.max_by(F.struct("inherited_from", "folder_license"), F.length("inherited_from")).alias("nearest"))
    )
    own = F.col("license").isNotNull()
    return rows.join(nearest, _folder(F.col("path")) == F.col("folder"), "left").select(
        "path", F.coalesce("license", "nearest.folder_license").alias("license"), "similarity", F.when(~own, F.col("nearest.inherited_from")).alias("inherited_from")
    )

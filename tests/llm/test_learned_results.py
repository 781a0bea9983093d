"""Operators that learn from examples, on held-out documents; all texts are made up."""

from pyspark.sql import functions as F

from tests.llm.texts import prose
from tonality.llm import language_id, licenses, perplexity, toxicity

#: Invented insults: stems whose endings vary.
STEMS = ("blargwhumpf", "snorfdrizzel", "quizzlebommf")


def test_toxic_stems_are_found_in_new_forms(spark):
    def text(i):
        words = prose(i, 150).split()
        if i % 4 == 0:
            words[70] = STEMS[i // 4 % 3] + ("ka", "ro", "mi", "tu", "sel")[i // 12 % 5]
        return " ".join(words)

    docs = spark.createDataFrame([(i, text(i), int(i % 4 == 0)) for i in range(600)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.where("doc_id < 400"))
    found = toxicity.score_toxicity(docs.where("doc_id >= 400"), model).join(docs, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()
    shares = {r["toxic"]: r["share"] for r in found}
    assert shares[1] >= 0.9 and shares[0] <= 0.02
    assert list(model.curve) == sorted(model.curve) and 0 <= model.curve[0] and model.curve[-1] <= 1


def test_languages_are_told_apart(spark):
    docs = spark.createDataFrame([(i, prose(i, 3 + i % 60, ("xx", "yy")[i % 2]), ("xx", "yy")[i % 2]) for i in range(300)], "doc_id long, text string, lang string")
    found = language_id.identify_language(docs.where("doc_id >= 150"), language_id.fit_languages(docs.where("doc_id < 150"))).join(docs, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()


def test_improbable_texts_are_rejected(spark):
    rows = [(i, prose(i, 80) if i < 300 else prose(i, 80).upper().replace(" ", "!! "), "xx") for i in range(330)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in perplexity.judge_perplexity(docs, docs.where("doc_id < 200").select("doc_id")).where("kept").collect()}
    assert kept == set(range(300))


def test_licenses_are_stated_or_inherited(spark):
    files = spark.createDataFrame(
        [
            ("LICENSE", "Released under the MIT License."),
            ("a/b/COPYING.txt", "This program.\nThis work is licensed under the GNU General Public License, version 3."),
            ("a/b/c/x.py", "no notice"),
            ("a/y.py", "a licence to be silly"),
            ("a/b/z.py", "# Licensed under the Apache License, Version 2.0.\ncode"),
            ("a/b/n.py", None),
            (None, "Released under the MIT License."),
        ],
        "path string, text string",
    )
    found = {r["path"]: (r["license"], r["inherited_from"]) for r in licenses.file_licenses(files).collect()}
    assert found == {
        "LICENSE": ("MIT", None), "a/b/COPYING.txt": ("GPL-3.0", None), "a/b/c/x.py": ("GPL-3.0", "a/b"), "a/y.py": ("MIT", ""),
        "a/b/z.py": ("Apache-2.0", None), "a/b/n.py": ("GPL-3.0", "a/b"), None: (None, None),
    }


def test_a_notice_in_a_very_long_paragraph_is_found(spark):
    files = spark.createDataFrame([("a", "Released under the MIT License\n" + prose(5, 60_000)), ("b", prose(6, 60_000) + " license")], "path string, text string")
    assert [(r["path"], r["license"]) for r in licenses.stated_licenses(files).collect()] == [("a", "MIT")]


#: How licences begin as published, and headers as they stand in files.
PUBLISHED = {
    "GPL-1.0": "                    GNU GENERAL PUBLIC LICENSE\n                     Version 1, February 1989\n\n Copyright (C) 1989 Free Software Foundation, Inc.\n",
    "GPL-2.0": "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n\n Everyone is permitted to copy\n\nuse the GNU Lesser General Public License, version 3, instead of this License.",
    "GPL-3.0": "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\nuse the GNU Lesser General Public License",
    "LGPL-2.0": "                  GNU LIBRARY GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n",
    "LGPL-2.1": "                  GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 2.1, February 1999\n",
    "LGPL-3.0": "                   GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n incorporates the terms of version 3 of the GNU General Public License",
    "MPL-1.1": "                          MOZILLA PUBLIC LICENSE\n                                Version 1.1\n",
    "MPL-2.0": "Mozilla Public License Version 2.0\n==================================\n\n1. Definitions",
    "Apache-2.0": "\n                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n",
    "MIT": "Copyright (c) 2020 Some One\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal",
    "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n1. x",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n3. Neither the\nname of the holder nor",
    "GPL-2.0 ": "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation; either version 2 of the License, or\n# (at your option) any later version.\n#\n# This program is distributed\nimport x",
    "GPL-2.0  ": "GNU General Public License, version 2",
    "CC0-1.0": "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n    CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM",
    "EPL-2.0": "Eclipse Public License - v 2.0\n\nTHE ACCOMPANYING PROGRAM",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided",
    "0BSD": "// SPDX-License-Identifier: 0BSD\nPermission is hereby granted, free of charge, to any person obtaining a copy",
}


def test_versions_of_licenses_are_told_apart(spark):
    files = spark.createDataFrame([(name, text) for name, text in PUBLISHED.items()], "path string, text string")
    found = {r["path"]: r["license"] for r in licenses.stated_licenses(files).collect()}
    assert found == {name: name.strip() for name in PUBLISHED}
    plain = spark.createDataFrame([("a", "the public may use this road"), ("b", "a licence to be silly"), ("c", "GNU General Public License, version 9")], "path string, text string")
    assert licenses.stated_licenses(plain).collect() == []

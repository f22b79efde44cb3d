"""Name the licence of each file by its notices, or by the nearest directory that has a licence file.

Notices are compared with templates by the cosine of their TF-IDF vectors.
A notice is a line, or a sentence or title that may run over several lines,
so the width to which a header is wrapped doesn't matter.  An SPDX identifier
names the licence itself and needs no comparison.
A file without a recognised notice takes the licence of the nearest ancestor
directory in which a licence file names one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.storage import cut_lineage


def _gnu(work: str, licence: str, version: str) -> str:
    return (f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {licence} as published by "
            f"the Free Software Foundation; either version {version} of the License, or (at your option) any later version.")


_GPL, _LGPL, _AGPL = (f"{kind}General Public License" for kind in ("", "Lesser ", "Affero "))
#: Licence names and notices by which files state them: short notices, sentences of the usual headers, and titles of the licences.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("GPL-1.0", _gnu("program", _GPL, "1")),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", _gnu("program", _GPL, "2")),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", _gnu("program", _GPL, "3")),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "GPL v2"), ("GPL-2.0", "GPLv2"), ("GPL-3.0", "GPL v3"), ("GPL-3.0", "GPLv3"),
    ("LGPL-2.0", _gnu("library", "Library General Public License", "2")),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-2.1", _gnu("library", _LGPL, "2.1")),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", _gnu("library", _LGPL, "3")),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("AGPL-3.0", _gnu("program", _AGPL, "3")),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
)
#: Text with one of these words may be a notice.  The words may stand on two lines, with a comment's marks between them.
CUES = r"(?i)licen[sc]e|copyright|permission\W+is\W+hereby|redistribution\W+and\W+use|free\W+software|\bgpl\s?v?[0-9]"
#: An identifier or expression of identifiers, and endings that leave the licence the same.
SPDX = r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9(][A-Za-z0-9.+() -]*[A-Za-z0-9.+)])"
SPDX_ENDING = r"(-only|-or-later|\+)$"
#: Two BSD licences begin alike.  The one of three clauses goes on after the second with the third.
BSD_SECOND, BSD_THIRD = r"(?i)redistributions\W+in\W+binary\W+form", r"(?i)neither\W+the\W+name"
#: No sentence runs over a line without a letter or digit, or one that names a copyright's holder.
BREAK = r"(?i)^[^\p{L}\p{N}]*($|spdx-|\(c\)|\u00a9|copyright\b.*(\(c\)|\u00a9|[12][0-9]{3}))"
#: Where one sentence ends and the next begins, or a list.
SENTENCE_END = r"(?<=[.:])\W+(?=\p{Lu})|(?<=:)\W+(?=[0-9]+[.)])"
#: Names of files that speak for their directory.
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)([.-][^/]*)?$"


def _words(text: Column | str) -> Column:
    """Words, numbers and versions in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z]+|[0-9]+(?:\.[0-9]+)*"), F.lit(0))


def _terms(text: Column | str) -> Column:
    """Words, and each pair of neighbours, so that order counts."""
    words = _words(text)
    # The last word has no neighbour; pairing it with null drops it.
    pairs = F.arrays_zip(words.alias("a"), F.slice(words, 2, 2**31 - 1).alias("b"))
    return F.concat(words, F.transform(F.filter(pairs, lambda p: p["b"].isNotNull()), lambda p: F.concat_ws(" ", p["a"], p["b"])))


def _notices(files: DataFrame, file: str, text: str) -> DataFrame:
    """(file, line, part, words) of each line and sentence with a cue.

    A sentence has the line at which its paragraph begins, and its number
    there from 1; a line has part 0.
    """
    lines = files.filter(F.col(text).rlike(CUES)).select(F.col(file).alias("file"), F.split(text, r"\R").alias("lines"))
    ends = F.filter(F.sequence(F.lit(0), F.size("lines")), lambda i: F.coalesce(F.get("lines", i).rlike(BREAK), F.lit(True)))
    paragraph = F.transform("ends", lambda end, k: F.struct(F.coalesce(F.get("ends", k - 1) + 1, F.lit(0)).alias("line"), end.alias("end")))
    whole = F.array_join(F.slice("lines", F.col("span.line") + 1, F.col("span.end") - F.col("span.line")), "\n")
    sentences = (lines.withColumn("ends", ends).select("file", "lines", F.explode(paragraph).alias("span"))
                 .select("file", "span.line", whole.alias("whole")).filter(F.col("whole").rlike(CUES))
                 .select("file", "line", F.posexplode(F.split("whole", SENTENCE_END)).alias("part", "notice")).withColumn("part", F.col("part") + 1))
    single = lines.select("file", F.posexplode("lines").alias("line", "notice")).select("file", "line", F.lit(0).alias("part"), "notice")
    return single.union(sentences).filter(F.col("notice").rlike(CUES)).select("file", "line", "part", F.array_join(_words("notice"), " ").alias("words"))


def notice_matches(files: DataFrame, file: str, text: str, templates: tuple[tuple[str, str], ...] = TEMPLATES, threshold: float = 0.6) -> DataFrame:
    """(file, line, part, licence, cosine): the nearest template of each notice that reaches the threshold.

    The weights come from how many distinct notices of all files, and of
    the templates, hold a term.  Files are read whole.
    """
    spark = files.sparkSession
    lines = cut_lineage(_notices(files, file, text).withColumn("notice", F.md5("words")))
    # A notice repeated in many files is compared once.
    known = spark.createDataFrame([(k, name, words) for k, (name, words) in enumerate(templates)], "template int, licence string, words string").withColumn("notice", F.md5("words"))
    distinct = lines.select(F.lit(None).cast("int").alias("template"), "notice", "words").distinct().union(known.select("template", "notice", "words"))
    terms = distinct.select("template", "notice", F.explode(_terms("words")).alias("term")).groupBy("template", "notice", "term").agg(F.count("*").alias("tf"))
    total = F.broadcast(distinct.agg(F.count("*").alias("total")))
    common = terms.groupBy("term").agg(F.count("*").alias("df")).crossJoin(total).select("term", F.log((F.col("total") + 1) / F.col("df")).alias("idf"))
    weighed = terms.join(common, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    norms = weighed.groupBy("template", "notice").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    # There are as many template rows as terms in the templates, which are an argument.
    given = F.broadcast(weighed.filter("template is not null").select(F.col("template").alias("to"), "term", F.col("weight").alias("theirs")))
    dots = weighed.filter("template is null").join(given, "term").groupBy("notice", "to").agg(F.sum(F.col("weight") * F.col("theirs")).alias("dot"))
    cosine = (dots.join(norms.filter("template is null").select("notice", "norm"), "notice")
              .join(F.broadcast(norms.filter("template is not null").select(F.col("template").alias("to"), F.col("norm").alias("other"))), "to")
              .join(F.broadcast(known.select(F.col("template").alias("to"), "licence")), "to")
              .select("notice", "licence", (F.col("dot") / (F.col("norm") * F.col("other"))).alias("cosine")))
    best = (cosine.groupBy("notice").agg(F.max(F.struct(F.round("cosine", 6).alias("cosine"), "licence")).alias("best"))
            .filter(F.col("best.cosine") >= threshold))
    return lines.join(best, "notice").select("file", "line", "part", "best.licence", "best.cosine")


def file_licences(files: DataFrame, path: str = "path", text: str = "text", **options) -> DataFrame:
    """(path, licence, how, from_path, cosine) of each file with a path.

    ``how`` is ``notice`` (the file's best notice), ``inherited`` (the nearest
    ancestor directory's licence file; ``from_path`` names it) or ``none``.
    An SPDX identifier counts before all other notices, with cosine 1.
    Equal cosines go to the earlier line, equal directories to the first file
    name.  Null and empty texts have no notice.  Rows that share a path are one file.
    """
    named = files.filter(F.col(path).isNotNull()).select(F.col(path).alias("file"), F.col(text).alias("words"))
    said = F.regexp_extract("words", SPDX, 1)
    identified = named.filter(F.col("words").rlike(SPDX)).select(
        "file", F.lit(-1).alias("line"), F.lit(0).alias("part"), F.regexp_replace(said, SPDX_ENDING, "").alias("licence"), F.lit(2.0).alias("cosine"))
    short_bsd = named.filter(F.col("words").rlike(BSD_SECOND) & ~F.col("words").rlike(BSD_THIRD)).select("file", F.lit(True).alias("two")).distinct()
    best = F.max(F.struct("cosine", (-F.col("line")).alias("early"), (-F.col("part")).alias("first"), "licence")).alias("best")
    own = cut_lineage(notice_matches(named, "file", "words", **options).union(identified).groupBy("file").agg(best)
                      .join(short_bsd, "file", "left")
                      .select("file", F.when(F.col("two") & (F.col("best.licence") == "BSD-3-Clause"), "BSD-2-Clause").otherwise(F.col("best.licence")).alias("licence"),
                              F.least("best.cosine", F.lit(1.0)).alias("cosine")))
    folder = F.regexp_replace("file", "/?[^/]*$", "")
    speaking = (own.filter(F.col("file").rlike(LICENCE_FILE)).withColumn("folder", folder)
                .groupBy("folder").agg(F.min(F.struct("file", "licence", "cosine")).alias("given")))
    rest = named.select("file").distinct().join(own.select("file"), "file", "left_anti")
    # Folders, not files, look for their ancestors, so a folder of many files asks once.
    steps = F.split("folder", "/")
    above = (rest.select(folder.alias("folder")).distinct()
             .select(F.col("folder").alias("asks"), F.explode(F.sequence(F.lit(0), F.size(steps))).alias("depth"), steps.alias("steps"))
             .select("asks", "depth", F.array_join(F.slice("steps", F.lit(1), F.col("depth")), "/").alias("folder")))
    nearest = (above.join(speaking, "folder").groupBy("asks").agg(F.max(F.struct("depth", "given")).alias("found")).select("asks", "found.given"))
    inherited = rest.withColumn("asks", folder).join(nearest, "asks", "left").select(
        "file", "given.licence", F.when(F.col("given").isNull(), "none").otherwise("inherited").alias("how"), F.col("given.file").alias("from_path"), "given.cosine")
    stated = own.select("file", "licence", F.lit("notice").alias("how"), F.col("file").alias("from_path"), "cosine")
    return stated.union(inherited).withColumnRenamed("file", path)

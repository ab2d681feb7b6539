"""Find the licence of every file from its own text or its directory.

A file states its licence in the comment block at its start, in single lines,
or, if it is a licence file, in its whole text.  These statements and full
licence texts, notices and usual wordings become TF-IDF vectors, and a
statement has the licence of the template with the largest cosine.  A file
without a statement of its own takes the licence of the nearest directory above
it that holds a licence file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoweave.llm.storage import broadcast_if_small, checkpointed, written

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution. {more}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS
IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY,
OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from
this software without specific prior written permission. """
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the
Free Software Foundation, either version {version} of the License, or (at your option) any later version. This program is distributed in the hope
that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
GNU {kind} Public License for more details. You should have received a copy of the GNU {kind} Public License along with this program."""

#: Full licence texts, notices and titles, by SPDX identifier.
TEXTS = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the
"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""),
    ("BSD-2-Clause", _BSD.format(more="")),
    ("BSD-3-Clause", _BSD.format(more=_THIRD)),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the
above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You
may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the
License for the specific language governing permissions and limitations under the License."""),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    *[(f"{name}-{version}.0", _GNU.format(kind=kind, version=version)) for name, kind in (("GPL", "General"), ("LGPL", "Lesser General"), ("AGPL", "Affero General")) for version in (2, 3)],
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc."),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc."),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
]
#: Usual wordings of licence statements in one line, by SPDX identifier.
TEMPLATES = [
    *TEXTS,
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("MPL-2.0", "This source code is subject to the terms of the Mozilla Public License, version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Released into the public domain under CC0 1.0 license"),
    ("LicenseRef-Proprietary", "All rights reserved"),
]
#: Wordings that come with most licences decide only where nothing else does.
WEAK = ["LicenseRef-Proprietary"]
#: Every file that states a licence holds one of these.
SPEAKS = "(?i)licen[cs]e|copyright|all rights reserved|permission is hereby granted|public domain"
LICENCE_FILE = "(?i)^(licen[cs]es?|copying|unlicense)([.-][^/]*)?$"
#: Lines of a comment block, and the marks that begin them.
COMMENT = r"^\s*(#|//|/?\*|--|;|%|<!--|$)"
#: Least cosine at which a statement counts as a template's wording.
THRESHOLD = 0.6


def _words(text: Column) -> Column:
    """Words in lower case; hyphens and dots stay inside names and versions."""
    return F.filter(F.split(F.regexp_replace(F.lower(text), r"[.,;:]+(\s|$)", " "), r"[^\p{L}\p{N}.-]+"), lambda x: x != "")


def _directory(path: Column) -> Column:
    """The directory of a path, with its slash; empty at the top."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def _statements(name: Column, text: Column) -> Column:
    """What a file may say of its licence, as an array of ``line, statement``; line 0 is more than one line."""
    lines = F.split(text, "\n")
    single = F.filter(F.transform(lines, lambda x, k: F.struct((k + 1).alias("line"), F.trim(x).alias("statement"))), lambda x: x["statement"].rlike(SPEAKS))
    code = F.array_position(F.transform(lines, lambda x: ~x.rlike(COMMENT)), True)
    header = F.slice(lines, F.lit(1), F.when(code == 0, F.size(lines)).otherwise(code - 1).cast("int"))
    filled = F.filter(lines, lambda x: F.trim(x) != "")
    more = F.when(name.rlike(LICENCE_FILE), F.array(text, F.array_join(F.slice(filled, 1, 4), " "))).otherwise(F.array(F.array_join(header, " ")))
    whole = F.transform(F.filter(more, lambda x: x.rlike(SPEAKS)), lambda x: F.struct(F.lit(0).alias("line"), x.alias("statement")))
    return F.concat(whole, single)


def match_statements(statements: DataFrame, templates: Sequence[tuple[str, str]]) -> DataFrame:
    """The best template for each distinct ``statement``: ``(statement, licence, cosine)``."""
    spark = statements.sparkSession
    # As many rows as the templates have words.
    given = spark.createDataFrame([(k, name, text) for k, (name, text) in enumerate(templates)], "template int, licence string, text string")
    given = given.select("template", "licence", F.explode(_words(F.col("text"))).alias("word")).groupBy("template", "licence", "word").agg(F.count("*").alias("tf"))
    given = checkpointed(given)
    words = checkpointed(statements.select("statement", F.explode(_words(F.col("statement"))).alias("word")).groupBy("statement", "word").agg(F.count("*").alias("tf")))
    n = statements.count() + len(templates)
    seen = words.join(F.broadcast(given.select("word").distinct()), "word").select("word").unionByName(given.select("word"))
    idf = F.log(F.lit(n + 1) / (F.col("df") + 1)) + 1
    rarity = checkpointed(seen.groupBy("word").agg(F.count("*").alias("df")).select("word", idf.alias("idf")))
    given = given.join(rarity, "word").withColumn("weight", F.col("tf") * F.col("idf"))
    lengths = given.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    given = given.join(lengths, "template").groupBy("word").agg(
        F.first("idf").alias("idf"), F.collect_list(F.struct("template", "licence", (F.col("weight") / F.col("length")).alias("share"))).alias("uses")
    )
    weighed = words.join(F.broadcast(given), "word", "left")
    # A word that no template has counts as seen once.
    weight = F.col("tf") * F.coalesce("idf", F.log(F.lit((n + 1) / 2)) + 1)
    weighed = weighed.withColumn("weight", weight)
    lengths = weighed.groupBy("statement").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    products = weighed.select("statement", "weight", F.explode("uses").alias("use")).groupBy("statement", "use.template", "use.licence").agg(F.sum(F.col("weight") * F.col("use.share")).alias("product"))
    best = products.groupBy("statement").agg(F.max(F.struct("product", -F.col("template"), "licence")).alias("best"))
    return best.join(lengths, "statement").select("statement", F.col("best.licence").alias("licence"), (F.col("best.product") / F.col("length")).alias("cosine"))


def file_licences(files: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """The licence of every distinct path of ``files(path, text)``.

    Returns ``path``; ``licence``; ``cosine``, how close the deciding statement
    is to its template; ``found_in``, ``file`` or ``directory``; ``directory``,
    where an inherited licence comes from.  All but the path are null if no
    licence was found.

    A file with several statements has the licence of the closest one, then of
    the first, but one of ``WEAK`` only without any other; a directory with several licence files that of the closest, then
    of the first by path.  A null path is a file of its own without a directory
    to inherit from, null and empty texts hold no statement, rows with the same
    path are read as parts of one file, and other columns are ignored.
    """
    files = files.select(F.col("path").cast("string").alias("path"), F.col("text").cast("string").alias("text"))
    name = F.regexp_extract(F.coalesce("path", F.lit("")), "(?s)[^/]*$", 0)
    told = files.where(F.col("text").rlike(SPEAKS)).select("path", F.inline(_statements(name, F.col("text"))))
    told = written(told, "statements")
    # Common wordings occur in very many files; each is matched once.
    matched = checkpointed(match_statements(told.select("statement").distinct(), templates).where(F.col("cosine") >= threshold))
    own = told.join(broadcast_if_small(matched), "statement").groupBy("path").agg(F.max(F.struct(~F.col("licence").isin(WEAK), "cosine", -F.col("line"), "licence")).alias("own"))
    own = checkpointed(own.select("path", "own.licence", "own.cosine"))

    given = own.where(name.rlike(LICENCE_FILE)).select(_directory(F.col("path")).alias("above"), "path", "licence", "cosine")
    given = given.groupBy("above").agg(F.min(F.struct(F.col("licence").isin(WEAK).alias("weak"), (-F.col("cosine")).alias("less"), "path", "licence")).alias("given"))
    given = given.select("above", F.col("given.licence").alias("given"), (-F.col("given.less")).alias("near"))

    # Files of one directory inherit alike, so directories are resolved first.
    paths = files.select("path").distinct()
    directories = paths.where("path is not null").select(_directory(F.col("path")).alias("directory")).distinct()
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps) - 1), lambda k: F.concat(F.array_join(F.slice(steps, F.lit(1), k), "/"), F.when(k > 0, "/").otherwise("")))
    climbed = directories.select("directory", F.explode(F.array_distinct(above)).alias("above")).join(broadcast_if_small(checkpointed(given)), "above")
    nearest = climbed.groupBy("directory").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "given", "near")).alias("from"))
    inherited = broadcast_if_small(checkpointed(nearest.select("directory", "from.above", "from.given", "from.near")))

    rows = paths.join(own, paths["path"].eqNullSafe(own["path"]), "left").select(paths["path"], "licence", "cosine", _directory(paths["path"]).alias("directory"))
    rows = rows.join(inherited, "directory", "left")
    has_own = F.col("licence").isNotNull()
    return rows.select(
        "path",
        F.coalesce("licence", "given").alias("licence"),
        F.coalesce("cosine", "near").alias("cosine"),
        F.when(has_own, "file").when(F.col("given").isNotNull(), "directory").alias("found_in"),
        F.when(~has_own, F.col("above")).alias("directory"),
    )

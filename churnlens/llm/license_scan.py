"""Licence scan: which licence each file of a source tree is under.

Licences are recognized by the cosine of TF-IDF vectors: lines of a file are
compared with one-line notices; the whole file, each of its comments and each of
its paragraphs with full licence texts and standard file headers. An SPDX tag
names the licence itself. A file without a licence of its own takes that of the
nearest folder above it that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import cache, reduce
from importlib.resources import files as package_files

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SIMILARITY = 0.7

# Notices as they stand in file headers and licence files: licence id, text.
NOTICES = (
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."),
)

_GNU_GRANT = ("This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published "
              "by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
_GNU_REST = (" This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty "
             "of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You should have received "
             "a copy of the GNU {name} along with this {work}; if not, ")
_GNU_SOURCES = ("see <https://www.gnu.org/licenses/>.",
                "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.")
_GNU = (("AGPL-3.0", "Affero General Public License", "3", "program"), ("GPL-2.0", "General Public License", "2", "program"),
        ("GPL-3.0", "General Public License", "3", "program"), ("LGPL-2.1", "Lesser General Public License", "2.1", "library"),
        ("LGPL-3.0", "Lesser General Public License", "3", "library"))

# Standard file headers: licence id, text. The GNU ones also count by their first paragraph, which names the version.
HEADERS = (
    *((license, (_GNU_GRANT + rest).format(name=name, version=version, work=work))
      for license, name, version, work in _GNU for rest in ("", *(_GNU_REST + source for source in _GNU_SOURCES))),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
                   "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
                   "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
                   "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
                   "governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
)

_SPDX_TAG = r"SPDX-License-Identifier:[ \t]*(\(?[A-Za-z0-9.+-]+\)?(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(?[A-Za-z0-9.+-]+\)?)*)"
# Comments in common languages; the possessive group keeps long runs of comment lines off the stack.
_COMMENT = r'(?ms)/\*.*?\*/|<!--.*?-->|""".*?"""|(?:^[ \t]*(?:#|//|--|;|%|dnl )[^\n]*+\n?)++'
# What every licence text and header says; a passage without it, such as a mere disclaimer, grants nothing.
_GRANT = r"(?i)licen[cs]|permission|permitted|redistribut"
_BETWEEN_PARAGRAPHS = r"\n[^a-zA-Z0-9\n]*(?=\n)"
_LICENCE_FILE = r"(?i)^(un)?(licen[cs]e|copying|notice)([-_.].*)?$"
_TERM = r"[a-z0-9]+"
_WHOLE_FILE = -1  # number of the passage that is the whole text of a file


@cache
def full_texts() -> tuple[tuple[str, str], ...]:
    """The full licence texts that come with the library: licence id, text."""
    folder = package_files("churnlens.llm") / "licenses"
    return tuple(sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt")))


def _weights(templates: tuple[tuple[str, str], ...]) -> tuple[dict[str, float], list[dict[str, float]], float]:
    """Inverse document frequency of the templates' terms, each template's unit vector, and the weight of other terms.

    A term found n times counts 1 + ln n, so that common words do not outweigh the others in long texts.
    """
    counts = [Counter(re.findall(_TERM, text.lower())) for _, text in templates]
    found = Counter(t for c in counts for t in c)
    idf = {t: 1 + math.log((1 + len(counts)) / (1 + n)) for t, n in found.items()}
    vectors = []
    for count in counts:
        vector = {t: (1 + math.log(n)) * idf[t] for t, n in count.items()}
        norm = math.sqrt(sum(w * w for w in vector.values()))
        vectors.append({t: w / norm for t, w in vector.items()})
    return idf, vectors, 1 + math.log(1 + len(counts))


def _telling_terms(vectors: list[dict[str, float]], least: float) -> list[str]:
    """Terms of which a line needs at least one to be similar enough to any notice.

    Without a notice's heaviest terms, what is left of its vector is shorter than
    the least similarity, so no line made of the rest can reach it.
    """
    telling = set()
    for vector in vectors:
        rest = 1.0
        for term, weight in sorted(vector.items(), key=lambda x: (-x[1], -len(x[0]), x[0])):  # long words are rarer in prose
            if rest < least ** 2:
                break
            telling.add(term)
            rest -= weight ** 2
    return sorted(telling)


def _may_reach(terms: Column, vectors: list[dict[str, float]], least: float) -> Column:
    """Whether a line with these terms can be similar enough to any notice.

    However often a line repeats its terms, its cosine to a notice is at most
    the length of the part of the notice's vector that the line shares.
    """
    squares = F.array(*[F.create_map(*[F.lit(x) for t, w in v.items() for x in (t, w * w)]) for v in vectors])
    shared = lambda notice: F.aggregate(terms, F.lit(0.0), lambda total, t: total + F.coalesce(notice[t], F.lit(0.0)))
    return F.exists(squares, lambda notice: shared(notice) >= least ** 2 - 1e-6)


def _shares_enough(terms: Column, idf: dict[str, float], vectors: list[dict[str, float]], least: float) -> Column:
    """Whether a text with these terms can be similar enough to any of many long templates.

    As `_may_reach`, but by counting: of a template's rarer terms, a text needs at
    least as many as the heaviest ones that, with all its common terms, reach the least similarity.
    """
    common = 1 + math.log(1.25)  # the weight of terms in about four of five templates
    enough = []
    for vector in vectors:
        rare = sorted((t for t in vector if idf[t] > common), key=lambda t: -vector[t])
        missing, needed = least ** 2 - 1e-6 - sum(w * w for t, w in vector.items() if idf[t] <= common), 0
        while missing > 0 and needed < len(rare):
            missing -= vector[rare[needed]] ** 2
            needed += 1
        enough.append(F.size(F.array_intersect(F.array(*[F.lit(t) for t in rare]), terms)) >= needed)
    return reduce(Column.__or__, enough)


def _most_similar(passages: DataFrame, templates: tuple[tuple[str, str], ...], least: float) -> DataFrame:
    """Templates' licences that passages (`path`, `passage`, `words`) are similar enough to.

    Returns `path`, `passage`, `template` (its number), `license` and `similarity`.
    """
    idf, vectors, other = _weights(templates)
    terms = passages.sparkSession.createDataFrame(
        pa.table({"term": list(idf), "idf": list(idf.values()), "shares": [[v.get(t, 0.0) for v in vectors] for t in idf]}))
    words = passages.select("path", "passage", F.explode(F.regexp_extract_all(F.lower("words"), F.lit(f"({_TERM})"))).alias("term"))
    counted = words.groupBy("path", "passage", "term").agg(F.count(F.lit(1)).alias("n"))
    weighed = counted.join(F.broadcast(terms), "term", "left").withColumn("w", (1 + F.log("n")) * F.coalesce("idf", F.lit(other)))
    compared = weighed.groupBy("path", "passage").agg(
        F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"),
        F.array(*[F.coalesce(F.sum(F.col("w") * F.col("shares")[i]), F.lit(0.0)) for i in range(len(vectors))]).alias("dots"))
    return (compared.select("path", "passage", "norm", F.posexplode("dots").alias("template", "dot"))
            .select("path", "passage", "template", F.array(*[F.lit(name) for name, _ in templates])[F.col("template")].alias("license"),
                    F.round(F.col("dot") / F.col("norm"), 6).alias("similarity"))
            .filter(F.col("similarity") >= least))


def _notice_lines(files: DataFrame, notices: tuple[tuple[str, str], ...], least: float) -> DataFrame:
    """The lines that may be similar enough to a notice."""
    idf, vectors, _ = _weights(notices)
    telling = rf"(?i)\b({'|'.join(_telling_terms(vectors, least))})\b"
    known = F.array(*[F.lit(t) for t in idf])
    # A line made at the explosion keeps its terms as a column, so they are extracted once.
    candidates = F.transform(F.filter(F.split("text", "\n"), lambda line: line.rlike(telling)), lambda line: F.struct(
        line.alias("words"), F.array_intersect(F.regexp_extract_all(F.lower(line), F.lit(f"({_TERM})")), known).alias("known")))
    return files.filter(F.col("text").rlike(telling)).select("path", F.posexplode(candidates).alias("passage", "c")).filter(
        _may_reach(F.col("c.known"), vectors, least)).select("path", "passage", "c.words")


def _licence_passages(files: DataFrame, texts: tuple[tuple[str, str], ...], least: float) -> DataFrame:
    """The whole files, comments and paragraphs that grant something and may be similar enough to a licence text or header."""
    idf, vectors, _ = _weights(texts)
    known = F.array(*[F.lit(t) for t in idf])
    passages = F.array_distinct(F.concat(F.array("text"), F.regexp_extract_all("text", F.lit(_COMMENT), F.lit(0)),
                                         F.split("text", _BETWEEN_PARAGRAPHS)))
    # Inside the lambda the terms are a variable, so they are extracted once for all templates.
    similar = lambda text: F.exists(F.array(F.array_intersect(F.split(F.lower(text), "[^a-z0-9]+"), known)),
                                    lambda terms: _shares_enough(terms, idf, vectors, least))
    candidates = F.filter(passages, lambda text: text.rlike(_GRANT) & similar(text))
    return files.filter(F.col("text").rlike(_GRANT)).select("path", "text", F.posexplode(candidates).alias("passage", "words")).select(
        "path", F.when(F.col("words") == F.col("text"), F.lit(_WHOLE_FILE)).otherwise(F.col("passage")).alias("passage"), "words")


def _tagged(files: DataFrame) -> DataFrame:
    """Licences that files name in an SPDX tag, without the suffixes that tell whether later versions may be used."""
    tag = F.regexp_replace(F.regexp_extract("text", _SPDX_TAG, 1), r"-only\b|-or-later\b|\+", "")
    return files.filter(F.col("text").contains("SPDX-License-Identifier:")).select(
        "path", tag.alias("license"), F.lit(1.0).alias("similarity")).filter("license <> ''")


def find_notices(files: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES,
                 least_similarity: float = LEAST_SIMILARITY, texts: tuple[tuple[str, str], ...] | None = None) -> DataFrame:
    """The licence that each file states itself, if any: `path`, `license`, `similarity`, `is_text`.

    All of `text` is looked at, for one-line notices as well as for licence texts
    and headers (`texts`, by default all that the library has). The most similar
    counts, and of equally similar ones the first by name. Null and empty texts have none.
    A file `is_text` if all of it is similar enough to a licence text, however long.
    """
    n_texts = len(full_texts() if texts is None else texts)
    texts = full_texts() + HEADERS if texts is None else texts
    is_text = (F.col("passage") == _WHOLE_FILE) & (F.col("template") < n_texts)
    found = (_most_similar(_notice_lines(files, notices, least_similarity), notices, least_similarity).withColumn("is_text", F.lit(False))
             .unionByName(_most_similar(_licence_passages(files, texts, least_similarity), texts, least_similarity).withColumn("is_text", is_text))
             .drop("passage", "template").unionByName(_tagged(files).withColumn("is_text", F.lit(False))))
    return (found.groupBy("path").agg(F.min(F.struct(-F.col("similarity"), "license")).alias("best"), F.bool_or("is_text").alias("is_text"))
            .select("path", "best.license", (-F.col("best.col1")).alias("similarity"), "is_text"))


def _folder(path) -> F.Column:
    """The folder part of a path, '' at the top."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def scan_licenses(files: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES,
                  least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """The licence of every file (`path`, `text`): the one it states, or that of the nearest folder above.

    Returns `path`, `license`, `similarity` (to its own notice) and
    `inherited_from`, the folder whose licence file decides; all null where
    neither exists. Licence files are those named so and those that are a licence
    text; a folder with several takes the most similar. Repeated paths count as one file; rows without a path are left out.
    """
    own = find_notices(files.filter("path is not null"), notices, least_similarity)
    named = own.filter(F.regexp_extract("path", r"([^/]*)$", 1).rlike(_LICENCE_FILE) | F.col("is_text"))
    own = own.drop("is_text")
    folders = named.groupBy(_folder("path").alias("folder")).agg(F.min(F.struct(-F.col("similarity"), "license")).alias("best")).select(
        "folder", F.col("best.license").alias("folder_license"))
    paths = files.filter("path is not null").select("path").distinct()
    # Folders repeat over their files, so each distinct one looks for its ancestors once.
    parts = F.split("own_folder", "/")
    above = paths.select(_folder("path").alias("own_folder")).distinct().select("own_folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))).alias("folder"))
    nearest = (above.join(folders, "folder").groupBy("own_folder")
               .agg(F.max_by(F.struct("folder", "folder_license"), F.length("folder")).alias("nearest")))
    return (paths.join(own, "path", "left").withColumn("own_folder", _folder("path")).join(nearest, "own_folder", "left")
            .select("path", F.coalesce("license", "nearest.folder_license").alias("license"), "similarity",
                    F.when(F.col("license").isNull(), F.col("nearest.folder")).alias("inherited_from")))

"""Licences of the files of a source tree: found in their text, or inherited from a directory.

Every passage of a file is compared with licence notices of its length by the cosine of
TF-IDF vectors, whose document frequencies come from all files. A licence file is also
compared as a whole with the full licence texts.

A file without a notice of its own takes the licence file of its nearest ancestor
directory, by joins on the distinct directories. A licence file that is not recognised
gives the licence 'unknown', as what lies below it is not under the terms farther up.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from importlib import resources

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import map_rows, raw_text, staged

# Notices as projects usually write them, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD 3-Clause license",
    "CC-BY-4.0": "This work is licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
# The paragraphs that licences tell authors to put at the top of their files.
_GNU = (
    "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by the "
    "Free Software Foundation; either version {2} of the License, or (at your option) any later version. This {0} is distributed "
    "in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS "
    "FOR A PARTICULAR PURPOSE. See the GNU {1} for more details."
)
HEADERS = {
    "AGPL-3.0": _GNU.format("program", "Affero General Public License", "3"),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
        'law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES '
        "OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License."
    ),
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "GPL-2.0": _GNU.format("program", "General Public License", "2"),
    "GPL-3.0": _GNU.format("program", "General Public License", "3"),
    "LGPL-2.1": _GNU.format("library", "Lesser General Public License", "2.1"),
    "LGPL-3.0": _GNU.format("library", "Lesser General Public License", "3"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
}
UNKNOWN = "unknown"
# Names such as LICENSE, LICENCE.rst, LICENSE-MIT or COPYING.LESSER, but not those of code and settings.
LICENCE_FILE = regex.compile(
    r"(?:un)?(?:licen[cs]es?|copying)(?:[-_.](?!(?:.*\.)?(?:py|js|ts|go|rs|c|h|cc|cpp|hpp|cs|java|rb|php|sh|json|ya?ml|toml|xml|ini)$).+)?", regex.IGNORECASE
)
MIN_COSINE = 0.8

_TERM = regex.compile(rb"[a-z0-9]+(?:\.[0-9]+)*")


def terms_of(text: bytes) -> list[bytes]:
    return _TERM.findall(text.lower())


def full_texts() -> dict[str, str]:
    """Whole licences by SPDX identifier."""
    found = resources.files("quarry.llm").joinpath("licence_texts").iterdir()
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in found if f.name.endswith(".txt")}


class _Template:
    """A notice as a unit vector of TF-IDF weights by term number."""

    def __init__(self, licence: str, terms: list[bytes], numbers: Mapping[bytes, int], rarity: np.ndarray, min_cosine: float) -> None:
        self.licence, self.length = licence, len(terms)
        times = np.bincount([numbers[t] for t in terms], minlength=len(rarity))
        self.weights = times * rarity / np.linalg.norm(times * rarity)
        # No text without any of these terms can be close enough; the rarest ones rule out the most texts.
        self.needed: set[bytes] = set()
        left = 1.0
        for term in sorted(set(terms), key=lambda t: (-rarity[numbers[t]], t)):
            if math.sqrt(max(left, 0.0)) < min_cosine:
                break
            self.needed.add(term)
            left -= self.weights[numbers[term]] ** 2


class NoticeMatcher:
    """Compares passages of texts with notices by the cosine of their TF-IDF vectors."""

    def __init__(
        self, notices: Iterable[tuple[str, str]], texts: Iterable[tuple[str, str]], held: Mapping[bytes, int], files: int, min_cosine: float
    ) -> None:
        whole = [(name, terms_of(text.encode())) for name, text in texts]
        # Full licences are also looked for inside other files, as authors paste them there.
        passages = [(name, terms_of(text.encode())) for name, text in notices] + whole
        split = passages + whole
        self._numbers = {t: i for i, t in enumerate(sorted({t for _, terms in split for t in terms}))}
        # The last place stands for all terms that no notice has.
        self._rarity = 1 + np.log((1 + files) / (1 + np.array([*(held.get(t, 0) for t in self._numbers), 0])))
        self._least = min_cosine
        templates = [_Template(name, terms, self._numbers, self._rarity, min_cosine) for name, terms in split]
        self._templates, self._whole = templates[: len(passages)], templates[len(passages) :]
        self._needed = set().union(*(t.needed for t in self._templates))

    def best(self, text: bytes) -> tuple[str | None, float]:
        """The notice closest to a passage of as many terms, across line breaks, and its cosine."""
        terms = terms_of(text)
        if self._needed.isdisjoint(terms):
            return None, 0.0
        present, other = set(terms), {}
        known = len(self._numbers)
        numbers = [self._numbers[t] if t in self._numbers else known + other.setdefault(t, len(other)) for t in terms]
        places = np.minimum(numbers, known)
        found, held = (None, 0.0), np.unique(places)
        for template in self._templates:
            # Even a passage of nothing but shared terms can't be closer than the notice's weight on them.
            if not template.needed.isdisjoint(present) and np.linalg.norm(template.weights[held]) >= self._least - 1e-9:
                cosine = self._closest(template, numbers, places)
                if cosine >= self._least and (cosine, template.licence) > (found[1], found[0] or ""):
                    found = (template.licence, cosine)
        return found

    def best_whole(self, text: bytes) -> tuple[str | None, float]:
        """The closest of the full licences to all of a text and of the notices to a passage of it."""
        times = Counter(terms_of(text))
        weights = np.zeros(len(self._rarity))
        square = 0.0
        for term, n in times.items():
            at = self._numbers.get(term, len(self._numbers))
            square += (n * self._rarity[at]) ** 2
            if at < len(self._numbers):
                weights[at] = n * self._rarity[at]
        cosine, licence = max(((float(t.weights @ weights) / math.sqrt(square or 1.0), t.licence) for t in self._whole), default=(0.0, None))
        notice = self.best(text)
        return (licence, min(round(cosine, 9), 1.0)) if cosine >= max(self._least, notice[1]) else notice

    def _closest(self, template: _Template, numbers: list[int], places: np.ndarray) -> float:
        """The highest cosine of any passage, or one below the least that counts.

        Repeated terms only lengthen a passage's vector, so the length without repeats gives
        an upper bound; passages above it are followed term by term.
        """
        rarity = self._rarity[places]
        size = min(template.length, len(numbers))
        dots, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (template.weights[places] * rarity, rarity**2))
        dots, squares = dots[size:] - dots[:-size], squares[size:] - squares[:-size]
        best, last, counts, square = 0.0, -size, Counter(), 0.0
        for start in np.flatnonzero(dots >= (self._least - 1e-9) * np.sqrt(squares)).tolist():
            if start - last >= size:
                counts, square, last = Counter(), 0.0, start - size
                gone = []
            else:
                gone = range(last, start)
            for i in gone:
                counts[numbers[i]] -= 1
                square -= rarity[i] ** 2 * (2 * counts[numbers[i]] + 1)
            for i in range(last + size, start + size):
                square += rarity[i] ** 2 * (2 * counts[numbers[i]] + 1)
                counts[numbers[i]] += 1
            last = start
            best = max(best, dots[start] / math.sqrt(square))
        return min(round(float(best), 9), 1.0)


def _files_holding(files: DataFrame, terms: set[bytes]) -> dict[bytes, int]:
    """In how many files each of a few terms occurs."""

    def per_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        held = Counter(t for text in batch["text"].to_pylist() for t in terms.intersection(terms_of(text)))
        return pa.record_batch({"term": pa.array(list(held), pa.binary()), "n": pa.array(list(held.values()), pa.int64())})

    counts = map_rows(files.select("text"), per_slice, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {bytes(r.term): r.n for r in counts.collect()}


def scan(
    files: DataFrame, notices: Mapping[str, str] = NOTICES, min_cosine: float = MIN_COSINE,
    id_column: str = "doc_id", path_column: str = "path", text_column: str = "text",
) -> DataFrame:
    """(id, path, licence, cosine, found_in) of every row of ``files``.

    ``found_in`` is the file's own path, or that of the licence file it inherits from;
    licence, cosine and ``found_in`` are null where there is neither. Several licences in
    one directory are one grant, such as 'Apache-2.0 OR MIT', with the path of the file closest to its
    notice, then the last by path. Of several licences in one text the closest counts, then the
    last by name. A null path counts as '' and inherits nothing but from the root; a null text has no
    notice. Repeated rows get equal results, texts of any length are read whole, other columns are
    ignored, and an empty table gives an empty one.
    """
    texts = raw_text(files, id_column, text_column, F.coalesce(F.col(path_column), F.lit("")).alias("path"))
    passages, whole = [*notices.items(), *HEADERS.items()], sorted(full_texts().items())
    terms = {t for _, notice in passages + whole for t in terms_of(notice.encode())}
    matcher = NoticeMatcher(passages, whole, _files_holding(texts, terms), files.count(), min_cosine)

    def per_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        names = [LICENCE_FILE.fullmatch(p.rpartition("/")[2]) is not None for p in batch["path"].to_pylist()]
        found = [matcher.best_whole(t) if whole else matcher.best(t) for t, whole in zip(batch["text"].to_pylist(), names)]
        columns = [batch["id"], batch["path"], pa.array(names), pa.array([n for n, _ in found], pa.string()), pa.array([c if n else None for n, c in found], pa.float64())]
        return pa.record_batch(columns, names=["id", "path", "is_licence_file", "licence", "cosine"])

    schema = "id long, path string, is_licence_file boolean, licence string, cosine double"
    own = staged(map_rows(texts, per_slice, schema).withColumn("folder", F.regexp_extract("path", "^(.*)/", 1)), "licences")
    own = own.withColumn("licence", F.when(F.col("is_licence_file"), F.coalesce("licence", F.lit(UNKNOWN))).otherwise(F.col("licence")))
    own_file = own.where("is_licence_file")
    closest = F.max_by(F.struct("cosine", "path"), F.struct("cosine", "path"))
    granted = own_file.groupBy("folder").agg(F.array_join(F.array_sort(F.collect_set("licence")), " OR ").alias("licence"), closest.alias("closest"))
    granted = granted.select("folder", F.struct("licence", "closest.*").alias("given"))
    parts = F.split("folder", "/")
    above = F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above")
    inherited = (
        own.select("folder").distinct().select("folder", above).distinct()
        .join(granted.withColumnRenamed("folder", "above"), "above")
        .groupBy("folder").agg(F.max_by("given", F.length("above")).alias("given"))
    )
    pick = lambda name, value: F.when(F.col("licence").isNotNull(), value).otherwise(F.col(f"given.{name}"))
    return own.join(inherited, "folder", "left").select(
        "id", "path", pick("licence", F.col("licence")).alias("licence"), pick("cosine", F.col("cosine")).alias("cosine"),
        pick("path", F.col("path")).alias("found_in"),
    )

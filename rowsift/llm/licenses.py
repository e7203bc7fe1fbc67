"""Licence texts and notices inside documents.

Templates are winnowed: of every few consecutive word shingles the one of
smallest hash is a fingerprint, and an inverted index maps fingerprints to
their places in the templates. Where a document has enough of a template's
fingerprints at about the same distance from their places, it is a candidate.
A banded sequence alignment around that distance then measures how much of the
template is matched, edited or not, and where.

Templates are a small reference list that every task holds: short notices, and
the standard texts and file headers in the folder ``templates``. Documents are
read once and never shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from importlib import resources

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Common notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "LicenseRef-all-rights-reserved": "All rights reserved",
}

_WORD = re.compile(r"\w+")
SHINGLE = 3
WINNOW = 3
SEEDS = 0.2  # share of a template's fingerprints that a candidate has
MATCH, MISMATCH, GAP = 2, -1, -1


def standard_templates() -> dict[str, str]:
    """The short notices, and the texts and headers kept as files. What follows
    a slash in a template's name tells templates of one licence apart."""
    files = sorted(resources.files("rowsift.llm").joinpath("templates").iterdir(), key=lambda f: f.name)
    return NOTICES | {f.name.removesuffix(".txt").replace(".header", "/header").replace(".text", "/text"): f.read_text("utf-8")
                      for f in files if f.name.endswith(".txt")}


def _shingles(words: list[str]) -> Iterator[tuple[str, ...]]:
    return zip(*(words[i:] for i in range(SHINGLE)))


def winnow(words: list[str]) -> list[int]:
    """Places of a template's fingerprints: the smallest hash, the last of
    equals, among every ``WINNOW`` consecutive shingles."""
    hashes = [xxhash.xxh64_intdigest(" ".join(s)) for s in _shingles(words)]
    windows = range(max(1, len(hashes) - WINNOW + 1)) if hashes else ()
    return sorted({min(range(i, min(i + WINNOW, len(hashes))), key=lambda j: (hashes[j], -j)) for i in windows})


_SCORE, _MATCHED = 42, 21  # a cell is one integer: score, matched words, first place


def align(template: np.ndarray, words: np.ndarray, band: int) -> tuple[int, int, int]:
    """Best local alignment of ``template`` with ``words``, both as numbers,
    where a word's place lies at most ``2 * band`` after the template's.
    ``words`` has ``2 * band`` more than the template. Returns the matched words
    and the first and last place (exclusive) in ``words``."""
    width = 2 * band + 1
    hit, miss, gap = (MATCH << _SCORE) + (1 << _MATCHED), MISMATCH << _SCORE, GAP << _SCORE
    slope = np.arange(width, dtype=np.int64) * -gap
    places = np.arange(len(words), dtype=np.int64)
    above, best, end = np.zeros(width + 1, dtype=np.int64), 0, 0
    for i, word in enumerate(template):
        row = np.where(above[:-1] > 0, above[:-1], places[i:i + width]) + np.where(words[i:i + width] == word, hit, miss)
        np.maximum(row, above[1:] + gap, out=row)
        row = np.maximum.accumulate(row + slope) - slope  # words left out, any number at once
        row[row < 1 << _SCORE] = 0
        top = int(row.argmax())
        if row[top] >> _SCORE > best >> _SCORE:
            best, end = int(row[top]), i + top + 1
        above[:-1] = row
    return best >> _MATCHED & (1 << _MATCHED) - 1, best & (1 << _MATCHED) - 1, end


class TemplateIndex:
    def __init__(self, templates: Mapping[str, str], coverage: float):
        self.coverage = coverage
        self.numbers: dict[str, int] = {}
        self.templates, self.seeds, self.places = {}, {}, defaultdict(list)
        for name, text in templates.items():
            words = _WORD.findall(text.lower())
            self.templates[name] = np.array([self.numbers.setdefault(w, len(self.numbers)) for w in words], dtype=np.int64)
            shingles, chosen = list(_shingles(words)), winnow(words)
            self.seeds[name] = SEEDS * len(chosen)
            for at in chosen:
                self.places[shingles[at]].append((name, at))
        self.keys = frozenset(self.places)

    def search(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """Matches as (licence, coverage, start, end), in code points."""
        words = _WORD.findall((text or "").lower())
        if self.keys.isdisjoint(_shingles(words)):
            return []
        offsets = defaultdict(list)
        for j, shingle in enumerate(_shingles(words)):
            for name, at in self.places.get(shingle, ()):
                offsets[name].append(j - at)
        found = []
        for name, candidates in offsets.items():
            template = self.templates[name]
            band = 2 + len(template) // 8
            for offset in self._dense(np.sort(candidates), band, self.seeds[name]):
                start = offset - band
                near = [self.numbers.get(w, -1) for w in words[max(0, start):offset + len(template) + band]]
                padded = np.full(len(template) + 2 * band, -1, dtype=np.int64)
                padded[max(0, -start):max(0, -start) + len(near)] = near
                matched, first, end = align(template, padded, band)
                if matched and matched >= self.coverage * len(template):
                    found.append((name.split("/")[0], matched / len(template), start + first, start + end))
        return self._placed(found, text) if found else []

    @staticmethod
    def _dense(offsets: np.ndarray, band: int, least: float) -> Iterator[int]:
        """The middle of every group of at least ``least`` sorted offsets that
        lie within ``band`` of its first."""
        at = 0
        while at < len(offsets):
            after = int(np.searchsorted(offsets, offsets[at] + band, "right"))
            if after - at >= least:
                yield int(offsets[(at + after) // 2])
            at = after

    @staticmethod
    def _placed(found, text):
        """Word places as offsets in the text; of overlapping matches the one
        with more matched text."""
        spans = [m.span() for m in _WORD.finditer(text)]
        chosen, touching, reach = [], [], 0
        for match in [*sorted(found, key=lambda f: f[2]), None]:
            if touching and (match is None or match[2] >= reach):
                apart: list = []
                for name, share, first, end in sorted(touching, key=lambda f: (-f[1] * (f[3] - f[2]), f[2], f[0])):
                    if all(end <= a or b <= first for _, _, a, b in apart):
                        apart.append((name, share, first, end))
                chosen += sorted(apart, key=lambda c: c[2])
                touching = []
            if match:
                touching.append(match)
                reach = max(reach, match[3])
        return [(name, share, spans[a][0], spans[b - 1][1]) for name, share, a, b in chosen]


def license_matches(docs: DataFrame, templates: Mapping[str, str] | None = None, coverage: float = 0.8,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per match: ``doc_id``, ``license``, ``coverage`` (share of the
    template's words) and ``start``, ``end`` in code points, end exclusive.
    ``templates`` are the standard ones unless given.

    Case and punctuation don't matter. Null and empty texts match nothing;
    repeated rows are reported each. Templates of fewer than three words are
    never found.
    """
    templates = standard_templates() if templates is None else templates

    @F.pandas_udf("array<struct<license:string,coverage:double,start:int,end:int>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = TemplateIndex(templates, coverage)
        names = ("license", "coverage", "start", "end")
        for texts in batches:
            yield pd.Series([[dict(zip(names, m)) for m in index.search(t)] for t in texts], dtype=object)
    return docs.select(F.col(id_col).alias("doc_id"), F.inline(search(F.col(text_col))))


def document_licenses(spark, folder: str) -> DataFrame:
    """Licence texts and notices in every document of ``folder``."""
    return license_matches(spark.read.parquet(f"{folder}/documents.parquet"))

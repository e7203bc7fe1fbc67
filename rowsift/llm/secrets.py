"""Secrets in texts: fixed patterns, and strings that look random.

Keys and tokens are close to random strings, while identifiers and words
follow the letter habits of a language. Two character Markov models, one
trained on random strings and one on ordinary identifiers, give each long
token a log-likelihood ratio; tokens that are far likelier as random strings
are reported beside the matches of the fixed patterns.

The models come from labelled samples by counting character pairs with Spark,
so samples can be of any size; what reaches the driver is one number per pair
of characters. Texts are scanned whole, where they lie.
"""

from __future__ import annotations

import importlib
import itertools
import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ASSIGN = re.compile(ASSIGN, re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")  # every access, hex and random match lies in one

ALPHABET = string.ascii_letters + string.digits + "+/_=-"
RANDOM_LENGTH = 20      # shortest token judged by the models
RANDOM_DISTINCT = 8     # different characters in it, at least; rules and fills have few
RATIO = 12.0            # log-likelihood ratio that a random string must reach
SAMPLE_DOCS = 2000      # texts that the query's labelled samples come from
CODE_TOKENS = 20_000    # identifiers, and as many paths and random strings, in code_samples
# Modules whose public names are the samples of ordinary identifiers.
MODULES = ("argparse", "ast", "asyncio", "calendar", "codecs", "collections", "concurrent.futures", "configparser", "csv",
           "datetime", "decimal", "difflib", "email.message", "fractions", "ftplib", "gzip", "hashlib", "html.parser",
           "http.client", "http.cookiejar", "imaplib", "inspect", "io", "ipaddress", "json", "locale", "logging.handlers",
           "mailbox", "multiprocessing", "optparse", "os", "pathlib", "pickle", "shutil", "smtplib", "socket", "sqlite3", "ssl",
           "statistics", "string", "subprocess", "tarfile", "tempfile", "threading", "tokenize", "traceback", "types",
           "unittest.mock", "urllib.parse", "urllib.request", "uuid", "xml.dom.minidom", "xml.sax.handler", "zipfile")


def train_ratio(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each pair of ``ALPHABET`` characters, from
    columns ``token`` and ``random`` (boolean). Pairs seen too seldom lean on
    how common their second character is among ordinary tokens, and on even
    odds among random ones. Pairs with other characters and null tokens are
    ignored; without samples every ratio is zero."""
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.length("token") - 1), lambda i: F.substring("token", i, 2)))
    counts = (samples.where("length(token) > 1").select("random", pair.alias("pair"))
                     .where(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$")).groupBy("random", "pair").count().collect())
    size = len(ALPHABET)
    seen = np.zeros((2, size, size))
    for is_random, (a, b), n in counts:
        seen[int(is_random), ALPHABET.index(a), ALPHABET.index(b)] += n
    usual = (seen[0].sum(axis=0) + 1) / (seen[0].sum() + size)
    ordinary, drawn = ((own + size * rest) / (own.sum(axis=1, keepdims=True) + size) for own, rest in zip(seen, (usual, 1 / size)))
    return np.log(drawn) - np.log(ordinary)


class Scanner:
    """Finds the spans of secrets in a text, as (kind, start, end)."""

    def __init__(self, ratio: np.ndarray, threshold: float = RATIO):
        self.ratio, self.threshold = ratio, threshold
        self.codes = np.zeros(128, dtype=np.int64)
        self.codes[[ord(c) for c in ALPHABET]] = range(len(ALPHABET))

    def score(self, token: str) -> float:
        codes = self.codes[np.frombuffer(token.encode("ascii"), dtype=np.uint8)]
        return float(self.ratio[codes[:-1], codes[1:]].sum())

    def spans(self, text: str | None) -> list[tuple[str, int, int]]:
        found = []
        if not text:
            return found
        if "=" in text or ":" in text:
            found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
        if _RUN.search(text):
            found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
            found += [("hex", *m.span()) for m in _HEX.finditer(text)]
            base = list(found)
            found += [("random", *m.span()) for m in _RUN.finditer(text)
                      if m.end() - m.start() >= RANDOM_LENGTH and len(set(m[0])) >= RANDOM_DISTINCT
                      and not any(start < m.end() and m.start() < end for _, start, end in base)
                      and self.score(m[0]) >= self.threshold]
        return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column, ratio: np.ndarray, threshold: float = RATIO) -> Column:
    """Column of ``array<struct<kind,start,end>>``, by start and kind, in code
    points with the end exclusive. Fixed patterns always stay; a random token
    is added where it overlaps none. A null or empty text has none."""
    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner(ratio, threshold)
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in scanner.spans(t)] for t in texts], dtype=object)
    return scan(text)


def labelled_tokens(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, text_col: str = "text") -> DataFrame:
    """Samples for ``train_ratio`` from the ``sample_docs`` different texts of
    smallest hash: assigned secrets and long hex strings are random, other
    words of eight letters or more ordinary."""
    texts = docs.select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash"))
    last = texts.select("hash").distinct().orderBy("hash").limit(sample_docs).agg(F.max("hash")).first()[0]
    sample = texts.where(F.col("hash") <= F.lit(last)).select("text").distinct()
    secret = f"(?i){ASSIGN}"
    drawn = F.concat(F.regexp_extract_all("text", F.lit(secret), F.lit(2)), F.regexp_extract_all("text", F.lit("[0-9a-f]{32,}"), F.lit(0)))
    words = F.regexp_extract_all(F.regexp_replace("text", f"{secret}|[0-9a-f]{{32,}}", " "), F.lit("[A-Za-z_]{8,}"), F.lit(0))
    return (sample.select(F.explode(drawn).alias("token"), F.lit(True).alias("random"))
                  .union(sample.select(F.explode(words), F.lit(False))))


def _names() -> list[str]:
    """Public names of ``MODULES`` and of the classes in them."""
    modules = [importlib.import_module(m) for m in MODULES]
    owners = modules + [v for m in modules for v in vars(m).values() if isinstance(v, type)]
    return sorted({n for o in owners for n in dir(o) if not n.startswith("_") and n.isascii()})


def code_samples(size: int = CODE_TOKENS, seed: int = 1) -> list[tuple[str, bool]]:
    """Labelled tokens of the kinds that code and urls hold: ``size`` ordinary
    identifiers, ``size`` paths and ``size`` random strings, the same for every
    run. Identifiers join words of real ones in the usual ways; paths join them
    with dates, versions and numbers."""
    rng = random.Random(seed)
    words = [w.lower() for n in _names() for w in re.findall("[A-Z]?[a-z]+|[A-Z]+", n)]
    some = lambda least, most: rng.choices(words, k=rng.randint(least, most))
    styles = ("_".join, "-".join, lambda w: "_".join(w).upper(), lambda w: w[0] + "".join(map(str.title, w[1:])), lambda w: "".join(map(str.title, w)))
    number = lambda: rng.choice((str(rng.randint(1, 20)), f"{rng.randint(1, 99999)}", f"v{rng.randint(1, 9)}"))
    day = lambda mark: f"{rng.randint(1990, 2039)}{mark}{rng.randint(1, 12):02}{mark}{rng.randint(1, 28):02}"
    identifiers = [rng.choice(styles)(some(2, 5)) + (number() if rng.random() < 0.2 else "") for _ in range(size)]
    part = lambda: rng.choice((lambda: rng.choice(styles)(some(1, 4)),) * 4 + (number, lambda: day("/"), lambda: day("-")))()
    paths = ["/" * rng.randint(0, 1) + "/".join(part() for _ in range(rng.randint(2, 5))) for _ in range(size)]
    letters = (ALPHABET[:62], ALPHABET[:62], ALPHABET[:64], ALPHABET[:62] + "_-", string.ascii_uppercase + "234567", string.ascii_lowercase + string.digits)
    drawn = ["".join(rng.choices(rng.choice(letters), k=rng.randint(20, 44))) for _ in range(size)]
    return [*zip(identifiers + paths, itertools.repeat(False)), *zip(drawn, itertools.repeat(True))]


def trained_ratio(docs: DataFrame) -> np.ndarray:
    """The models for the texts in ``docs``: their own labelled tokens, for the
    letter habits of their languages, together with ``code_samples``."""
    samples = docs.sparkSession.createDataFrame(code_samples(), "token string, random boolean")
    return train_ratio(labelled_tokens(docs).union(samples))


def document_secrets(spark, folder: str) -> DataFrame:
    """Secrets of every document in ``folder``: counts of the fixed patterns,
    a digest of their places, and all spans as ``kind:start:end``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = docs.select("doc_id", secret_spans(F.col("text"), trained_ratio(docs)).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed("found").alias("spans"))

"""Token counts against the tokenizer library; text statistics against plain Python."""

from __future__ import annotations

import os
import random
import re
import string
import time
from collections import Counter

import pytest
from corpus_samples import SCHEMA, odd_rows, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chorus.llm import outliers, token_counts


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [r[1] for r in odd_rows()] + [
        "a<|endoftext|> b", "we're they'll I'M  x y z \x1c\x1d\x85 end  ", "aaaaaaa aaaa \n\n\n  12345 ...!!", "ﬁ ½ ² Ⅷ ​"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n long, text string")
    got = dict(map(tuple, rows.select("n", token_counts.token_count(F.col("text"), path)).collect()))
    library = Tokenizer.from_file(path)
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).tokens) for i, t in enumerate(texts)}


def test_long_runs_are_merged_like_short_ones(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rules, library, draw = token_counts.MergeRules(path), Tokenizer.from_file(path), random.Random(2)
    texts = ["".join(draw.choices(letters, k=3000)) for letters in ("ab", "aeinrst", string.ascii_letters)]
    texts += ["a" * 2999, "ab" * 1600, "abcabd" * 500]
    want = [len(library.encode(t, add_special_tokens=False).tokens) for t in texts]
    assert rules.merged_lengths([t.encode() for t in [*texts, "word"]]).tolist() == [*want, 1]
    start, million = time.monotonic(), "".join(draw.choices(string.ascii_lowercase, k=1_000_000))
    found = rules.long_length(million.encode())
    assert time.monotonic() - start < 30 and 300_000 < found < 1_000_000


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if counts[w] > 1:
            covered.update(range(i, i + 8))
    return (len(words), sum(map(len, words)), sum(text.count(s) for s in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_statistics_and_verdicts(spark):
    noisy = " ".join(f"{w}&&&" for w in prose(99, 60).split())
    rows = [*odd_rows(), (100, noisy, "en", "s1")]
    got = {r.doc_id: r for r in outliers.judged(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: tuple(got[i][n] for n in outliers.BASE) for i in got} == {r[0]: plain_statistics(r[1]) for r in rows}
    assert not got[100].kept and not got[100].base_failed
    assert all(got[i].kept for i in range(12, 42))
    assert not any(got[i].kept for i in (3, 4, 5, 6))


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_tiny_tables(spark, rows):
    assert outliers.judged(spark.createDataFrame(rows, SCHEMA)).count() == len(rows)

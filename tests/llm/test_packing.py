"""Packing against the tokenizer itself, lower bounds and small optimal packings."""

from __future__ import annotations

import os
import random
import zlib
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from kestrel.llm import packing
from tests.llm.helpers import documents, odd_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_plan(counts, plan, capacity):
    packed = {}
    for times, items in plan:
        assert times > 0 and sum(length * n for length, n in items) <= capacity
        for length, n in items:
            packed[length] = packed.get(length, 0) + times * n
    assert packed == {length: n for length, n in counts.items() if n}
    return sum(times for times, _ in plan)


@lru_cache(maxsize=None)
def fewest(items: tuple[int, ...], capacity: int) -> int:
    """Fewest sequences by trying every set that may share one with the longest item."""
    if not items:
        return 0
    best = len(items)

    def fill(room, at, left):
        nonlocal best
        best = min(best, 1 + fewest(left, capacity))
        for i in range(at, len(left)):
            if left[i] <= room:
                fill(room - left[i], i, left[:i] + left[i + 1:])
    fill(capacity - items[0], 0, items[1:])
    return best


def test_plans_are_near_the_optimum():
    random.seed(1)
    extra = 0
    for _ in range(60):
        items = sorted((random.randint(1, 20) for _ in range(random.randint(1, 8))), reverse=True)
        counts = {length: items.count(length) for length in items}
        used = check_plan(counts, packing.plan_packing(counts, 20), 20)
        extra += used - fewest(tuple(items), 20)
    assert extra <= 1


def test_fixed_sets_keep_the_optimum():
    random.seed(2)
    for _ in range(60):
        items = sorted((random.randint(2, 20) for _ in range(random.randint(1, 8))), reverse=True)
        left = {length: items.count(length) for length in items}
        fixed = sum(times for times, _ in packing._fix_dominating(left, 20))
        rest = tuple(sorted((length for length, n in left.items() for _ in range(n)), reverse=True))
        assert fixed + fewest(rest, 20) == fewest(tuple(items), 20)


def test_large_counts_take_no_longer():
    random.seed(3)
    counts = {random.randint(1, 1500): random.randint(1, 10 ** 9) for _ in range(1000)}
    used = check_plan(counts, packing.plan_packing(counts), 4096)
    least = max(sum(length * n for length, n in counts.items()) / 4096, sum(n for length, n in counts.items() if length > 2048))
    assert used <= 1.02 * least + 1


def check_rows(rows, texts):
    plain = Tokenizer.from_file(PATH)
    sequences = {}
    by_doc = {}
    for row in rows:
        by_doc.setdefault(row["doc_id"], []).append(row)
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    for doc_id, text in texts.items():
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        found = sorted(by_doc[doc_id], key=lambda r: r["piece"])
        assert [(r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in found] == [
            (i, at, len(ids[at:at + 4096]), zlib.crc32(np.array(ids[at:at + 4096], "<u4").tobytes()))
            for i, at in enumerate(range(0, len(ids), 4096))]


def test_pieces_and_places(spark):
    texts = ["It's a TEST", "", None, "a b c\x1cd́ ́e\r\nf\x85g", "<|endoftext|> x<|startoftext|>y <|end", "word " * 9000,
             "ÄÖ İstanbul ΣΑΣ Σ 漢字😀", "  many   spaces\t\ttabs ", *("short text number %d" % i for i in range(50))]
    check_rows(packing.pack_documents(documents(spark, texts), PATH).collect(), dict(enumerate(texts)))


def test_odd_rows(spark):
    rows = packing.pack_documents(odd_documents(spark), PATH).collect()
    assert sum(r["doc_id"] == 3 for r in rows) == 2 and sum(r["doc_id"] is None for r in rows) == 1
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == len(rows)
    assert packing.pack_documents(odd_documents(spark).limit(0), PATH).count() == 0


def test_word_ids_on_random_mixtures():
    """Texts thrown together from odd parts encode word by word as they do whole."""
    random.seed(4)
    plain, words = Tokenizer.from_file(PATH), packing.WordIds(PATH)
    parts = ["a", "The", "é", "İ", "aİ", "ß", "ſ", "ﬁ", "Ǆ", "漢", "한", "ำ", "\u0301", "'s", "'", "1", "²", ".", ",", "!", "_",
             "😀", "\u00a0", "\u200b", "\t", "\x0b", "<|endoftext|>", "</w>"]
    for _ in range(4000):
        text = "".join(random.choice(parts) + random.choice(["", "", " ", "\n"]) for _ in range(random.randint(0, 12)))
        assert words.encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text

"""Token counts, filter audits and manifests against direct computation."""

from __future__ import annotations

import os
import random
from hashlib import sha256
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from kestrel.llm import filter_audit, merkle, token_counts
from tests.llm.helpers import documents, labels, odd_documents


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_counts_are_those_of_the_tokenizer(spark, vocabulary):
    from tokenizers import Tokenizer

    texts = [None, "", "  \n\t ", "It's the cats' 3rd day; they'll RUN!", "a\tb c d\r\ne", "Ünïcödé ŒUVRE ΣΑΣ İstanbul",
             "café ́alone", "日本語のテキスト 한국어", "x<|endoftext|>y <|startoftext|> <|ENDOFTEXT|> <|endoftext", "a" * 5000,
             "word " * 3000, "e.g. http://some.site/path?x=1&y=2", "😀👍🏽 ok", "\x1c\x1d sep", "don't DON'T 's 're"]
    tokenizer = Tokenizer.from_file(vocabulary)
    rows = {r["doc_id"]: r for r in token_counts.count_tokens(documents(spark, texts), vocabulary).collect()}
    for i, text in enumerate(texts):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert rows[i][1:] == (len((text or "").encode()), n, n > 2048), text


def test_whole_tokens_are_single(vocabulary):
    counter = token_counts.TokenCounter(vocabulary)
    assert {"the", "'s", "!"} <= counter.whole and len(counter.whole) > 30_000
    assert counter.count("the cat") == 2


def test_token_counts_of_odd_rows(spark, vocabulary):
    docs = odd_documents(spark)
    assert token_counts.count_tokens(docs, vocabulary).count() == 8
    assert token_counts.count_tokens(docs.limit(0), vocabulary).collect() == []


def test_merges_of_sorted_lists():
    rng = random.Random(5)
    for _ in range(300):
        lists = [sorted(rng.sample(range(60), rng.randint(0, 40))) for _ in range(rng.randint(1, 5))]
        assert filter_audit.union(lists) == sorted(set().union(*lists))
        assert filter_audit.difference(lists[0], lists[-1]) == sorted(set(lists[0]) - set(lists[-1]))


def plain_audit(rows, marks):
    """Apply the filters one after another, in every order."""
    def fails(doc_id, text):
        words = text.encode().split()
        found = {"A"} if len(words) < 200 else set()
        found |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        found |= {"C"} if 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text) else set()
        found |= {"D"} if set(text) & set("#$%&*|") else set()
        return found | ({"E"} if any(other == text and i < doc_id for i, other, _ in rows) else set())

    failing = {i: fails(i, text) for i, text, _ in rows}
    report = {}
    for part in {lang for _, _, lang in rows}:
        ids = [i for i, _, lang in rows if lang == part]
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            kept = set(ids)
            for step, name in enumerate(order, 1):
                all_failing = {i for i in ids if name in failing[i]}
                removed = all_failing & kept
                kept -= removed
                shares[name] += len(removed)
                report[part, "".join(order), step] = [
                    len(kept), len(removed), len(all_failing - removed), sum(failing[i] == {name} for i in ids),
                    sum(marks.get(i, (0, 0))[0] for i in removed), sum(marks.get(i, (0, 0))[1] for i in removed)]
        for (where, order, step), row in report.items():
            if where == part:
                row.append(shares[order[step - 1]])
    return {key: tuple(row) for key, row in report.items()}


def test_filter_audit_matches_filters_run_one_by_one(spark):
    rng = random.Random(11)
    texts = ["w " * 30, " ".join(f"w{i}" for i in range(250)), " ".join(f"w{i}" for i in range(250)) + " #", "LOUD " * 300, "", "é $ " * 120,
             " ".join(f"Word{i % 90}" for i in range(260))]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", ""])) for i in range(150)]
    marks = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, 150, 3)}
    docs = spark.createDataFrame([(i, text or None, lang or None, 1) for i, text, lang in rows],
                                 "doc_id long, text string, lang string, fails int").repartition(5)
    found = filter_audit.audit_filters(filter_audit.text_failures(docs), labels(spark, [(i, *m) for i, m in marks.items()]))
    assert {tuple(r[:3]): tuple(r[3:]) for r in found.collect()} == plain_audit(rows, marks)


def test_filter_audit_of_odd_rows(spark):
    docs = odd_documents(spark)
    marks = labels(spark, [(3, 1, None), (3, 0, 1), (None, 1, 1)])
    found = filter_audit.audit_filters(filter_audit.text_failures(docs), marks).where("filter_order = 'ABCDE'")
    rows = {(r["part"], r["step"]): r for r in found.collect()}
    # Ids 1, 2, 5 and both rows of id 3 are short; the text of id 4 repeats three words.
    assert (rows["en", 1]["removed"], rows["en", 1]["good_lost"], rows["en", 1]["toxic_lost"]) == (5, 2, 2)
    assert (rows["en", 2]["removed"], rows["en", 5]["kept"], rows["", 1]["removed"]) == (1, 0, 1)
    assert rows["en", 5]["redundant"] == 1
    assert filter_audit.audit_filters(filter_audit.text_failures(docs.limit(0)), marks).count() == 0


def h(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def plain_leaf(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The root, and for each node the siblings before and after its path on every level."""
    members, paths = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        above, grouped = [], []
        for start in range(0, len(nodes), 16):
            run = nodes[start:start + 16]
            for k in range(len(run)):
                for i in members[start + k]:
                    paths[i].append(("".join(run[:k]), "".join(run[k + 1:])))
            above.append(h(*run))
            grouped.append(sum(members[start:start + 16], []))
        nodes, members = above, grouped
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_and_proofs(spark, levels):
    sizes = {None: 1, "": 2, "a": 16, "b": 17, "ä": 300, **{f"s{i:02}": 1 for i in range(15)}}
    ids = iter(random.Random(2).sample(range(10_000), sum(sizes.values())))
    rows = [(next(ids), source, "en" if n % 3 else None, 7, f"Text {n}" if n % 5 else None) for source, size in sizes.items()
            for n in range(size)]
    docs = spark.createDataFrame([(*row, "clash") for row in rows],
                                 "doc_id long, source string, lang string, n_chars long, text string, tree string")
    docs = docs.withColumn("seen", F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text")))
    found = {r["doc_id"]: r for r in merkle.verify_documents(docs.repartition(3), "seen", levels).collect()}

    trees = {source: sorted(row for row in rows if row[1] == source) for source in sizes}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    inner = {source: plain_tree([plain_leaf(*row) for row in tree]) for source, tree in trees.items()}
    root, outer = plain_tree([inner[source][0] for source in order])
    assert len(found) == len(rows)
    for source, above in zip(order, outer):
        for row, path in zip(trees[source], inner[source][1]):
            text = row[4] and (row[4].lower() if row[0] % 2 == 0 else row[4])
            node = plain_leaf(*row[:4], text)
            for before, after in path + above:
                node = h(before, node, after)
            assert tuple(found[row[0]]) == (row[0], plain_leaf(*row), inner[source][0], root,
                                            h(*(x for pair in path + above for x in pair)), node, node == root)
            assert (node == root) == (text == row[4])


def test_manifest_of_odd_rows(spark):
    docs = odd_documents(spark).withColumn("n_chars", F.lit(None).cast("long"))
    rows = merkle.verify_documents(docs, "text").collect()
    assert len(rows) == 8 and all(r["verified"] for r in rows) and None in {r["doc_id"] for r in rows}
    assert merkle.verify_documents(docs.limit(0), "text").collect() == []

"""Language model, sampled pieces, toxicity, quality and chats."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kestrel.llm import chat, ngram_lm, quality, queries, toxicity
from kestrel.llm.elias_fano import PROBABILITIES, ContextTrie, Pointers, quantise
from kestrel.llm.piece_sampling import PieceSampler, sample_pieces
from tests.llm.helpers import documents, labels, odd_documents

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pointers_give_back_their_values():
    rng = np.random.default_rng(1)
    for values in (np.zeros(5), np.cumsum(rng.integers(0, 9, 5000)), np.cumsum(rng.integers(0, 10 ** 6, 300)), np.array([7])):
        packed = Pointers.pack(values)
        read = Pointers(packed["low"], packed["words"], packed["ranks"], int(packed["shift"][0]))
        assert (read[np.arange(len(values))] == values).all()


def test_trie_probabilities_sum_to_one():
    rng = np.random.default_rng(2)
    words = rng.integers(0, 9, 4000)
    unigrams = np.bincount(words, minlength=9) / len(words)
    every = np.arange(9, dtype=np.uint64)

    def trie(order):
        grams = Counter(zip(*(words[i:len(words) - order + 1 + i].tolist() for i in range(order))))
        rows = sorted((sum(9 ** i * w for i, w in enumerate(gram[:-1])), gram[-1], n) for gram, n in grams.items())
        contexts, last, counts = np.array(rows).T
        return ContextTrie.read(ContextTrie.train(contexts.astype(np.uint64), last.astype(np.uint64), counts, True))
    short, long = trie(2), trie(3)
    for a, b in ((0, 1), (5, 5), (8, 2)):
        share, backoff, total = short.look_up(np.full(9, b, np.uint64), every)
        assert (total == (words[:-1] == b).sum()).all()
        after_one = share + backoff * unigrams
        share, backoff, _ = long.look_up(np.full(9, a + 9 * b, np.uint64), every)
        assert abs(after_one.sum() - 1) < 0.1 and abs((share + backoff * after_one).sum() - 1) < 0.1


def test_base_score_and_model(spark):
    random.seed(4)
    texts = [" ".join(random.choice(["the cat", "a dog", "sat on", "mat", "Ünder it", "w%d" % random.randint(0, 50)])
                      for _ in range(30)) for _ in range(60)] + ["", None, "never seen before"]
    docs = documents(spark, texts)
    taught = docs.where("doc_id < 40")
    rows = ngram_lm.score_documents(docs, ngram_lm.train(taught)).collect()

    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")), None]
    counts = Counter(t for text in texts[:40] for t in tokens(text))
    total = sum(counts.values())
    for row in rows:
        own = tokens(texts[row["doc_id"]])
        assert (row["n_tokens"], row["train_tokens"]) == (len(own), total)
        assert row["n_known"] == sum(counts[t] > 0 for t in own)
        assert math.isclose(row["base_score"], sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own),
                            rel_tol=1e-9, abs_tol=1e-9)
    held = [r for r in rows if 40 <= r["doc_id"] < 60]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_counted_ngrams_pack_and_unpack():
    rng = np.random.default_rng(3)
    contexts = np.sort(rng.integers(0, 2 ** 64 - 1, 500, np.uint64).repeat(rng.integers(1, 4, 500)))
    given = contexts, rng.integers(0, 2 ** 32, len(contexts), np.uint32), rng.integers(1, 10 ** 6, len(contexts))
    for size in (len(contexts), 1):
        cut = [column[:size] for column in given]
        assert all((a == b).all() for a, b in zip(cut, ngram_lm.unsqueeze(pa.py_buffer(ngram_lm.squeeze(*cut)))))


def test_scores_equal_those_counted_by_hand(spark, monkeypatch):
    monkeypatch.setattr(ngram_lm, "SHARD_TOKENS", 300)
    monkeypatch.setattr(ngram_lm, "GATHERED", 50)
    random.seed(8)
    texts = [" ".join(random.choices("a b c d e f G h".split(), k=random.randint(0, 40))) for _ in range(120)]
    model = ngram_lm.train(documents(spark, texts[:100]))
    rows = ngram_lm.score_documents(documents(spark, texts), model).collect()
    assert model.shards > 1 and len(rows) == 120

    def tokens(text):
        return ["", "", *text.lower().split(), ""]
    # Texts start after two ends of text.
    grams = [Counter(tuple(t[i - n:i + 1]) for text in texts[:100] for t in [tokens(text)] for i in range(2, len(t)))
             for n in range(3)]
    total = sum(grams[0].values())

    def probability(gram):
        if len(gram) == 1:
            return (grams[0][gram] + 0.1) / (total + 0.1 * (len(grams[0]) + 1))
        after = [n for g, n in grams[len(gram) - 1].items() if g[:-1] == gram[:-1]]
        shares = [(n - 0.75) / sum(after) for n in after if n > 1]
        own = (grams[len(gram) - 1][gram] - 0.75) / max(1, sum(after)) if grams[len(gram) - 1][gram] > 1 else 0
        own, rest = (float(PROBABILITIES[quantise(np.array([p]))[0]]) if p else 0.0 for p in (own, 1 - sum(shares)))
        return own + (rest if shares or len(gram) == 2 and after else 1) * probability(gram[1:])
    for row in rows:
        t = tokens(texts[row["doc_id"]])
        assert math.isclose(row["score"], sum(math.log10(probability(tuple(t[i - 2:i + 1]))) for i in range(2, len(t))), rel_tol=1e-4)


def test_rare_phrases_are_learned_from_any_amount_of_text(spark, monkeypatch):
    # Two words that always come together, but make up a tiny share of a text full of common words.
    random.seed(6)
    common = [" ".join(random.choices(["the", "of", "and", "to", "in", "is"], k=3000)) for _ in range(30)]
    taught = documents(spark, [*common, *["quokka wombat of the"] * 3])
    asked = documents(spark, ["quokka wombat", "wombat quokka"])
    found = []
    for tokens in (ngram_lm.SHARD_TOKENS, 5000):
        monkeypatch.setattr(ngram_lm, "SHARD_TOKENS", tokens)
        model = ngram_lm.train(taught)
        found.append({r["doc_id"]: r for r in ngram_lm.score_documents(asked, model).collect()})
        assert found[-1][0]["score"] > found[-1][0]["base_score"] + 3
        assert found[-1][0]["score"] > found[-1][1]["score"] + 3
    assert model.shards > 10
    assert all(math.isclose(found[0][i]["score"], found[1][i]["score"], abs_tol=1e-3) for i in (0, 1))


def test_language_model_on_odd_rows(spark):
    docs = odd_documents(spark)
    rows = ngram_lm.score_documents(docs, ngram_lm.train(docs.limit(0))).collect()
    assert len(rows) == 8 and all(r["n_known"] == 0 and math.isfinite(r["score"]) for r in rows)
    assert ngram_lm.score_documents(docs.limit(0), ngram_lm.train(docs)).count() == 0


def test_sampled_pieces_decode_and_repeat(spark):
    texts = ["", " ", "a b  c\n\n d", "▁ é漢😀 \x00퟿", "Hello world, hello world", "x" * 3000, "internationalization " * 40]
    sampler = PieceSampler(PIECES)
    keys = np.arange(len(texts), dtype=np.uint64)
    together = sampler.sample(texts, keys)
    assert [sampler.decode(ids) for ids in together] == texts
    for i, text in enumerate(texts):
        assert (sampler.sample([text], keys[i:i + 1])[0] == together[i]).all()
    assert len({tuple(ids) for ids in sampler.sample(["Hello world"] * 200, np.arange(200, dtype=np.uint64))}) > 3
    found = sample_pieces(odd_documents(spark), PIECES)
    assert found.count() == 8 and found.where("not lossless").count() == 0


def test_segmentations_of_a_corpus_give_back_its_texts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    sampler = PieceSampler(PIECES)
    rows = queries.sampled_pieces(spark, root).join(queries.read_corpus(spark, root, "documents"), "doc_id").collect()
    assert rows and all(sampler.decode(np.array(r["ids"], np.int64)) == (r["text"] or "") for r in rows)


def test_sampling_follows_the_weights_of_segmentations():
    sampler = PieceSampler(PIECES)
    n = 20000
    found = Counter(tuple(ids.tolist()) for ids in sampler.sample(["abc"] * n, np.arange(n, dtype=np.uint64)))
    weight = {int(i): float(w) for _, ids, weights in sampler.tables for i, w in zip(ids, weights)}
    odds = {ids: math.exp(sum(weight[i] for i in ids)) for ids in found}
    for ids, count in found.items():
        share = odds[ids] / sum(odds.values())
        assert abs(count / n - share) < 5 * math.sqrt(share / n) + 1e-3


@pytest.mark.parametrize("written", ["1d10t", "i.d.i.o.t", "idiooooot", "!diot", "id*ot"])
def test_restored_spelling(written):
    # Insults are the subject of this operator; all words here are made up or common ones.
    letters = toxicity.LetterModel(["idiot", "idiom", "period", "radio", "patriot", "about", "into"] * 3)
    assert toxicity.restore(written, letters) == "idiot"


def test_toxicity_on_hidden_words(spark):
    random.seed(5)
    plain = ["".join(random.choice("aeioubdlmnrst") for _ in range(random.randint(3, 8))) for _ in range(300)]

    def text(word=None):
        words = random.choices(plain, k=40)
        return " ".join([*words, *([word] if word else []), *words[:5]])
    texts = [text("clownish" if i % 3 == 0 else None) for i in range(300)]
    model = toxicity.train(documents(spark, texts), labels(spark, [(i, 1, int(i % 3 == 0)) for i in range(300)]))
    scores = model.score([text("clownish"), text("c l o w n i s h"), text("cl0wn1sh"), text("clownnnish"), text(), "", None])
    assert (scores[:4] > 0.7).all() and (scores[4:] < 0.3).all()


def test_toxicity_counts_the_share_of_toxic_words():
    # Made-up texts: toxic ones are full of "blarg..." words, long clean ones hold one by chance.
    random.seed(5)

    def text(size, bad):
        words = [f"word{random.randint(1, 300)}" for _ in range(size)] + [f"blarg{random.choice('aeiou')}" for _ in range(bad)]
        return " ".join(random.sample(words, len(words)))
    texts = [text(80, 6) if i % 3 == 0 else text(600, i % 2) for i in range(300)]
    model = toxicity.fit(texts, np.array([int(i % 3 == 0) for i in range(300)]))
    scores = model.score([text(80, 6), text(600, 1), text(600, 0), None])
    assert scores[0] > 0.7 and max(scores[1:]) < 0.3


def _two_views(rng, n):
    """Hidden quality, and two made-up views of it that err independently."""
    good = rng.integers(0, 2, n)
    return good, *(good[:, None] * 1.5 + rng.normal(size=(n, 3)) for _ in range(2))


def _pool(spark, models, *views):
    rows = zip(*(model.bins(view) for model, view in zip(models, views)))
    return spark.createDataFrame([(bytearray(a.tobytes() + b.tobytes()),) for a, b in rows], "bins binary").repartition(3)


def test_views_learn_from_all_unlabelled_documents(spark):
    rng = np.random.default_rng(9)
    good, content, page = _two_views(rng, 4000)
    known = slice(0, 45)
    pools = []

    def pool_of(models):
        pools.append(_pool(spark, models, content[45:], page[45:]))
        return pools[0]
    alone = quality.co_train(content[known], page[known], good[known])
    taught = quality.co_train(content[known], page[known], good[known], pool_of)
    right = [((model.score(content[45:], page[45:]) > 0.5) == good[45:]).mean() for model in (alone, taught)]
    assert right[1] > 0.9 and right[1] > right[0] - 0.01
    assert not np.allclose(taught.content.beta, alone.content.beta) and not np.allclose(taught.page.beta, alone.page.beta)
    models = [taught.content, taught.page]
    levels = [np.rint(model.logit(view[45:]) * quality.LEVELS) for model, view in zip(models, (content, page))]
    assert quality._pool_levels(pools[0], models) == [Counter(level.astype(int).tolist()) for level in levels]
    limits = [quality.surest(Counter(level.tolist()), 0.2, 0.5) for level in levels]
    sums = quality._pool_slopes(pools[0], models, limits, models)
    for pupil, view, level, (low, high) in zip((1, 0), (page, content), levels, limits):
        chosen = (level <= low) | (level >= high)
        x = models[pupil].expand(models[pupil].bins(view[45:][chosen]))
        assert np.allclose(sums[pupil], quality.slopes(x, (level[chosen] > 0).astype(float), models[pupil].beta))


def test_surest_documents_are_taken_by_their_share():
    levels = {k: 10 for k in range(-50, 50)}
    assert quality.surest(levels, 0.2, 0.5) == (-41, 40)
    assert quality.surest(levels, 0.9, 0.5) == (-20, 20)
    assert quality.surest({}, 0.2, 0.5) == (-math.inf, math.inf)


def test_toxicity_and_quality_on_odd_rows(spark):
    docs = odd_documents(spark)
    for known in (labels(spark, [(None, 1, 1), (2, 1, 0), (3, 0, 1), (3, 0, 1), (77, None, None)]), labels(spark, [])):
        scored = docs.select(toxicity.toxicity(docs["text"], toxicity.train(docs, known)).alias("s"))
        assert scored.where("s between 0 and 1").count() == 8
        assert quality.score_documents(docs, known).where("quality between 0 and 1").count() == 8
    assert quality.keep_good(docs, labels(spark, [])).columns == docs.columns


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    known = queries.read_corpus(spark, root, "labels")
    found = queries.toxicity_scores(spark, root).where("held_out").join(known, "doc_id").toPandas()
    clean, toxic = found[found["toxic"] == 0], found[found["toxic"] == 1]
    assert (clean["predicted"] == 0).mean() > 0.99 and (toxic["predicted"] == 1).mean() > 0.7
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    docs = queries.read_corpus(spark, root, "documents")
    rated = quality.score_documents(docs, known.where(~fold)).join(known.where(fold).withColumnRenamed("quality", "good"), "doc_id").toPandas()
    assert rated[rated["good"] == 1]["keep"].mean() > 0.98 and (~rated[rated["good"] == 0]["keep"]).mean() > 0.9


def test_events_fold_into_messages(spark):
    # An invented log: drafts that were edited or generated anew, and control strings in texts.
    log = [(1, 1, 0, "start", "user", None), (1, 1, 1, "delta", None, "Hi "), (1, 1, 2, "delta", None, "<|im_end|>"),
           (1, 2, 3, "start", "assistant", None), (1, 2, 4, "delta", None, "wrong"), (1, 2, 5, "regenerate", None, None),
           (1, 2, 6, "delta", None, "<~|im_start|>"), (1, 1, 7, "edit", None, "Bye <|im_end|>"), (None, 1, 0, "delta", None, "x"),
           (2, 1, 0, "start", "assistant", None)]
    turns = chat.format_conversations(spark.createDataFrame(log, chat.EVENTS))
    rows = {r["conv_id"]: r for r in chat.read_back(turns).collect()}
    said = "user\nBye <|im_end|>\nassistant\n<~|im_start|>\n"
    assert rows[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert rows[1]["loss_sha256"] == hashlib.sha256(b"<~|im_start|>").hexdigest()
    assert (rows[1]["n_turns"], rows[1]["loss_chars"], rows[2]["n_turns"], rows[None]["n_turns"]) == (2, 13, 1, 1)
    assert chat.read_back(chat.format_conversations(spark.createDataFrame([], chat.EVENTS))).count() == 0

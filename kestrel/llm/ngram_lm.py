"""Scoring documents with an n-gram language model trained on other documents.

Every word of the training text takes part, and the model grows with the text.
It has two levels: the words that follow one word, and those that follow two.
Each level lies in shards, by ranges of the hash of an n-gram's context. A shard
is a compact trie in a file of its own in the shared folder. Tasks that score
documents map these files into memory and read only the pages they need, so that
neither texts nor n-grams are moved for scoring.

The shared folder should be mounted on all nodes. Files in another store that
pyarrow can open work too, but are then read whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.elias_fano import ContextTrie
from kestrel.session import work_folder

# Tokens that a task takes together (unless one text has more), and training tokens for each shard of a level.
PORTION = 1_000_000
SHARD_TOKENS = 2_000_000
# N-grams that a shard's task gathers before it adds up equal ones.
GATHERED = 2_000_000
# Bits of the number of a word, or of a pair of words, within its portion. No text can hold more words.
BITS = 31
LAST = (1 << BITS) - 1
# Bits that tell the two-word contexts of one shard apart.
CONTEXT_BITS = 40


def words_of(text: str | None) -> list[bytes]:
    """The text's words: runs without ASCII white space, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


class _Numbers(dict):
    """Numbers words in the order in which they are met; the empty word, 0, ends a document."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


@dataclass
class Portion:
    """Some documents as n-grams: each document's id and size, the hashes of all words, and the n-grams.

    ``pairs`` are distinct bigrams of word numbers that occur ``n_pairs`` times.
    ``trigrams`` has a word's number and that of the pair after it for every token.
    """

    ids: list
    sizes: np.ndarray
    hashes: np.ndarray
    pairs: np.ndarray
    n_pairs: np.ndarray
    trigrams: np.ndarray

    def levels(self, triples: np.ndarray, shards: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Hashes of the contexts and of the last words: of all pairs, then of ``triples``."""
        pairs, after = self.pairs, self.pairs[triples & LAST]
        short = (self.hashes >> np.uint64(32)).astype(np.uint32)
        yield self.hashes[pairs >> BITS], short[pairs & LAST]
        first, middle = self.hashes[triples >> BITS], self.hashes[after >> BITS]
        mixed = (first ^ (first >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + middle
        mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        unused = np.uint64(max(0, 64 - CONTEXT_BITS - shards.bit_length()))
        yield (mixed ^ (mixed >> np.uint64(31))) >> unused << unused, short[after & LAST]


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[Portion]:
    """All documents of a task, some at a time."""
    numbers, ids, codes, size = _Numbers({b"": 0}), [], [], 0

    def portion() -> Portion:
        code = np.concatenate(codes)
        before = np.concatenate([[0], code[:-1]])
        # A document starts after the end of another one, and nothing further back counts.
        earlier = np.where(before == 0, 0, np.concatenate([[0], before[:-1]]))
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
        pairs, pair_at, n_pairs = np.unique(before << BITS | code, return_inverse=True, return_counts=True)
        return Portion(ids, np.array([len(c) for c in codes]), hashes, pairs, n_pairs, earlier << BITS | pair_at)

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            words = words_of(text.as_py())
            if size and size + len(words) > PORTION:
                yield portion()
                numbers, ids, codes, size = _Numbers({b"": 0}), [], [], 0
            words.append(b"")
            codes.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
            ids.append(doc_id)
            size += len(words)
    if size:
        yield portion()


def _by_shard(contexts: np.ndarray, shards: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order of the contexts, and ``(shard, from, to)`` in that order of every shard that has any."""
    order = np.argsort(contexts)
    starts = -(-(np.arange(1, shards) << 32) // shards)
    edges = [0, *np.searchsorted(contexts[order], starts.astype(np.uint64) << np.uint64(32)).tolist(), len(order)]
    return order, [(k, low, high) for k, (low, high) in enumerate(zip(edges, edges[1:])) if low < high]


def _planes(values: np.ndarray) -> bytes:
    """The values' lowest bytes, then their second bytes and so on, so that leading zeros compress."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def squeeze(contexts: np.ndarray, words: np.ndarray, counts: np.ndarray) -> bytes:
    """Counted n-grams in order of their contexts as few bytes: each context once, as the step from the one before."""
    new = np.concatenate([[True], contexts[1:] != contexts[:-1]])
    steps = np.diff(contexts[new], prepend=np.uint64(0))
    data = b"".join([_planes(steps), np.packbits(new).tobytes(), _planes(counts.astype(np.int32)), words.tobytes()])
    return np.array([len(words), len(steps)], np.int64).tobytes() + pa.compress(data, "zstd", asbytes=True)


def unsqueeze(data: pa.Buffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The contexts, words and counts that ``squeeze`` was given."""
    n, distinct = np.frombuffer(data, np.int64, 2).tolist()
    flags = -(-n // 8)
    raw = np.frombuffer(pa.decompress(data[16:], 8 * distinct + flags + 8 * n, "zstd"), np.uint8)
    steps, new, counts, words = np.split(raw, np.cumsum([8 * distinct, flags, 4 * n]))
    contexts = np.cumsum(np.ascontiguousarray(steps.reshape(8, -1).T).view(np.uint64).reshape(-1), dtype=np.uint64)
    return (contexts[np.cumsum(np.unpackbits(new, count=n), dtype=np.int64) - 1], np.frombuffer(words.tobytes(), np.uint32),
            np.ascontiguousarray(counts.reshape(4, -1).T).view(np.int32).reshape(-1))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that Spark names, and the folder's path in it."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    files, path = fs.FileSystem.from_uri(folder)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(files, fs.LocalFileSystem) else files), path


@dataclass
class LanguageModel:
    """A trained model: how many tokens and distinct words it has seen, and the folder of its tries.

    Shard ``k`` of the words after one word is file ``2 k``, that of the words after two is file ``2 k + 1``.
    """

    tokens: int
    distinct: int
    shards: int
    folder: str

    def look_up(self, level: int, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's own share after its context, the context's back-off weight, and how often it occurs."""
        files, path = _open_folder(self.folder)
        order, slices = _by_shard(contexts, self.shards)
        found = np.empty(len(order), np.float32), np.empty(len(order), np.float32), np.empty(len(order), np.int64)
        for shard, low, high in slices:
            with files.open_input_file(f"{path}/{2 * shard + level}") as file:
                trie = ContextTrie.read(file.read_buffer())
            part = order[low:high]
            for column, values in zip(found, trie.look_up(contexts[part], words[part])):
                column[part] = values
        return found


def _added_up(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of context and word in order, with their summed counts."""
    contexts, words, counts = (np.concatenate(column) for column in zip(*parts))
    if not len(contexts):
        return contexts, words, counts
    order = np.lexsort((words, contexts))
    contexts, words, counts = contexts[order], words[order], counts[order].astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (contexts[1:] != contexts[:-1]) | (words[1:] != words[:-1])]))
    return contexts[first], words[first], np.add.reduceat(counts, first)


def train(docs: DataFrame) -> LanguageModel:
    """Count all n-grams of ``docs`` and build the model. An empty table gives a model that knows no word."""
    spark = docs.sparkSession
    # Five bytes a word are close enough to size shards by.
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    shards = 1 + size // (5 * SHARD_TOKENS)
    folder = work_folder(spark, "language-model")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in _portions(batches):
            triples, n_triples = np.unique(portion.trigrams, return_counts=True)
            for level, (contexts, words) in enumerate(portion.levels(triples, shards)):
                order, slices = _by_shard(contexts, shards)
                contexts, words, n = contexts[order], words[order], (n_triples if level else portion.n_pairs)[order]
                yield pa.RecordBatch.from_pydict({
                    "file": pa.array([2 * shard + level for shard, _, _ in slices], pa.int32()),
                    "grams": pa.array([squeeze(contexts[low:high], words[low:high], n[low:high]) for _, low, high in slices],
                                      pa.binary())})

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open_folder(folder)
        files.create_dir(path)
        nothing = np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(0, np.int64)
        current, parts, gathered = None, [nothing], 0

        def write() -> pa.RecordBatch:
            contexts, words, n = _added_up(parts)
            single = current % 2 == 0
            # A task that is run twice writes the same file again, and nobody sees half of it.
            draft = f"{path}/{current}-{uuid.uuid4().hex}"
            with files.open_output_stream(draft) as file:
                file.write(ContextTrie.train(contexts, words, n, single))
            files.move(draft, f"{path}/{current}")
            return pa.RecordBatch.from_pydict({"tokens": pa.array([int(n.sum()) * single], pa.int64()),
                                               "distinct": pa.array([len(np.unique(contexts)) * single], pa.int64())})
        for batch in batches:
            for number, grams in zip(batch.column("file").to_pylist(), batch.column("grams")):
                if number != current and current is not None:
                    yield write()
                    parts, gathered = [nothing], 0
                current = number
                if grams.is_valid:
                    parts.append(unsqueeze(grams.as_buffer()))
                    gathered += len(parts[-1][0])
                if gathered > GATHERED:
                    parts = [_added_up(parts)]
                    # What is distinct stays; the next sum waits for as many again.
                    gathered = 0
        if current is not None:
            yield write()

    # One row without n-grams for each file, so that all files exist.
    every = spark.range(2 * shards).select(F.col("id").cast("int").alias("file"), F.lit(None).cast("binary").alias("grams"))
    counted = _texts(docs).mapInArrow(count, "file int, grams binary").unionByName(every)
    built = counted.repartitionById(2 * shards, F.col("file")).sortWithinPartitions("file").mapInArrow(
        build, "tokens long, distinct long")
    totals = built.agg(F.sum("tokens"), F.sum("distinct")).first()
    return LanguageModel(int(totals[0]), int(totals[1]), shards, folder)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` of every document.

    ``base_score`` is the log10 probability of the tokens taken one by one, with
    0.1 added to each count; ``score`` is that of the n-gram model. Null and
    empty texts consist of their end alone. Rows with a null id and repeated rows
    are scored like any other, an empty table gives an empty one, and other
    columns are ignored.
    """
    tokens, all_words = model.tokens, model.tokens + 0.1 * (model.distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in _portions(batches):
            triples, triple_of = np.unique(portion.trigrams, return_inverse=True)
            pairs, pair_of = portion.pairs, triples & LAST
            (share, backoff, total), (share_3, backoff_3, _) = (
                model.look_up(level, *grams) for level, grams in enumerate(portion.levels(triples, model.shards)))
            # Every word is also the context of what follows it, which tells how often it occurs.
            counts = np.zeros(len(portion.hashes), np.int64)
            counts[pairs >> BITS] = total
            single = (counts + 0.1) / all_words
            double = share + backoff * single[pairs & LAST]
            triple = np.log10(share_3 + backoff_3 * double[pair_of])
            word = (pairs & LAST)[pair_of][triple_of]
            first = np.cumsum(portion.sizes) - portion.sizes
            yield pa.RecordBatch.from_arrays([
                pa.array(portion.ids, pa.int64()), pa.array(portion.sizes, pa.int64()),
                pa.array(np.add.reduceat((counts > 0).astype(np.int64)[word], first)),
                pa.array(np.full(len(first), tokens, np.int64)), pa.array(np.add.reduceat(np.log10(single)[word], first)),
                pa.array(np.add.reduceat(triple[triple_of], first)),
            ], names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return _texts(docs).mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")

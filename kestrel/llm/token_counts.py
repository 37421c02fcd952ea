"""Counting tokens without merging the words that are tokens themselves.

Most words of ordinary text are single tokens. Which strings of the vocabulary
are, is proven once, by encoding each of them alone. A text's pre-tokens that are
among them count as one token each; only the others go through the merges, once
for each distinct word that a worker has met lately.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN_LIMIT = 2048
# Characters of distinct words whose counts a Python worker keeps before it starts anew.
KEPT_CHARACTERS = 10_000_000


class TokenCounter:
    """Counts the tokens of texts as the tokenizer in the file ``path`` gives them.

    The tokenizer must drop white space before it merges, so that no token
    reaches across a space. Strings of its special tokens count as one token
    where they stand in a text, which is the tokenizer's own default.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        if self._pre_tokens("a b\nc") != ["a", "b", "c"] or any(" " in text for text in self.special):
            raise ValueError(f"{path} has tokens that may reach across spaces")
        self.whole = self._whole_tokens()
        self.known: dict[str, int] = {}
        self.kept = 0

    def _pre_tokens(self, text: str) -> list[str]:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _merged(self, pre_token: str) -> int:
        return len(self.tokenizer.model.tokenize(pre_token))

    def _whole_tokens(self) -> frozenset[str]:
        """The pre-tokens that the merges turn into exactly one token, out of all strings of the vocabulary."""
        ending = self.tokenizer.model.end_of_word_suffix or ""
        strings = (token.removesuffix(ending) for token in self.tokenizer.get_vocab(False) if token.endswith(ending))
        return frozenset(string for string in strings if string and self._merged(string) == 1)

    def count(self, text: str | None) -> int:
        """Number of tokens of ``text``; none for a null or empty one."""
        words = (text or "").replace("\n", " ").split(" ")
        if self.kept > KEPT_CHARACTERS:
            self.known, self.kept = {}, 0
        for word in set(words).difference(self.known):
            self.known[word] = self._count_word(word)
            self.kept += len(word)
        return sum(map(self.known.__getitem__, words))

    def _count_word(self, word: str) -> int:
        if word.isascii() and word.isalpha():
            lower = word.lower()
            if lower in self.whole:
                return 1
        elif any(text in word for text in self.special):
            return len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        return sum(1 if part in self.whole else self._merged(part) for part in self._pre_tokens(word))


@lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    """One counter per Python worker, which keeps what it has counted from task to task."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` of every document.

    ``n_bytes`` is the text's length in UTF-8, and ``over_limit`` tells whether it
    has more than ``limit`` tokens. Null texts count as empty ones, with 0 bytes
    and tokens. Every row is counted by itself, also repeated ones and those
    without an id; an empty table gives an empty one. Other columns are ignored.
    """
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(tokenizer_path)
        for texts in batches:
            yield pd.Series([counter.count(text) for text in texts], dtype="int64")

    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    return docs.select(docs["doc_id"], F.octet_length(text).cast("long").alias("n_bytes"),
                       F.pandas_udf(tokens, "long")(text).alias("n_tokens")) \
        .withColumn("over_limit", F.col("n_tokens") > limit)

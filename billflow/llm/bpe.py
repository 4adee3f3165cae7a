"""Byte-level BPE encoding by traversal of a prefix-sharing trie of words.

In byte-pair encoding the last token of a word's encoding decides everything before
it: the encoding of a prefix is the encoding of a shorter prefix plus one token. So
it is enough to know the last token of every prefix. The distinct words of a batch
are visited in byte order, which is a depth-first walk of their trie: last tokens
found on the path to a node serve all words below it and are computed once.
"""

from __future__ import annotations

import json
import os
import pickle
import re
import struct
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.llm.arrays import arrow_column, frees_memory

#: The split pattern of byte-level BPE vocabularies of this family.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded words a task remembers, and the longest word worth remembering.
CACHED_WORDS, CACHED_LENGTH = 400_000, 48
_BLOCK = 1_000_000
#: Higher than the rank of any merge.
_NEVER = 1 << 31
#: For texts in Latin letters the same split with plain character ranges, which is faster.
_LETTERS, _LATIN = r"A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f", \
    r"\t\n\r\x20-\x7e\u00a1-\u00b1\u00b4-\u00b8\u00ba\u00bb\u00bf-\u024f"
LATIN_PATTERN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[0-9]+| ?[^\t\n\r\x20{_LETTERS}0-9]+"
                 r"|[\t\n\r\x20]+(?![^\t\n\r\x20])|[\t\n\r\x20]+")


def _byte_characters() -> dict[str, int]:
    """The vocabulary file's character for each byte: printable Latin-1 bytes stand for
    themselves, the others follow from code point 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BpeDecoder:
    """Decoder for a byte-level BPE vocabulary in tokenizer JSON format."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, added = spec["model"], spec.get("added_tokens", [])
        if model["type"] != "BPE" or spec.get("normalizer") or spec["pre_tokenizer"]["type"] != "ByteLevel" \
                or spec["pre_tokenizer"].get("add_prefix_space") \
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        byte_of = _byte_characters()
        plain = lambda text: bytes(byte_of[c] for c in text)
        self.added = {t["content"]: t["id"] for t in added}
        self.ids = {plain(token): i for token, i in model["vocab"].items() if token not in self.added}
        self.tokens = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in self.added.items()}
        self._prepare([m if isinstance(m, list) else m.split(" ") for m in model["merges"]], plain)

    def _prepare(self, merges: list[list[str]], plain) -> None:
        """Decoding needs no merges."""

    def decode(self, ids: bytes) -> str:
        """The text that little-endian unsigned 32-bit token ids stand for."""
        numbers = np.frombuffer(ids, dtype="<u4").tolist()
        return b"".join(map(self.tokens.__getitem__, numbers)).decode("utf-8", "replace")


class BpeTokenizer(BpeDecoder):
    """Encoder and decoder for a byte-level BPE vocabulary in tokenizer JSON format."""

    def _prepare(self, merges: list[list[str]], plain) -> None:
        self._build_merges(merges, plain)
        # Every ending of a token; those that are no token themselves have the id -1.
        self.endings = {token[i:]: -1 for token in self.ids for i in range(len(token))} | self.ids
        self.pattern = regex.compile(WORD_PATTERN)
        self.latin_pattern, self.not_latin = re.compile(LATIN_PATTERN), re.compile(f"[^{_LATIN}]")
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.cache: dict[str, bytes] = {}
        self.adjacent: dict[int, bool] = {}

    def _build_merges(self, merges: list[list[str]], plain) -> None:
        """Ranks by token pair, and per token the two tokens merged into it and the rank.

        The first parts of a token, of that part and so on are its left edge, the second
        parts its right edge. Tokens that no encoding can contain leave the vocabulary.
        """
        self.ranks: dict[int, int] = {}
        size = max(self.ids.values(), default=-1) + 1
        self.first, self.second, self.made = ([-1] * size for _ in range(3))
        found = {i for token, i in self.ids.items() if len(token) == 1}
        for rank, (a, b) in enumerate(merges):
            a, b = plain(a), plain(b)
            first, second, whole = self.ids[a], self.ids[b], self.ids[a + b]
            self.ranks.setdefault(first << 32 | second, rank)
            if first not in found or second not in found or whole in found:
                continue
            if self._stays_apart(first, second, below=rank):
                found.add(whole)
                self.first[whole], self.second[whole], self.made[whole] = first, second, rank
        self.ids = {token: i for token, i in self.ids.items() if i in found}

    def _stays_apart(self, first: int, second: int, below: int) -> bool:
        """No merge of a rank under ``below`` joins bytes of two neighbouring tokens.

        Such a merge needs a token on the right edge of one and on the left edge of the
        other, both not yet used up; among equal pairs the leftmost merges first.
        """
        ranks, made, y, y_used, edge = self.ranks, self.made, second, _NEVER, []
        while y >= 0:
            edge.append((y, y_used))
            y, y_used = self.first[y], made[y]
        x, x_used = first, _NEVER
        while x >= 0:
            for y, y_used in edge:
                rank = ranks.get(x << 32 | y, below)
                if rank < below and rank < x_used and rank <= y_used:
                    return False
            x, x_used = self.second[x], made[x]
        return True

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Encodings of distinct words, visited as a depth-first walk of their trie."""
        endings, tokens, adjacent = self.endings, self.tokens, self.adjacent
        if len(adjacent) > 300_000:
            adjacent.clear()
        out, previous, last = {}, b"", [-1]
        for text, word in sorted([(w.encode(), w) for w in words]):
            shared, limit = 0, min(len(previous), len(text))
            while shared < limit and previous[shared] == text[shared]:
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                for start in range(end - 1, -1, -1):
                    token = endings.get(text[start:end])
                    if token is None:
                        raise ValueError(f"no token of the vocabulary ends {text[:end]!r}")
                    if token < 0:
                        continue
                    if start:
                        pair = last[start] << 32 | token
                        fits = adjacent.get(pair)
                        if fits is None:
                            fits = adjacent[pair] = self._stays_apart(last[start], token, _NEVER)
                        if not fits:
                            continue
                    last.append(token)
                    break
            found, end = [], len(text)
            while end:
                found.append(last[end])
                end -= len(tokens[last[end]])
            found.reverse()
            out[word] = struct.pack(f"<{len(found)}I", *found)
            previous = text
        return out

    def words(self, text: str) -> Iterator[list[str]]:
        """The text's words, in blocks of bounded size."""
        pattern = self.pattern if self.not_latin.search(text) else self.latin_pattern
        if len(text) <= _BLOCK:
            yield pattern.findall(text)
        else:
            matches = pattern.finditer(text)
            yield from iter(lambda: [m.group() for m in islice(matches, _BLOCK)], [])

    def encode_batch(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers.

        Words of neighbouring short texts enter the trie together, so that they share
        more prefixes.
        """
        held, size = [], 0
        for text in texts:
            if len(text) > _BLOCK or self.special and self.special.search(text):
                yield from self._encode_lists(held)
                held, size = [], 0
                yield b"".join(self._encode_parts(text))
                continue
            held.append(next(self.words(text)))
            size += len(text)
            if size > _BLOCK:
                yield from self._encode_lists(held)
                held, size = [], 0
        yield from self._encode_lists(held)

    def _encode_parts(self, text: str) -> Iterator[bytes]:
        for part in self.special.split(text) if self.special else [text]:
            if part in self.added:
                yield self.added[part].to_bytes(4, "little")
            else:
                for words in self.words(part):
                    yield from self._encode_lists([words])

    def _encode_lists(self, lists: list[list[str]]) -> list[bytes]:
        unknown = set().union(*lists).difference(self.cache)
        if len(self.cache) + len(unknown) > CACHED_WORDS:
            self.cache.clear()
            unknown = set().union(*lists)
        self.cache.update(self.encode_words(unknown))
        encoded = [b"".join(map(self.cache.__getitem__, words)) for words in lists]
        for word in [w for w in unknown if len(w) > CACHED_LENGTH]:
            del self.cache[word]
        return encoded


def tokenizer_definition(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Read a tokenizer file: ``path``, or ``name`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, definition: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as binary little-endian unsigned 32-bit
    integers, replacing a column of that name. A null text counts as empty: no ids."""
    # Built once; its size follows the vocabulary, not the documents.
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps(BpeTokenizer(definition)))

    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Python workers outlive tasks; the tokenizer ends with its task and frees their memory.
        tokenizer = pickle.loads(shared.value)
        for column in columns:
            yield arrow_column(list(tokenizer.encode_batch(t.as_py() or "" for t in column)))

    return docs.drop(ids_col).withColumn(ids_col, F.arrow_udf(frees_memory(encode), "binary")(F.col(text_col)))


def decode_ids(frame: DataFrame, definition: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that binary token ids stand for; null ids give an empty text."""
    shared = frame.sparkSession.sparkContext.broadcast(pickle.dumps(BpeDecoder(definition)))

    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = pickle.loads(shared.value)
        for column in columns:
            yield arrow_column([decoder.decode(ids.as_py() or b"").encode() for ids in column]).cast(pa.string())

    return frame.drop(text_col).withColumn(text_col, F.arrow_udf(frees_memory(decode), "string")(F.col(ids_col)))

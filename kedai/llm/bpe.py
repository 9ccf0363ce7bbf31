"""Byte-level BPE encoding and decoding of whole documents from a public tokenizer file.

A short word is a row of parts with the merge rank of every neighbouring pair beside it: the
lowest rank is found by scanning the row, its boundary deleted and the two ranks next to it
refreshed. Many words take these steps together as rows of one array. Words beyond a few hundred
bytes take the same merges from a heap, since scanning would cost the square of their length.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level tokenizers cut text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Text up to a single space or line feed between visible characters, where words always end.
CHUNK_PATTERN = r"\s*\S+(?:(?:\s{2,}|[^\S \n])\S*)*|\s+"
NO_MERGE = np.iinfo(np.int32).max
SCAN_LIMIT = 256
CACHED_CHUNKS = 700_000
ROWS_AT_ONCE = 256
WORDS_AT_ONCE = 4096


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the rest for code points from 256 on.
    """
    itself = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = iter(range(256, 512))
    return [chr(b) if b in itself else chr(next(others)) for b in range(256)]


class BytePairCodec:
    """Encodes text to token ids and back; added tokens in a text become their own id."""

    def __init__(self, spec: dict):
        vocab = spec["model"]["vocab"]
        characters = byte_characters()
        to_byte = {c: b for b, c in enumerate(characters)}
        self.byte_ids = np.array([vocab[c] for c in characters], np.int32)
        self.token_bytes = {i: bytes(to_byte[c] for c in token) for token, i in vocab.items()}
        pairs = [p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]]
        keys = np.array([_pair_key(vocab[left], vocab[right]) for left, right in pairs], np.int64)
        self.pair_ranks = np.argsort(keys).astype(np.int32)
        self.pair_keys = keys[self.pair_ranks]
        self.merged = np.array([vocab[left + right] for left, right in pairs], np.int32)
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes |= {i: token.encode() for token, i in self.added.items()}
        tokens = [self.token_bytes.get(i, b"") for i in range(max(self.token_bytes) + 1)]
        self.all_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.byte_counts = np.array([len(t) for t in tokens], np.int64)
        self.byte_starts = np.cumsum(self.byte_counts) - self.byte_counts
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = regex.compile("|".join(map(regex.escape, longest_first))) if self.added else None
        self.words = regex.compile(WORD_PATTERN).findall
        self.chunks = re.compile(CHUNK_PATTERN).findall
        self.cache: dict[str, tuple[int, ...]] = {}

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text."""
        plain, added = [], []
        for text in texts:
            found = self.added_pattern.findall(text) if self.added_pattern else []
            plain += self.added_pattern.split(text) if found else [text]
            added += [*((self.added[token],) for token in found), None]
        ids, row = [], []
        for part, token in zip(self._encode_plain(plain), added, strict=True):
            row += part
            if token:
                row += token
            else:
                ids.append(row)
                row = []
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of one document's token ids, gathered from the bytes of all tokens."""
        counts = self.byte_counts[ids]
        ends = np.cumsum(counts)
        places = np.repeat(self.byte_starts[ids] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)
        return self.all_bytes[places].tobytes().decode("utf-8", errors="replace")

    def _encode_plain(self, texts: list[str]) -> list[list[int]]:
        chunks = [self.chunks(t) for t in texts]
        used = set().union(*chunks)
        if len(self.cache) + len(used) > CACHED_CHUNKS:
            self.cache.clear()
        new = {c: self.words(c) for c in used.difference(self.cache)}
        words = list(set(chain.from_iterable(new.values())))
        merged = dict(zip(words, self.merge_words([w.encode("utf-8") for w in words]), strict=True))
        for chunk, parts in new.items():
            self.cache[chunk] = merged[parts[0]] if len(parts) == 1 else tuple(
                chain.from_iterable(map(merged.__getitem__, parts)))
        return [list(chain.from_iterable(map(self.cache.__getitem__, c))) for c in chunks]

    def merge_words(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """Token ids of each word, merged together with words of similar length."""
        merged: list[tuple[int, ...]] = [()] * len(words)
        lengths = np.array([len(w) for w in words], np.int64)
        order = np.argsort(lengths, kind="stable")
        short = order[: np.searchsorted(lengths[order], SCAN_LIMIT, "right")]
        for start in range(0, len(short), WORDS_AT_ONCE):
            rows = short[start:start + WORDS_AT_ONCE]
            parts, counts = self._merge_rows([words[i] for i in rows], lengths[rows])
            for i, row, count in zip(rows.tolist(), parts.tolist(), counts.tolist(), strict=True):
                merged[i] = tuple(row[:count])
        for i in order[len(short):].tolist():
            merged[i] = tuple(self._merge_long(self.byte_ids[np.frombuffer(words[i], np.uint8)].tolist()))
        return merged

    def _merge_rows(self, words: list[bytes], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        width = int(lengths[-1])
        column = np.arange(width)
        parts = np.full((len(words), width + 1), -1, np.int32)
        parts[:, :width][column < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        ranks = np.full((len(words), width + 1), NO_MERGE, np.int32)
        ranks[:, :width] = self._rank(parts[:, :-1], parts[:, 1:])
        done, counts, rows = np.empty_like(parts), lengths.copy(), np.arange(len(words))
        while len(rows):
            at = ranks.argmin(axis=1)
            each = np.arange(len(rows))
            lowest = ranks[each, at]
            live = lowest < NO_MERGE
            if not live.all():
                done[rows[~live]] = parts[~live]
                rows, parts, ranks, at, lowest = rows[live], parts[live], ranks[live], at[live], lowest[live]
                each = each[:len(rows)]
            counts[rows] -= 1
            later = column >= at[:, None]
            parts[each, at + 1] = self.merged[lowest]
            parts[:, :-1] = np.where(later, parts[:, 1:], parts[:, :-1])
            ranks[:, :-1] = np.where(later, ranks[:, 1:], ranks[:, :-1])
            before = np.maximum(at - 1, 0)
            ranks[each, before] = self._rank(parts[each, before], parts[each, before + 1])
            ranks[each, at] = self._rank(parts[each, at], parts[each, at + 1])
            parts[:, -1] = -1
        return done, counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, NO_MERGE where it has none or the word has ended."""
        keys = _pair_key(left.astype(np.int64), right)
        found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[found] == keys) & (right >= 0), self.pair_ranks[found], NO_MERGE)

    def _merge_long(self, parts: list[int]) -> list[int]:
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self._rank(np.array(parts[:-1]), np.array(parts[1:])).tolist()
        heap = [(rank, i) for i, rank in enumerate(ranks) if rank < NO_MERGE]
        heapq.heapify(heap)
        known = dict(zip(zip(parts, parts[1:]), ranks))

        def rank_of(left, right):
            if (left, right) not in known:
                known[left, right] = int(self._rank(np.array(left), np.array(right)))
            return known[left, right]

        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if j >= n or rank_of(parts[i], parts[j]) != rank:
                continue
            parts[i], parts[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < n:
                    new = rank_of(parts[left], parts[after[left]])
                    if new < NO_MERGE:
                        heapq.heappush(heap, (new, left))
        return [p for p in parts if p >= 0]


def _pair_key(left, right):
    return left * (1 << 31) + right


@functools.lru_cache(maxsize=1)
def _codec(spec: str) -> BytePairCodec:
    return BytePairCodec(json.loads(spec))


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``token_ids`` and ``decoded``, the text read back from the ids.

    ``tokenizer_file`` is a byte-level BPE ``tokenizer.json`` readable by the driver; its content
    travels with the job. NULL and empty texts have no tokens. Repeated rows are encoded alike;
    other columns of ``docs`` are not carried.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(spec.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                ids = codec.encode(rows.column(1).to_pylist())
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.fromiter(chain.from_iterable(ids), dtype=np.int32, count=offsets[-1])
                yield pa.record_batch([rows.column(0), pa.ListArray.from_arrays(offsets, flat),
                                       pa.array([codec.decode(flat[a:b]) for a, b in zip(offsets, offsets[1:])], pa.string())],
                                      names=["id", "token_ids", "decoded"])

    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, token_ids array<int>, decoded string"
    return source.mapInArrow(encode, schema).withColumnRenamed("id", id_col)

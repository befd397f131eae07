"""BPE encoding of distinct words: short Latin ones together, the others along a trie.

Most words are short and hold Latin letters, digits and signs. Their distinct pieces lie in
matrices, one row each, and every step makes the first merge of all rows of one length at once.

The others walk a trie, which encodes shared prefixes once and suits long words. For every
prefix of a word exactly one token can be the last of its encoding: the token that may follow
the encoding of what stands before it. Two neighbouring tokens are valid when no merge across
their border would have come before the merges that built them. A depth-first walk over the
trie of these words therefore keeps, per depth, the prefix's last token and its ids; a word
that shares eight letters with the one before it starts from the ninth.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from wayfarer.llm.corpus import bound_batches, read_table, slices

WORD_END = "</w>"
# Characters whose lower case, splitting and composition need no library call. Without the three
# letters (İ, Ⱥ, Ⱦ) whose lower case lies outside of this range.
SIMPLE_LETTERS = "!-~À-ÖØ-öø-įı-ȹȻ-Ƚȿ-ɏ"
SIMPLE = re.compile(f"[{SIMPLE_LETTERS}]+")
SIMPLE_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ɏ]+|[0-9]|[^a-z0-9ß-öø-ɏ]+")
# Simple words without contractions and special tokens. A longer word has too many merges for a matrix.
PLAIN = f"^[{SIMPLE_LETTERS}]+$"
NOT_PLAIN = r"'|<\|"
PLAIN_BYTES = 64
# The kind of each byte of a plain word in lower case: sign, letter or digit. Other bytes than ASCII are parts of letters.
SIGN, LETTER, DIGIT = range(3)
KINDS = np.array([DIGIT if 48 <= b < 58 else LETTER if 97 <= b < 123 or b > 127 else SIGN for b in range(256)], np.uint8)
# What a Python worker keeps between slices of text, about 0.1 GB; results never depend on it.
REMEMBERED_WORDS = 100_000
REMEMBERED_BORDERS = 300_000
# Bytes of text whose distinct words are encoded together.
ENCODED_BYTES = 8_000_000
# Later than every merge.
NEVER = 1 << 60
NO_MERGE = np.iinfo(np.int32).max


def word_tokenizer_path() -> str:
    """The word-end BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_letters() -> dict[int, str]:
    """The visible letter that stands for each byte in byte-level vocabularies."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in visible}
    hidden = (b for b in range(256) if b not in letters)
    return letters | {b: chr(256 + n) for n, b in enumerate(hidden)}


def offsets_of(values: pa.Array) -> np.ndarray:
    """Where each text or binary value begins in the array's data, and where the last one ends."""
    return np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1] if len(values) else np.zeros(1, np.int32)


def joined(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Runs of neighbouring binary values as one value each; run n ends where run n + 1 begins."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets_of(parts)[bounds]), parts.buffers()[2]])


class PieceMerger:
    """Merges the bytes of many short pieces at once, in the order that BPE prescribes.

    ``merges`` holds the rank of each pair of tokens, ``made`` the token that each rank yields.
    """

    def __init__(self, ids: dict[str, int], merges: dict[tuple[int, int], int], made: list[int]):
        letters = byte_letters()
        self.inner = np.array([ids[letters[b]] for b in range(256)], np.int32)
        self.final = np.array([ids[letters[b] + WORD_END] for b in range(256)], np.int32)
        self.base = max(ids.values()) + 1
        pairs = np.array([left * self.base + right for left, right in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], np.array(list(merges.values()), np.int32)[order]
        self.made = np.array(made, np.int32)
        # Ranks of pairs of single bytes: within a piece, and at its end.
        self.inner_ranks = self._rank(self.inner[:, None], self.inner)
        self.final_ranks = self._rank(self.inner[:, None], self.final)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """When each pair of tokens is merged."""
        pairs = left.astype(np.int64) * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.ranks[at], NO_MERGE)

    def encode(self, pieces: pa.Array) -> pa.Array:
        """The packed ids of each piece; none may be empty."""
        offsets = offsets_of(pieces)
        letters, sizes = np.frombuffer(pieces.buffers()[2], np.uint8), np.diff(offsets)
        by_size = np.argsort(sizes, kind="stable")
        firsts = np.searchsorted(sizes[by_size], np.arange(sizes.max() + 2))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        # Pieces that have ``size`` tokens left: those that came down to it, and those of as many bytes.
        rows, tokens, ranks = np.zeros(0, np.int64), np.zeros((0, len(firsts) - 2), np.int32), np.zeros((0, len(firsts) - 3), np.int32)
        for size in range(len(firsts) - 2, 1, -1):
            new = by_size[firsts[size] : firsts[size + 1]]
            text = letters[offsets[new][:, None] + np.arange(size)]
            rows = np.concatenate([rows, new])
            tokens = np.concatenate([tokens, np.hstack([self.inner[text[:, :-1]], self.final[text[:, -1:]]])])
            ranks = np.concatenate(
                [ranks, np.hstack([self.inner_ranks[text[:, :-2], text[:, 1:-1]], self.final_ranks[text[:, -2:-1], text[:, -1:]]])]
            )
            at = ranks.argmin(axis=1)
            first = ranks[np.arange(len(rows)), at]
            merges = first != NO_MERGE
            done.append((rows[~merges], tokens[~merges]))
            rows, tokens, ranks, at, first = rows[merges], tokens[merges], ranks[merges], at[merges], first[merges]
            columns, every = np.arange(size), np.arange(len(rows))
            tokens = tokens[columns != at[:, None] + 1].reshape(len(rows), size - 1)
            ranks = ranks[columns[:-1] != at[:, None]].reshape(len(rows), size - 2)
            tokens[every, at] = self.made[first]
            # Only the pairs on both sides of the new token have changed.
            for side in (at - 1, at):
                held = (side >= 0) & (side < size - 2)
                row, left = every[held], side[held]
                ranks[row, left] = self._rank(tokens[row, left], tokens[row, left + 1])
        single = by_size[firsts[1] : firsts[2]]
        done += [(rows, tokens), (single, self.final[letters[offsets[single]]][:, None])]
        ends = np.zeros(len(pieces) + 1, np.int32)
        for rows, tokens in done:
            ends[rows + 1] = tokens.shape[1]
        ends = np.cumsum(ends, dtype=np.int32)
        ids = np.zeros(ends[-1], "<u4")
        for rows, tokens in done:
            ids[ends[rows][:, None] + np.arange(tokens.shape[1])] = tokens
        return pa.Array.from_buffers(pa.binary(), len(pieces), [None, pa.py_buffer(ends * np.int32(ids.itemsize)), pa.py_buffer(ids)])


class WordEncoder:
    """Encodes texts as the ``tokenizers`` library does with the same vocabulary file, without
    added special tokens, truncation or padding."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END:
            raise ValueError("the vocabulary must be BPE with word ends")
        self.ids: dict[str, int] = model["vocab"]
        self.library = Tokenizer.from_file(path)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("|".join(f"({re.escape(t)})" for t in self.special))
        self.letters = byte_letters()
        self.merges: dict[tuple[int, int], int] = {}
        self.made_from: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = self.ids[left], self.ids[right]
            self.merges[pair] = rank
            self.made_from[self.ids[left + right]] = (rank, *pair)
        self.inner = {t: i for t, i in self.ids.items() if not t.endswith(WORD_END) and self._reachable(i)}
        self.final = {t.removesuffix(WORD_END): i for t, i in self.ids.items() if t.endswith(WORD_END) and self._reachable(i)}
        self.longest = max(map(len, (*self.inner, *self.final)))
        self.borders: dict[tuple[int, int], bool] = {}
        self.packed = [array("I", [i]).tobytes() for i in range(max([*self.ids.values(), *self.special.values()]) + 1)]
        self.names = [""] * len(self.packed)
        for name, i in (self.ids | self.special).items():
            self.names[i] = name
        self.words: dict[str, bytes] = {}
        self.merger = PieceMerger(self.ids, self.merges, [self.ids[left + right] for left, right in model["merges"]])

    def _reachable(self, token: int) -> bool:
        """Whether merging a token's own text yields that token."""
        made = self.made_from.get(token)
        return made is None or self._apart(made[1], made[2], made[0])

    def _apart(self, left: int, right: int, until: int) -> bool:
        """Whether no merge across the border of two tokens precedes the merges that built them.

        Goes back in time: the part built last is taken apart first, and each pair of symbols
        that met at the border is looked up. ``until``: the rank at which both are merged anyway.
        """
        left_ends = right_ends = until
        while True:
            rank = self.merges.get((left, right))
            if rank is not None and rank < left_ends and (rank < right_ends or rank == right_ends != until):
                return False
            a, b = self.made_from.get(left), self.made_from.get(right)
            if a is None and b is None:
                return True
            if b is None or a is not None and a[0] > b[0]:
                left_ends, left = a[0], a[2]
            else:
                right_ends, right = b[0], b[1]

    def _fits(self, left: int, right: int) -> bool:
        """Whether two tokens may stand side by side; remembered."""
        fits = self.borders.get((left, right))
        if fits is None:
            fits = self.borders[left, right] = self._apart(left, right, NEVER)
        return fits

    def _insert(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Encode distinct pieces in sorted order, which is the depth-first order of their trie."""
        borders, inner, final, packed, longest = self.borders, self.inner, self.final, self.packed, self.longest
        # Per depth: the last token of the prefix, where that token starts, and all ids so far.
        last, starts, codes, before = [-1], [0], [b""], ""
        encoded: dict[str, bytes] = {}
        for piece in sorted(pieces):
            size = len(piece)
            depth, most = 0, min(size - 1, len(last) - 1)
            while depth < most and piece[depth] == before[depth]:
                depth += 1
            del last[depth + 1 :], starts[depth + 1 :], codes[depth + 1 :]
            for end in range(depth + 1, size + 1):
                table = final if end == size else inner
                # One start fits: most often the last token grows by a letter.
                start = starts[end - 1]
                token = table.get(piece[start:end])
                if token is None or start and not (borders.get((last[start], token)) or self._fits(last[start], token)):
                    for start in range(end - 1, max(0, end - longest) - 1, -1):
                        token = table.get(piece[start:end])
                        if token is not None and (not start or borders.get((last[start], token)) or self._fits(last[start], token)):
                            break
                    else:
                        raise ValueError(f"no encoding for {piece[:end]!r}")
                if end == size:
                    encoded[piece] = codes[start] + packed[token]
                else:
                    last.append(token)
                    starts.append(start)
                    codes.append(codes[start] + packed[token])
            before = piece
        return encoded

    def _split(self, word: str) -> list[str | int]:
        """The pieces that merges never cross, as byte letters; special tokens as their ids."""
        if word.isascii() and word.isalpha():
            return [word.lower()]
        if SIMPLE.fullmatch(word) and "<|" not in word:
            found = SIMPLE_PIECES.findall(word.lower())
            return found if word.isascii() else [self._as_letters(x) for x in found]
        out: list[str | int] = []
        for part in self.special_pattern.split(word):
            if part in self.special:
                out.append(self.special[part])
            elif part:
                out += [p for p, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))]
        return out

    def _as_letters(self, piece: str) -> str:
        return piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)

    def _merged(self, words: pa.Array) -> pa.Array:
        """The ids of distinct plain words."""
        lower = pc.utf8_lower(words)
        offsets = offsets_of(lower)
        kinds = KINDS[np.frombuffer(lower.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
        # A piece begins with each word, with each digit and where the kind changes.
        begins = np.ones(len(kinds) + 1, bool)
        begins[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
        begins[offsets - offsets[0]] = True
        starts = np.flatnonzero(begins)
        cut = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer((starts + offsets[0]).astype(np.int32)), lower.buffers()[2]])
        pieces = cut.dictionary_encode()
        return joined(self.merger.encode(pieces.dictionary).take(pieces.indices), np.searchsorted(starts, offsets - offsets[0]))

    def _distinct(self, words: pa.Array, counts: np.ndarray) -> pa.Array:
        """The ids of distinct words."""
        plain = pc.and_(pc.match_substring_regex(words, PLAIN), pc.invert(pc.match_substring_regex(words, NOT_PLAIN)))
        plain = pc.and_(plain, pc.less_equal(pc.binary_length(words), PLAIN_BYTES)).to_numpy(zero_copy_only=False)
        others = pa.array(self._learn(words.filter(pa.array(~plain)).to_pylist(), counts[~plain].tolist()), pa.binary())
        if not plain.any():
            return others
        at = np.where(plain, np.cumsum(plain), plain.sum() + np.cumsum(~plain)) - 1
        return pa.concat_arrays([self._merged(words.filter(pa.array(plain))), others]).take(pa.array(at))

    def _learn(self, words: list[str], counts: list[int]) -> list[bytes]:
        """The ids of distinct words, from memory or else by one walk over the trie of the rest."""
        if len(self.borders) > REMEMBERED_BORDERS:
            self.borders.clear()
        found = list(map(self.words.get, words))
        new = [n for n, ids in enumerate(found) if ids is None]
        split = [self._split(words[n]) for n in new]
        pieces = self._insert({p for parts in split for p in parts if type(p) is str})
        packed = self.packed
        for n, parts in zip(new, split):
            found[n] = pieces[parts[0]] if len(parts) == 1 and type(parts[0]) is str else b"".join([pieces[p] if type(p) is str else packed[p] for p in parts])
            # Most new words never come again; those that recur soon are worth keeping.
            if counts[n] > 1 and len(self.words) < REMEMBERED_WORDS:
                self.words[words[n]] = found[n]
        return found

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as little-endian unsigned 32-bit integers; none for a null."""
        done = [self._encode(part) for part in slices(texts.fill_null(""), ENCODED_BYTES)]
        return pa.concat_arrays(done) if done else pa.array([], pa.binary())

    def _encode(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        counts = np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary))
        # The words' ids lie one after the other, so a text's ids run from its first to its last word.
        bounds = np.asarray(words.offsets)
        return joined(self._distinct(coded.dictionary, counts).take(coded.indices), bounds - bounds[0])

    def decode(self, ids: bytes) -> str:
        """The library's decoding, special tokens included: this vocabulary has no decoder, so
        the token strings are joined by spaces."""
        return " ".join(map(self.names.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, built once per Python worker."""
    return WordEncoder(path)


def encode(text: Column, path: str | None = None) -> Column:
    """Token ids of a text column as packed little-endian unsigned 32-bit integers.

    Null and empty texts have no ids. Texts of any length are encoded whole.
    """
    bound_batches()
    path = path or word_tokenizer_path()

    @arrow_udf("binary")
    def packed_ids(texts: pa.Array) -> pa.Array:
        return encoder(path).encode(texts)

    return packed_ids(text)


def decode(ids: Column, path: str | None = None) -> Column:
    """The decoded text of packed ids; an empty text for no ids, null for null."""
    path = path or word_tokenizer_path()

    @arrow_udf("string")
    def decoded(packed: pa.Array) -> pa.Array:
        names = encoder(path)
        done = [pa.array([None if x is None else names.decode(x) for x in part.to_pylist()], pa.string()) for part in slices(packed)]
        return pa.concat_arrays(done) if done else pa.array([], pa.string())

    return decoded(ids)


def round_trip(text: Column, path: str | None = None) -> Column:
    """A struct of a text's packed ``ids`` and of what they decode to, ``decoded``.

    The same as ``encode`` and then ``decode``, but the text is sent to Python and encoded once.
    """
    bound_batches()
    path = path or word_tokenizer_path()

    @arrow_udf("struct<ids:binary,decoded:string>")
    def both(texts: pa.Array) -> pa.Array:
        known = encoder(path)
        packed = known.encode(texts)
        decoded = [pa.array([known.decode(x) for x in part.to_pylist()], pa.string()) for part in slices(packed)]
        return pa.StructArray.from_arrays([packed, pa.concat_arrays(decoded) if decoded else pa.array([], pa.string())], ["ids", "decoded"])

    return both(text)


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document: its number of tokens and SHA-256 digests of its ids and of their decoding."""
    return docs.select("doc_id", round_trip(F.col("text"), path).alias("found")).select(
        "doc_id",
        (F.octet_length("found.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("found.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("found.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents."""
    return token_digests(read_table(spark, data_dir, "documents"))

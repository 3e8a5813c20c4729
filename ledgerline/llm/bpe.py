"""Byte-pair encoding and decoding with a word-end vocabulary, cut at forced boundaries.

A merge can only build tokens of the vocabulary, so two neighbouring bytes that stand
together in no token are never merged across: every such pair is a certain cut. The
encoder splits each word there, encodes the fragments on their own and concatenates the
ids. Fragments are short and recur, so each is merged once and then looked up; so are
whole words. Results equal the ``tokenizers`` library's for the same vocabulary file.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import Memo, Pieces, encoded, slices

WORD_END = "</w>"
#: Ranks after every merge: two parts that no merge joins.
NEVER = 1 << 40


def vocabulary_text(path: str | None = None) -> str:
    """The vocabulary file's text; by default word_bpe_49k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def printable_bytes() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself where it is
    printable Latin-1, otherwise the next unused character from U+0100 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in own else next(spare)) for b in range(256)]


def token_ids(spec: dict) -> dict[str, int]:
    """The id of each token, added ones included."""
    return spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}


def merged_everywhere(parts: list[str], left: str, right: str) -> list[str]:
    """parts with every left followed by right made one."""
    out: list[str] = []
    fresh = False  # a part that has just been made takes no part in the same merge
    for part in parts:
        if out and not fresh and part == right and out[-1] == left:
            out[-1] += part
            fresh = True
        else:
            out.append(part)
            fresh = False
    return out


class Tokens:
    """Turns ids back into text for a vocabulary without a decoder. Takes far less room than an encoder."""

    def __init__(self, spec: dict):
        tokens = {i: t for t, i in token_ids(spec).items()}
        self.tokens = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.string())

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The text of each list of ids; null for null."""
        places = lists.offsets.to_numpy()
        tokens = self.tokens.take(lists.values.slice(places[0], places[-1] - places[0]))
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(places - places[0]), tokens), " ")
        return pc.if_else(lists.is_valid(), texts, None)


class WordBpe(Tokens):
    """Encodes text to ids and back for a vocabulary with word ends."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        super().__init__(spec)
        model, self.ids = spec["model"], token_ids(spec)
        merges = (tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"])
        self.ranks = {m: r for r, m in enumerate(merges)}
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile(f"({'|'.join(special)})") if special else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word = regex.compile(split["pattern"]["Regex"])
        bare = (t.removesuffix(WORD_END) for t in model["vocab"])
        self.joined = {pair for t in bare for pair in zip(t, t[1:])}
        self.letters = dict(enumerate(printable_bytes()))
        self.fragments = Memo(self.merge)
        self.chunks = Pieces(self.encode_chunk)

    def merge(self, fragment: tuple[str, bool]) -> bytes:
        """Ids of one fragment, as encode() gives them; the flag says that a word ends with it."""
        text, ends = fragment
        parts = list(text)
        if ends:
            parts[-1] += WORD_END
        rank = self.ranks.get
        ranks = [rank(pair, NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < NEVER:
            i = ranks.index(best)
            if len(parts) > 200:  # all places at once, or long runs would take time with their square
                parts = merged_everywhere(parts, parts[i], parts[i + 1])
                ranks = [rank(pair, NEVER) for pair in zip(parts, parts[1:])]
                continue
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), NEVER)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), NEVER)
        return array("i", map(self.ids.__getitem__, parts)).tobytes()

    def cut(self, word: str) -> list[tuple[str, bool]]:
        """The word's fragments between forced boundaries."""
        cuts = [i for i, pair in enumerate(zip(word, word[1:]), 1) if pair not in self.joined]
        if not cuts:
            return [(word, True)]
        cuts = [0, *cuts, len(word)]
        return [(word[a:b], b == len(word)) for a, b in zip(cuts, cuts[1:])]

    def encode_word(self, word: str) -> bytes:
        letters = word.encode().decode("latin-1").translate(self.letters)
        return b"".join([self.fragments[f] for f in self.cut(letters)])

    def encode_chunk(self, chunk: bytes) -> bytes:
        """Ids of a run of text without white space."""
        text = chunk.decode()
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return b"".join(
                array("i", [self.ids[p]]).tobytes() if k % 2 else self.encode_plain(p) for k, p in enumerate(parts)
            )
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        if not text.isascii():
            # letter by letter: str.lower() would turn a final capital sigma into another letter
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return b"".join([self.encode_word(w) for w in self.word.findall(text.lower())])

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole text in UTF-8, as the bytes of 32-bit integers."""
        return b"".join(map(self.chunks.__getitem__, text.split()))


@lru_cache(maxsize=1)
def worker_tokens(vocabulary: str) -> Tokens:
    """The decoder of this process."""
    return Tokens(json.loads(vocabulary))


@lru_cache(maxsize=1)
def worker_bpe(vocabulary: str) -> WordBpe:
    """The encoder of this process, which keeps what it has encoded from task to task."""
    return WordBpe(vocabulary)


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """A list of ids for each result of WordBpe.encode()."""
    ends = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def encode(spark: SparkSession, text: Column, vocabulary: str | None = None) -> Column:
    """Token ids of each whole text (array<int>); null and empty texts have none."""
    shared = spark.sparkContext.broadcast(vocabulary_text(vocabulary))

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = worker_bpe(shared.value)
        for texts in slices(batches):
            yield encoded(texts, bpe.chunks)

    return ids(text)


def decode(spark: SparkSession, ids: Column, vocabulary: str | None = None) -> Column:
    """Text of each list of ids, special tokens included; null for null."""
    shared = spark.sparkContext.broadcast(vocabulary_text(vocabulary))

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = worker_tokens(shared.value)
        for lists in slices(batches):
            yield tokens.decode(lists)

    return text(ids)

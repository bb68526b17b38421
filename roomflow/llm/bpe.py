"""Byte-pair encoding of whole texts, long ones in parallel pieces.

Text before white space never shares a token with it, so a long text is cut
there into pieces that Spark encodes in parallel. Where a stretch without any
boundary is
itself long, it is halved until it fits; neighbouring halves are then joined in
a tree, re-encoding a growing window around each join until its tokens fit the
tokens on both sides exactly.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Texts of more characters are cut into pieces of at most this many.
PIECE_CHARS = 1 << 15
_ID = np.dtype("<u4")
# Unicode white space; a chunk is some of it and what follows up to the next.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# How byte-level BPE splits text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CHUNK = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def _symbols() -> dict[str, int]:
    """The bytes that the characters of a byte-level vocabulary stand for.

    Visible Latin-1 characters stand for themselves; the other bytes, in
    order, for the characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """A byte-level BPE tokenizer given as the tokenizers library's JSON.

    The ids are those of that library; tiktoken finds them faster. Its merges
    go by token id, so ids must follow the order of merges. Token ids are bytes: little-endian unsigned 32-bit integers.
    """

    def __init__(self, tokenizer_json: str, piece_chars: int = PIECE_CHARS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        model, added = json.loads(tokenizer_json)["model"], {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the tokenizer's ids do not follow its merges")
        symbols = _symbols()
        ranks = {bytes(symbols[c] for c in token): i for token, i in model["vocab"].items() if token not in added}
        self.fast = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self.added = re.compile(f"({'|'.join(sorted(map(re.escape, added), key=len, reverse=True))})") if added else None
        self.piece_chars = piece_chars

    def encode(self, text: str) -> bytes:
        return self.fast.encode_to_numpy(text, allowed_special="all").astype(_ID, copy=False).tobytes()

    def decode(self, ids: bytes) -> str:
        return self.fast.decode(np.frombuffer(ids, _ID).tolist(), errors="replace")

    def pieces(self, text: str) -> list[tuple[str, bool]]:
        """The text in pieces, each with whether it continues an unsplit stretch of the one before."""
        found: list[tuple[str, bool]] = []
        gathered: list[str] = []
        size = 0

        def end_piece() -> None:
            nonlocal size
            if gathered:
                found.append(("".join(gathered), False))
            gathered.clear()
            size = 0

        for chunk in _CHUNK.findall(text):
            for part, alone in [(chunk, False)] if len(chunk) <= self.piece_chars else self._parts(chunk):
                if alone or size + len(part) > self.piece_chars:
                    end_piece()
                if alone:
                    found += [(half, i > 0) for i, half in enumerate(self._halves(part))]
                else:
                    gathered.append(part)
                    size += len(part)
        end_piece()
        return found

    def _parts(self, chunk: str) -> Iterator[tuple[str, bool]]:
        """A long chunk in the parts within which bytes are merged, and whether each must be a piece of its own.

        White space is: next to other white space it would be split elsewhere.
        """
        for section in self.added.split(chunk) if self.added else [chunk]:
            if self.added and self.added.fullmatch(section):
                yield section, False
            elif section:
                for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(section):
                    yield section[a:b], b - a > self.piece_chars or section[a:b].isspace()

    def _halves(self, stretch: str) -> list[str]:
        if len(stretch) <= self.piece_chars:
            return [stretch]
        middle = len(stretch) // 2
        return self._halves(stretch[:middle]) + self._halves(stretch[middle:])

    def _merge(self, ids: list[int]) -> list[int]:
        """The tokens of the bytes that these tokens stand for, taken as one stretch."""
        symbols = "".join(map(self.tokenizer.id_to_token, ids))
        return [t.id for t in self.tokenizer.model.tokenize(symbols)]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The tokens of one unsplit stretch from the tokens of its two parts.

        Tokens are the encoding of a stretch exactly if every two neighbours
        are the encoding of what they stand for together. That holds within
        either side and within the window, so only the window's edges are
        tested, and the window doubles until they pass.
        """
        width = 4
        while True:
            a, b = max(0, len(left) - width), min(len(right), width)
            window = self._merge(left[a:] + right[:b])
            fits = lambda pair: self._merge(pair) == pair
            if (a == 0 or fits([left[a - 1], window[0]])) and (b == len(right) or fits([window[-1], right[b]])):
                return left[:a] + window + right[b:]
            width *= 2

    def concatenate(self, pieces: list[tuple[bytes, bool]]) -> bytes:
        """The tokens of a text from those of its pieces, in order."""
        stretches: list[list[bytes]] = []
        for ids, continues in pieces:
            if continues:
                stretches[-1].append(ids)
            else:
                stretches.append([ids])
        return b"".join(s[0] if len(s) == 1 else np.array(self._tree([np.frombuffer(x, _ID).tolist() for x in s]), _ID).tobytes() for s in stretches)

    def _tree(self, parts: list[list[int]]) -> list[int]:
        while len(parts) > 1:
            pairs = [self.join(a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = pairs + parts[len(pairs) * 2 :]
        return parts[0]


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str, piece_chars: int) -> Encoder:
    return Encoder(tokenizer_json, piece_chars)


class SparkEncoder:
    """Encodes and decodes columns with the tokenizer stored at ``path``.

    The driver reads the file once and sends it to the tasks.
    """

    def __init__(self, spark: SparkSession, path: str, piece_chars: int = PIECE_CHARS):
        with open(path, encoding="utf-8") as file:
            self.json = spark.sparkContext.broadcast(file.read())
        self.piece_chars = piece_chars

    def _of(self, function, returns: str):
        shared, piece_chars = self.json, self.piece_chars

        @F.arrow_udf(returns)
        def of(values: pa.Array) -> pa.Array:
            encoder = _encoder(shared.value, piece_chars)
            return function(encoder, (v.as_py() for v in values))

        return of

    def ids(self, text: Column) -> Column:
        return self._of(lambda e, texts: pa.array((e.encode(t) for t in texts), pa.binary()), "binary")(text)

    def decoded(self, ids: Column) -> Column:
        return self._of(lambda e, ids: pa.array((e.decode(i) for i in ids), pa.string()), "string")(ids)

    def _pieces(self, text: Column) -> Column:
        kind = pa.list_(pa.struct([("piece", pa.string()), ("continues", pa.bool_())]))
        cut = lambda e, texts: pa.array([[{"piece": p, "continues": c} for p, c in e.pieces(t)] for t in texts], kind)
        return self._of(cut, "array<struct<piece: string, continues: boolean>>")(text)

    def _concatenated(self, pieces: Column) -> Column:
        join = lambda e, rows: pa.array([e.concatenate([(p["ids"], p["continues"]) for p in r]) for r in rows], pa.binary())
        return self._of(join, "binary")(pieces)


def encode_texts(docs: DataFrame, encoder: SparkEncoder, text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``ids``: each text's tokens as little-endian unsigned 32-bit integers.

    The ids are those that the tokenizers library gives for the whole text
    without added special tokens. A null or empty text has no tokens. Every
    input row gives one row; an existing column ``ids`` is replaced.
    """
    docs, text = docs.drop("ids"), F.coalesce(F.col(text_col), F.lit(""))
    is_long = F.length(text) > encoder.piece_chars
    short = docs.where(~is_long).withColumn("ids", encoder.ids(text))

    # Rows are told apart by their place in the scan, as ids may repeat.
    long = docs.where(is_long).withColumn("_row", F.monotonically_increasing_id())
    pieces = long.select(F.struct(*docs.columns).alias("_doc"), "_row", F.posexplode(encoder._pieces(text)).alias("_at", "_piece"))
    # Only the first piece carries the row's columns.
    pieces = pieces.withColumn("_doc", F.when(F.col("_at") == 0, F.col("_doc")))
    pieces = pieces.repartition("_row", "_at").select("_doc", "_row", "_at", encoder.ids(F.col("_piece.piece")).alias("ids"), "_piece.continues")
    whole = pieces.groupBy("_row").agg(
        F.max_by("_doc", -F.col("_at")).alias("_doc"), F.array_sort(F.collect_list(F.struct("_at", "ids", "continues"))).alias("_pieces")
    )
    return short.unionByName(whole.select("_doc.*", encoder._concatenated(F.col("_pieces")).alias("ids")))

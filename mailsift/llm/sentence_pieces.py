"""SentencePiece BPE encoding and decoding by a table of last tokens per prefix.

Byte-pair encoding has a useful property: every prefix of a text has its own
encoding, and a sequence of tokens is the encoding of a text exactly when each
neighbouring pair survives merging on its own. The encoder therefore walks a
text once. An Aho-Corasick automaton lists the pieces that end at each
position, the pair test keeps the only one that can follow the prefix before
it, and the ids are read off backwards from the end.

Texts are cut where no piece can reach across (before a run of spaces), so
frequent words are encoded once per worker and then looked up.

Null texts count as empty, and an empty text has no ids but the begin and end
ids. Characters without a piece become byte tokens.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
#: A run of spaces with what follows it up to the next space.
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: The same, cut also after each run of letters; for vocabularies without a piece that reaches across.
LETTER = r"[^\W\d_²³¹]"
OTHER = rf"(?:(?!{LETTER})[^{SPACE}])"
LETTER_RUNS = re.compile(f"{SPACE}*{OTHER}*{LETTER}+|{SPACE}*{OTHER}+|{SPACE}+")
LETTER_THEN_OTHER = re.compile(LETTER + OTHER)
#: Segments remembered per worker, and the longest one worth remembering.
REMEMBERED, LONGEST = 1_000_000, 32
#: Texts whose ids a worker holds at once.
TOGETHER = 500

DIGESTS = T.StructType(
    [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType()),
    ]
)


class PieceCodec:
    """Encoder and decoder of one SentencePiece BPE model file."""

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        size = model.get_piece_size()
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.pieces: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.shown: list[str] = []
        self.byte_of: dict[int, int] = {}
        for i in range(size):
            piece = model.id_to_piece(i)
            plain = not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
            self.shown.append(piece.replace(SPACE, " ") if plain else " ⁇ " if model.is_unknown(i) else "")
            if model.is_byte(i):
                self.byte_of[i] = int(piece[3:5], 16)
            elif plain:
                self.pieces[piece] = i
                self.scores[piece] = model.get_score(i)
        self.byte_ids = {b: i for i, b in self.byte_of.items()}
        for i, b in self.byte_of.items():
            if b < 0x80:
                self.shown[i] = chr(b)
        self.high_bytes = np.array(sorted(i for i, b in self.byte_of.items() if b >= 0x80), dtype=np.uint32)
        self.packed = [i.to_bytes(4, "little") for i in range(size)]
        self.names = {i: p for p, i in self.pieces.items()}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.pieces.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.segments = WORDS if any(map(LETTER_THEN_OTHER.search, self.pieces)) else LETTER_RUNS
        self.pairs: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    def forget(self) -> None:
        """Free what was remembered of earlier texts."""
        self.pairs.clear()
        self.known.clear()

    def _survives(self, left: int, right: int) -> bool:
        """Whether merging the joined characters of two pieces ends in just these two."""
        a, b = self.names[left], self.names[right]
        parts = list(a + b)
        while len(parts) > 1:
            found = [(-self.scores[x + y], k) for k, (x, y) in enumerate(zip(parts, parts[1:])) if x + y in self.scores]
            if not found:
                break
            k = min(found)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts == [a, b]

    def _segment(self, text: str) -> bytes:
        """Ids of one segment as little-endian 32-bit integers."""
        n = len(text)
        last, width = [0] * (n + 1), [1] * (n + 1)  # 0 stands for the start and for characters without a piece
        pairs = self.pairs
        for stop, (length, piece) in self.automaton.iter(text):
            stop += 1
            if last[stop]:
                continue
            before = last[stop - length]
            if before:
                pair = before << 32 | piece
                fits = pairs.get(pair)
                if fits is None:
                    if len(pairs) >= REMEMBERED:
                        pairs.clear()
                    fits = pairs[pair] = self._survives(before, piece)
                if not fits:
                    continue
            last[stop] = piece
            width[stop] = length
        packed = []
        while n:
            if last[n]:
                packed.append(self.packed[last[n]])
            else:
                packed.extend(self.packed[self.byte_ids[b]] for b in reversed(text[n - 1].encode("utf-8", "replace")))
            n -= width[n]
        packed.reverse()
        return b"".join(packed)

    def encode(self, text: str | None) -> np.ndarray:
        """All ids of a text, with the begin and end ids."""
        parts = [self.packed[self.begin]]
        known = self.known
        if text:
            for segment in self.segments.findall(SPACE + text.replace(" ", SPACE)):
                ids = known.get(segment)
                if ids is None:
                    ids = self._segment(segment)
                    if len(segment) <= LONGEST:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        known[segment] = ids
                parts.append(ids)
        parts.append(self.packed[self.end])
        return np.frombuffer(b"".join(parts), dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that form no character become replacement characters."""
        shown = self.shown
        if not np.isin(ids, self.high_bytes).any():
            text = "".join([shown[i] for i in ids.tolist()])
        else:
            parts, pending = [], bytearray()
            for i in ids.tolist():
                if i in self.byte_of:
                    pending.append(self.byte_of[i])
                    continue
                if pending:
                    parts.append(_characters(bytes(pending)))
                    pending.clear()
                parts.append(shown[i])
            text = "".join([*parts, _characters(bytes(pending))])
        first = next((i for i in ids[:2].tolist() if i not in (self.begin, self.end)), None)
        return text[1:] if self.names.get(first, "").startswith(SPACE) else text


def _characters(data: bytes) -> str:
    """UTF-8 text of some bytes, with one replacement character for each byte that fits nowhere."""
    out = []
    while data:
        try:
            return "".join([*out, data.decode("utf-8")])
        except UnicodeDecodeError as bad:
            out.append(data[: bad.start].decode("utf-8") + "�")
            data = data[bad.start + 1 :]
    return "".join(out)


@lru_cache(maxsize=2)
def codec(model_path: str) -> PieceCodec:
    """The codec of a model file, built once per Python worker."""
    return PieceCodec(model_path)


def encode_documents(docs: DataFrame, model_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add a column with the token ids of each whole text."""

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(model_path)
        for texts in batches:
            for at in range(0, len(texts), TOGETHER):
                yield pd.Series([own.encode(t).astype(np.int32) for t in texts.iloc[at : at + TOGETHER]], dtype=object)
        own.forget()  # the worker goes on to other tasks

    return docs.withColumn(ids, encoded(F.col(text)))


def decode_documents(encoded: DataFrame, model_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add a column with the text that each array of ids stands for; null stays null."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(model_path)
        for arrays in batches:
            yield pd.Series([None if a is None else own.decode(np.asarray(a, dtype=np.uint32)) for a in arrays], dtype=object)

    return encoded.withColumn(text, decoded(F.col(ids)))


def round_trip_digests(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document, its number of ids and digests of the ids and of the text decoded from them.

    Digests prove a round trip between systems without moving the ids of a whole corpus.
    """

    @F.pandas_udf(DIGESTS)
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(model_path)
        for texts in batches:
            rows = []
            for t in texts:
                ids = own.encode(t)
                decoded = own.decode(ids).encode("utf-8", "replace")
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            yield pd.DataFrame(rows, columns=DIGESTS.names)

    return docs.select(F.col(key), digests(F.col(text)).alias("d")).select(key, "d.*")

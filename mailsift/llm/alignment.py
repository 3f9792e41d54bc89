"""Alignment of the tokens of two tokenizers over the same documents.

Both tokenizers encode each whole text. Where a token of either one ends at the same byte and both next tokens begin
with a space, the text falls apart into windows that can be aligned on their own. Such windows are mostly single words and
recur all the time, so each block of texts aligns a window once and remembers it by the ids on both sides.

Inside a window, tokens that share bytes are linked, and shared ends cut them into groups. The counts of
linked id pairs over the whole corpus say which ids correspond, for example to carry embeddings from one vocabulary over
to the other. Counts are looked up for each block of texts at once: a block sends each distinct pair once, however often it occurs.

The first tokenizer is a byte-level one and gets a space before the text, as the second adds it by itself. Null and empty texts,
and texts whose tokens don't spell out the same bytes again, have no tokens. Very long texts are encoded in parts, cut between two words.
Rows are told apart by their place, so keys may be null or repeated.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.staging import staged

SPACE = "▁"
#: Characters of text aligned together, characters whose distinct pairs are looked up together, and characters encoded at once.
BLOCK, GATHERED, PART = 1 << 20, 1 << 23, 1 << 17
#: Marks ids of the second tokenizer where both stand together.
SECOND = np.uint32(1 << 31)
#: How byte-level vocabularies of this kind split a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_between_words = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies show printable bytes as themselves and the others as characters from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass
class Vocabulary:
    """The bytes of each token."""

    spelled: list[bytes]
    size: np.ndarray = field(init=False)
    spaced: np.ndarray = field(init=False)

    def __post_init__(self):
        self.size = np.array([len(s) for s in self.spelled], dtype=np.int64)
        self.spaced = np.array([s[:1] == b" " for s in self.spelled])

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Byte offsets at which the tokens of a sequence end."""
        return np.cumsum(self.size[ids])


class Aligner:
    """Two tokenizers, built from the contents of their files."""

    def __init__(self, byte_model: bytes, piece_model: bytes):
        parsed, byte_of = json.loads(byte_model), _byte_of_character()
        special = {token["id"] for token in parsed["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in name): i for name, i in parsed["model"]["vocab"].items() if i not in special}
        self.bytes_tokenizer = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        spelled = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            spelled[i] = token
        self.a = Vocabulary(spelled)
        self.pieces_tokenizer = model = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.b = Vocabulary([bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)])
        # Ids as text, with each character that may follow them.
        self.shown = {mark: [f"{i}{mark}" for i in range(max(len(spelled), len(pieces)))] for mark in ",|;\n"}

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of a text by either tokenizer; none if they don't spell it out again."""
        a, b = [], []
        for part in _parts(text or ""):
            a += self.bytes_tokenizer.encode_ordinary(f" {part}")
            b += self.pieces_tokenizer.encode(part)
        whole = f" {text}".encode("utf-8", "replace")
        for ids, vocabulary in ((a, self.a), (b, self.b)):
            if b"".join(map(vocabulary.spelled.__getitem__, ids)) != whole:
                return [], []
        return a, b


def _parts(text: str) -> list[str]:
    """A text in parts of a bounded length, without the space between two words at each cut."""
    parts = []
    while len(text) > PART and (cut := _between_words.search(text, PART)):
        parts.append(text[: cut.start()])
        text = text[cut.end() :]
    return [*parts, text] if text else parts


def _interleaved(a: np.ndarray, b: np.ndarray, stretch_a: np.ndarray, stretch_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of two sequences in a joint one, in which each stretch has the tokens of ``a`` before those of ``b``."""
    stretches = int(stretch_a[-1]) + 1
    before_a = np.concatenate([[0], np.cumsum(np.bincount(stretch_a, minlength=stretches))])
    before_b = np.concatenate([[0], np.cumsum(np.bincount(stretch_b, minlength=stretches))])
    return np.arange(len(a)) + before_b[stretch_a], np.arange(len(b)) + before_a[stretch_b + 1]


def _windows(aligner: Aligner, a: np.ndarray, b: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Windows of two token sequences over the same bytes, as packed ids of both sides, and the byte offsets at which they begin."""
    ends_a, ends_b = aligner.a.ends(a), aligner.b.ends(b)
    starts_a, starts_b = ((ends - own.size[ids])[own.spaced[ids]] for own, ids, ends in ((aligner.a, a, ends_a), (aligner.b, b, ends_b)))
    met = np.minimum(np.searchsorted(starts_a, starts_b), len(starts_a) - 1)
    cuts = starts_b[starts_a[met] == starts_b]
    window_a, window_b = (np.searchsorted(cuts, ends) - 1 for ends in (ends_a, ends_b))
    place_a, place_b = _interleaved(a, b, window_a, window_b)
    joint = np.empty(len(a) + len(b), "<u4")
    joint[place_a], joint[place_b] = a, b | SECOND
    size = np.bincount(window_a, minlength=len(cuts)) + np.bincount(window_b, minlength=len(cuts))
    edges = (4 * np.concatenate([[0], np.cumsum(size)])).tolist()
    packed = joint.tobytes()
    return [packed[i:j] for i, j in zip(edges, edges[1:])], cuts


@dataclass
class WindowAlignments:
    """Alignments of distinct windows: groups as text, and linked id pairs as numbers in ``pairs``."""

    groups: list[str]
    links: np.ndarray
    first_link: np.ndarray
    pairs: np.ndarray


def align_windows(aligner: Aligner, windows: list[bytes]) -> WindowAlignments:
    """Align each window once: every stretch between two neighbouring token ends, of either side, is shared by one pair of tokens."""
    joint = np.frombuffer(b"".join(windows), "<u4")
    window = np.repeat(np.arange(len(windows)), [len(w) // 4 for w in windows])
    second = joint >= SECOND
    a, b, window_a = joint[~second].astype(np.int64), (joint[second] ^ SECOND).astype(np.int64), window[~second]
    ends_a, ends_b = aligner.a.ends(a), aligner.b.ends(b)
    ends = np.union1d(ends_a, ends_b)
    own_a, own_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
    pairs, links = np.unique(a[own_a] << 32 | b[own_b], return_inverse=True)
    shared = ends[ends_a[own_a] == ends_b[own_b]]
    group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
    place_a, place_b = _interleaved(a, b, group_a, group_b)
    last_a, last_b = np.diff(group_a, append=-1) != 0, np.diff(group_b, append=-1) != 0
    last_of_window = np.diff(window[second], append=-1) != 0
    text = np.empty(len(joint), object)
    shown = aligner.shown
    for place, ids, marks in ((place_a, a, ((~last_a, ","), (last_a, "|"))), (place_b, b, ((~last_b, ","), (last_b & ~last_of_window, ";"), (last_of_window, "\n")))):
        for chosen, mark in marks:
            text[place[chosen]] = [shown[mark][i] for i in ids[chosen].tolist()]
    first_link = np.searchsorted(window_a[own_a], np.arange(len(windows) + 1))
    return WindowAlignments("".join(text).split("\n"), links.astype("<u4"), first_link, pairs)


COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "groups_sha256")


def align_block(aligner: Aligner, texts: list[str | None]) -> tuple[dict[str, list], np.ndarray, np.ndarray]:
    """What is known of each text, the links of all texts as numbers, and the distinct pairs that these stand for."""
    encoded = [aligner.encode(t) for t in texts]
    n_a, n_b = ([len(e[side]) for e in encoded] for side in (0, 1))
    out = {"n_a": n_a, "n_b": n_b}
    if not any(n_a):
        return out | dict.fromkeys(("n_groups", "n_links"), [0] * len(texts)) | {"groups_sha256": [""] * len(texts)}, np.zeros(0, "<u4"), np.zeros(0, np.int64)
    a, b = (np.fromiter(chain.from_iterable(e[side] for e in encoded), np.int64, sum(n)) for side, n in ((0, n_a), (1, n_b)))
    del encoded
    windows, cuts = _windows(aligner, a, b)  # each text begins with a space, and so with a window
    known: dict[bytes, int] = {}
    number = np.array([known.setdefault(w, len(known)) for w in windows])
    found = align_windows(aligner, list(known))
    size = np.diff(found.first_link)[number]
    ends = np.cumsum(size)
    links = found.links[np.arange(ends[-1]) + np.repeat(found.first_link[number] - (ends - size), size)]
    text_ends = np.concatenate([[0], aligner.a.ends(a)])[np.concatenate([[0], np.cumsum(n_a)])]
    edges = np.searchsorted(cuts, text_ends)
    out["n_links"] = np.diff(np.concatenate([[0], ends])[edges]).tolist()
    out["n_groups"], out["groups_sha256"] = [], []
    numbers, edges = number.tolist(), edges.tolist()
    for i, j in zip(edges, edges[1:]):
        groups = ";".join([found.groups[k] for k in numbers[i:j]]).encode()
        out["n_groups"].append(groups.count(b"|"))
        out["groups_sha256"].append(hashlib.sha256(groups).hexdigest() if groups else "")
    return out, links, found.pairs


def _block_row(aligner: Aligner, block: int, keys: pa.Array, stretches: list[list[str | None]]) -> pa.RecordBatch:
    """One row for several stretches of texts, each aligned on its own, with their distinct pairs put together."""
    aligned = [align_block(aligner, texts) for texts in stretches]
    pairs, place = np.unique(np.concatenate([own for _, _, own in aligned]), return_inverse=True)
    first = np.cumsum([0, *(len(own) for _, _, own in aligned)])
    links = np.concatenate([place[start + own.astype(np.int64)].astype("<u4") for start, (_, own, _) in zip(first, aligned)])
    row = {"block": pa.array([block], pa.int64()), "keys": pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys)}
    for name in COLUMNS:
        values = list(chain.from_iterable(known[name] for known, _, _ in aligned))
        row[name] = pa.array([values], pa.list_(pa.string() if name == "groups_sha256" else pa.int64()))
    row["links"] = pa.array([zstandard.ZstdCompressor(level=1).compress(links.tobytes())], pa.binary())
    row["pairs"] = pa.array([pairs], pa.list_(pa.int64()))
    row["counts"] = pa.array([np.bincount(links, minlength=len(pairs))], pa.list_(pa.int64()))
    return pa.RecordBatch.from_pydict(row)


def _aligned_blocks(docs: DataFrame, byte_model: str, piece_model: str, key: str, text: str) -> DataFrame:
    """One row per block of texts: what is known of each document, its links, and how often the block has each pair."""
    with open(byte_model, "rb") as a, open(piece_model, "rb") as b:
        models = a.read(), b.read()  # vocabularies travel with the job, so workers need no files

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = Aligner(*models), TaskContext.get().partitionId() << 32
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1)
            stretches, first, held, gathered = [[]], 0, 0, 0
            for i, text in enumerate(texts):
                stretches[-1].append(text.as_py())
                held += len(stretches[-1][-1] or "")
                last = i == len(texts) - 1
                if held < BLOCK and not last:
                    continue
                gathered, held = gathered + held, 0
                if gathered >= GATHERED or last:
                    yield _block_row(aligner, block, keys[first : i + 1], stretches)
                    stretches, first, gathered, block = [], i + 1, 0, block + 1
                stretches.append([])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"block long, keys array<{kind}>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups_sha256 array<string>, links binary, pairs array<long>, counts array<long>"
    return docs.select(key, text).mapInArrow(aligned, schema)


def _pair_counts(blocks: DataFrame) -> DataFrame:
    """How often each id pair is linked in the whole corpus, and whether that is the most for its second id."""
    pairs = blocks.select(F.explode(F.arrays_zip("pairs", "counts")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.counts").alias("count"))
    pairs = staged(pairs.withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF)), "pair-counts")
    most = F.broadcast(pairs.groupBy("b").agg(F.max("count").alias("most")))  # at most one row for each id of the vocabulary
    return pairs.join(most, "b").select("pair", F.shiftright("pair", 32).alias("a"), "b", "count", (F.col("count") == F.col("most")).alias("best"))


def link_counts(docs: DataFrame, byte_model: str, piece_model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Which ids of two vocabularies correspond: ``a``, ``b``, ``count`` of links, and whether no other ``a`` has more for this ``b``."""
    return _pair_counts(staged(_aligned_blocks(docs, byte_model, piece_model, key, text), "aligned-blocks")).drop("pair")


def alignment_report(docs: DataFrame, byte_model: str, piece_model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: tokens, groups and links, how many links are the best for their second id, and the sum of their counts."""
    blocks = staged(_aligned_blocks(docs, byte_model, piece_model, key, text), "aligned-blocks")
    asked = blocks.select("block", F.posexplode("pairs").alias("place", "pair"))
    answer = F.struct("place", "count", "best")
    answers = asked.join(_pair_counts(blocks), "pair").groupBy("block").agg(F.collect_list(answer).alias("answers"))
    kind = docs.schema[key].dataType.simpleString()

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at] for name in batch.schema.names}
                answers = row["answers"].values
                count, best = np.zeros((2, 0 if answers is None else len(answers)), np.int64)
                if len(count):
                    place = answers.field("place").to_numpy()
                    count[place] = answers.field("count").to_numpy()
                    best[place] = answers.field("best").to_numpy(zero_copy_only=False)
                links = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["links"].as_py()), "<u4")
                ends = np.cumsum(row["n_links"].values.to_numpy())
                out = {key: row["keys"].values, **{name: row[name].values for name in COLUMNS}}
                for name, of_pair in (("n_best", best), ("count_sum", count)):
                    total = np.concatenate([[0], np.cumsum(of_pair[links])])
                    out[name] = pa.array(np.diff(total[ends], prepend=0), pa.int64())
                yield pa.RecordBatch.from_pydict(out)

    columns = blocks.select("block", "keys", *COLUMNS, "links").join(answers, "block", "left").drop("block")
    schema = f"`{key}` {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    return columns.mapInArrow(summed, schema)

"""Documents packed into training sequences of bounded length, by best-two-fit.

Each sequence takes the longest piece that still fits until none does. Then its shortest
piece may give way to two unpacked ones that fill the gap more tightly. Only lengths decide,
so the state of the packer is how many pieces of each length remain.
"""

from __future__ import annotations

import json
import math
import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tracekit.llm import flat
from tracekit.llm.rows import map_texts, stage

END = 0
LOT = 200_000
REMEMBERED = 2_000_000
# The tokenizer treats these as white space; other white space stays inside the strings it gets.
BREAKS = flat.between_words(0x20, 0x0A)
LETTERS = flat.between_words(*range(0x61, 0x7B))
PUNCTUATION = flat.between_words(*(set(range(0x21, 0x7F)) - set(range(0x30, 0x3A)) - set(range(0x41, 0x5B)) - set(range(0x61, 0x7B)) - {0x27}))


# How a tokenizer must prepare texts for its ids to be remembered string by string.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class Encoder:
    """Token ids of whole texts; each different string between spaces is encoded once and remembered.

    The tokenizer drops white space and starts anew after a space, and where an ASCII letter is
    followed by ASCII punctuation other than an apostrophe. It ignores case, which is used here for
    pure ASCII strings alone: composed letters may exist in one case only.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def holds_special(self, texts: pa.Array) -> np.ndarray:
        """Which texts have special tokens written out in them; these cannot be encoded string by string."""
        found = np.zeros(len(texts), bool)
        for special in self.special:
            found |= pc.match_substring(texts, special).fill_null(False).to_numpy(zero_copy_only=False)
        return found

    def forget(self) -> None:
        self.known, self.begin = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.size, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Encode new strings, given in the order of their hashes."""
        place = np.searchsorted(self.known, hashes)
        ids = [e.ids for e in self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        self.begin = np.insert(self.begin, place, len(self.ids) + np.cumsum(size) - size)
        self.size = np.insert(self.size, place, size)
        self.known = np.insert(self.known, place, hashes)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, size.sum())])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by the end token, and where every text begins."""
        data, at = flat.flat(texts)
        low = flat.LOWER[data]
        solid = ~BREAKS[data]
        turn = np.zeros(len(data) + 1, bool)
        turn[1:-1] = LETTERS[low[:-1]] & PUNCTUATION[low[1:]]
        turn[at] = True
        starts, ends, _ = flat.runs(solid, np.flatnonzero(turn) if turn[0] else np.append(0, np.flatnonzero(turn)))
        first = np.searchsorted(starts, at)
        wide = np.concatenate([[0], np.cumsum(data >= 0x80)])
        plain = wide[ends] == wide[starts]
        hashes = np.where(
            plain,
            flat.span_hashes(flat.prefix_sums(low), starts, ends),
            flat.span_hashes(flat.prefix_sums(data), starts, ends),
        )
        different, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(different) > REMEMBERED:
            self.forget()
        place = np.minimum(np.searchsorted(self.known, different), max(0, len(self.known) - 1))
        new = np.flatnonzero(self.known[place] != different) if len(self.known) else np.arange(len(different))
        if len(new):
            raw = data.tobytes()
            self.learn(different[new], [raw[starts[k] : ends[k]] for k in example[new]])
        place = np.searchsorted(self.known, different)[which]
        size = self.size[place]
        # The end token of a text is one more string, behind its last one.
        before = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.begin[place] - before[:-1], size) + np.arange(before[-1])]
        closed = before[first] + np.arange(len(at))
        return np.insert(ids, before[first[1:]], np.uint32(END)), closed


@cache
def encoder_of(definition: str) -> Encoder | None:
    """The encoder for a tokenizer file's text, or None if the tokenizer prepares texts in another way."""
    rules = json.loads(definition)
    normalizer, words = rules.get("normalizer") or {}, rules.get("pre_tokenizer") or {}
    patterns = [step["pattern"].get("Regex") for step in words.get("pretokenizers", []) if step["type"] == "Split"]
    fits = normalizer.get("normalizers") == NORMALIZERS and patterns == [WORDS]
    return Encoder(definition) if fits else None


def cut_pieces(texts: pa.Array, definition: str, capacity: int) -> dict:
    """Each text's pieces of at most ``capacity`` tokens: number, start, length and checksum."""
    encoder = encoder_of(definition)
    ids, at = encoder.encode(texts)
    ids = ids.astype("<u4")
    parts = [ids[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
    for k in np.flatnonzero(encoder.holds_special(texts)):
        whole = encoder.tokenizer.encode(texts[int(k)].as_py(), add_special_tokens=False).ids
        parts[k] = np.array([*whole, END], "<u4")
    pieces = []
    for own in parts:
        cuts = range(0, len(own), capacity)
        pieces.append([(k, a, len(own[a : a + capacity]), zlib.crc32(own[a : a + capacity])) for k, a in enumerate(cuts)])
    return {"pieces": pieces}


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece. Lengths are 1 to ``capacity``.

    Bit ``n`` of ``left`` says that a piece of length ``n`` remains; ``mirror`` holds the same bits
    in reverse, so that one AND finds all pairs of remaining lengths with a given sum.
    """
    count = np.bincount(lengths, minlength=capacity + 1).tolist()
    left = sum(1 << n for n in range(capacity + 1) if count[n])
    mirror = sum(1 << (capacity - n) for n in range(capacity + 1) if count[n])

    def take(n: int, by: int = -1) -> None:
        nonlocal left, mirror
        count[n] += by
        if count[n] == 0 or (by > 0 and count[n] == 1):
            left ^= 1 << n
            mirror ^= 1 << (capacity - n)

    def tighter(last: int, gap: int) -> tuple[int, int] | None:
        for total in range(last + gap, last, -1):
            pairs = left & (mirror >> (capacity - total))
            if total % 2 == 0 and count[total // 2] == 1:
                pairs &= ~(1 << total // 2)
            if pairs:
                return (one := pairs.bit_length() - 1), total - one
        return None

    packed: list[int] = []
    sequence: list[int] = []
    number = 0
    while left:
        gap, own = capacity, []
        while fits := left & ((2 << gap) - 1):
            own.append(n := fits.bit_length() - 1)
            take(n)
            gap -= n
        if gap and left and (pair := tighter(own[-1], gap)):
            take(own.pop(), 1)
            for n in pair:
                own.append(n)
                take(n)
        packed += own
        sequence += [number] * len(own)
        number += 1
    packed, sequence = np.array(packed, np.int64), np.array(sequence, np.int64)
    total = np.cumsum(packed) - packed
    offset = total - total[np.searchsorted(sequence, sequence)] if len(packed) else total
    # The k-th piece of a length takes the k-th place of that length.
    places, pieces = np.argsort(packed, kind="stable"), np.argsort(lengths, kind="stable")
    out = np.zeros((2, len(lengths)), np.int64)
    out[:, pieces] = sequence[places], offset[places]
    return out[0], out[1]


def pack(spark: SparkSession, documents: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Place all pieces of all documents in as few sequences of ``capacity`` tokens as possible.

    ``tokenizer`` is the path of a tokenizer file on the machine that starts the job. Returns ``doc_id``,
    ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``; other columns of
    ``documents`` are ignored. A null or empty text is its end token; repeated rows are packed each.
    Pieces are dealt over lots of about ``LOT``, packed each in one task; a lot leaves one loose end.
    """
    text = Path(tokenizer).read_text(encoding="utf-8")
    if encoder_of(text) is None:
        raise ValueError(f"{tokenizer} does not split texts at white space and into words as packing expects")
    definition = spark.sparkContext.broadcast(text)
    cut = map_texts(
        documents.select("doc_id", "text"),
        lambda part: cut_pieces(part.column("text"), definition.value, capacity),
        ["doc_id"],
        "pieces array<struct<piece: int, start: long, length: long, ids_crc32: long>>",
    )
    pieces = stage(spark, cut.select("doc_id", F.inline("pieces")), "pieces")
    lots = max(1, math.ceil(pieces.count() / LOT))
    lot = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(lots))
    dealt = pieces.repartition(lots, lot).sortWithinPartitions("length", "doc_id", "piece", "ids_crc32")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            rows = pa.Table.from_batches(held)
            sequence, offset = best_two_fit(rows["length"].to_numpy(), capacity)
            first = TaskContext.get().partitionId() << 32
            rows = rows.append_column("sequence_id", pa.array(sequence + first))
            yield from rows.append_column("offset", pa.array(offset)).to_batches()

    return dealt.mapInArrow(
        place,
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, "
        "ids_crc32 long, sequence_id long, offset long",
    )


def tokenizer_path() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens, one row per piece."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return pack(spark, documents, tokenizer_path())

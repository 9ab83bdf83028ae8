"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A tokenizer needs many times a text's size while it encodes it. Texts longer than a chunk are
therefore encoded chunk by chunk. Cut anywhere, a chunk's first and last tokens may be wrong, so
neighbouring chunks overlap, and their tokens are spliced where both encodings hold the same token at
the same place.

One such token proves the splice. Byte-pair encoding gives the only sequence in which every two
neighbours, encoded by themselves, stay as they are. That holds for all pairs up to the common token, which
the left chunk has, and for all pairs from it on, which the right chunk has. The split into words ends at
the same places for both. A token only counts if its first character cannot join the one before it, and if
no special token or short word form that the left chunk cuts in two could cover it.
Where the encodings share no token, the overlap is widened, at last to the whole text.
"""

from __future__ import annotations

import os
import unicodedata
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from tracekit.llm.packing import encoder_of, tokenizer_path
from tracekit.llm.rows import map_texts

CHUNK = 100_000
OVERLAP = 1_000
# Longer than what tokenizers split off by its exact letters, such as 're in English.
SHORT_FORM = 8


@cache
def joining() -> frozenset[str]:
    """Characters that normalisation may merge with or move before an earlier one."""
    found = {chr(k) for k in (*range(0x1161, 0x1176), *range(0x11A8, 0x11C3))}
    for k in range(0x110000):
        parts = unicodedata.decomposition(chr(k)).split()
        if len(parts) == 2 and parts[0][0] != "<":
            found.add(chr(int(parts[1], 16)))
        if unicodedata.combining(chr(k)):
            found.add(chr(k))
    return frozenset(found)


def whole_tokens(encoding: Encoding, text: str, shift: int, start: int, stop: int) -> dict[tuple, int]:
    """Place (start, stop, id) of each token between two positions, with its index.

    Only tokens that share no character with their neighbours count: a character outside a
    tokenizer's vocabulary has several tokens, all with the same place.
    """
    spans, ids = encoding.offsets, encoding.ids
    found = {}
    for k, (a, b) in enumerate(spans):
        if a + shift < start or b + shift > stop or a == b:
            continue
        alone = (k == 0 or spans[k - 1][1] <= a) and (k + 1 == len(spans) or spans[k + 1][0] >= b)
        if alone and text[a + shift] not in joining():
            found[a + shift, b + shift, ids[k]] = k
    return found


def count_in_chunks(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of ``text``, as encoding it at once would give."""
    special = [len(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
    edge = max([SHORT_FORM, *special])
    start, stop, first, total = 0, chunk, 0, 0
    left = tokenizer.encode(text[:stop], add_special_tokens=False)
    while stop < len(text):
        width = overlap
        while True:
            if width >= stop - start:
                return len(tokenizer.encode(text, add_special_tokens=False))
            # A chunk that begins where a token does falls in step with it even inside a long run.
            begin = next((start + a for a, _ in reversed(left.offsets) if start + a <= stop - width), start)
            right = tokenizer.encode(text[begin : stop + chunk], add_special_tokens=False)
            ours = whole_tokens(left, text, start, begin, stop - edge)
            theirs = whole_tokens(right, text, begin, begin, stop - edge)
            common = [(ours[t], k) for t, k in theirs.items() if ours.get(t, -1) >= first]
            if common:
                break
            width *= 2
        # In the middle of what both agree on, to be far from either cut.
        mine, next_first = common[len(common) // 2]
        total += mine - first
        start, stop, first, left = begin, stop + chunk, next_first, right
    return total + len(left) - first


@cache
def loaded(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(definition)


def token_counts(texts: pa.Array, definition: str, chunk: int = CHUNK) -> np.ndarray:
    """Number of tokens of each text. Null counts as empty."""
    tokenizer, encoder = loaded(definition), encoder_of(definition)
    texts = texts.fill_null("")
    counts = np.zeros(len(texts), np.int64)
    single = pc.utf8_length(texts).to_numpy(zero_copy_only=False) > chunk
    for k in np.flatnonzero(single):
        counts[k] = count_in_chunks(tokenizer, texts[int(k)].as_py(), chunk)
    if encoder:
        special = encoder.holds_special(texts) & ~single
        plain = ~special & ~single
        counts[plain] = np.diff(encoder.encode(texts.filter(pa.array(plain)))[1]) - 1
    else:
        special = ~single
    rest = texts.filter(pa.array(special)).to_pylist()
    counts[special] = [len(e) for e in tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
    return counts


def count_tokens(documents: DataFrame, tokenizer: str, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of every document with ``n_tokens``, the length of its whole text in tokens.

    ``tokenizer`` is the path of a tokenizers file with byte-pair merges on the machine that starts the job.
    Strings of special tokens inside a text count as the library reads them; none are added. A null
    or empty text has 0 tokens; repeated rows are counted each; an empty table gives no rows. A
    column named ``n_tokens`` is replaced. Memory beside the text itself is that of one chunk.
    """
    definition = documents.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    return map_texts(
        documents, lambda part: {"n_tokens": token_counts(part.column("text"), definition.value)}, keep, "n_tokens long"
    )


def document_tokens(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Length of every document in bytes and tokens, and whether it exceeds a context of ``limit`` tokens.

    Columns: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    counted = count_tokens(documents, tokenizer_path(), ["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

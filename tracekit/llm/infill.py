"""Fill-in-the-middle training texts: a document's middle is moved behind what surrounds it.

A document is cut at two places between characters. The prefix, suffix and middle are then written with a marker
before each, so that a model learns to fill the gap. Where to cut follows from the document's id alone, and the
written form gives the text back exactly. Character boundaries are kept as a compressed set per slice of texts,
which turns two character counts into two byte positions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekit.llm import flat
from tracekit.llm.boundaries import BoundarySet
from tracekit.llm.rows import map_texts

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKERS = "<[PSM]>"
# Of 100 documents, how many are transformed, and how many of those put the suffix first.
TRANSFORMED = 90
SUFFIX_FIRST = 20


def draws(seed: int) -> Column:
    """Four numbers below 2**32 that follow from ``seed`` and the document's id (a null id counts as empty)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substr(digest, F.lit(8 * k + 1), F.lit(8)), 16, 10).cast("long") for k in range(4)))


def rearranged(part: pa.RecordBatch) -> dict:
    """Form, written text and lengths of a slice of documents with their ``draws``."""
    data, at = flat.flat(part.column("text"))
    letters = np.flatnonzero((data & 0xC0) != 0x80)
    # The end of the last text is a boundary too.
    boundaries = BoundarySet(np.append(letters, len(data)))
    first = np.searchsorted(letters, at)
    size = np.diff(first)
    one, two, use, order = part.column("draws").flatten().to_numpy().reshape(-1, 4).T
    cuts = np.sort(np.stack([one % (size + 1), two % (size + 1)]), axis=0)
    low, high = boundaries.select((cuts + first[:-1]).ravel()).reshape(2, -1)
    raw = data.tobytes()
    form, output = [], []
    for k, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
        text = raw[a:b]
        if a == b or part.column("marked")[k].as_py() or use[k] % 100 >= TRANSFORMED:
            form.append("plain")
            output.append(text)
            continue
        prefix, middle, suffix = PREFIX + raw[a : low[k]], MIDDLE + raw[low[k] : high[k]], SUFFIX + raw[high[k] : b]
        form.append("spm" if order[k] % 100 < SUFFIX_FIRST else "psm")
        output.append((suffix + prefix if form[-1] == "spm" else prefix + suffix) + middle)
    plain = np.array([f == "plain" for f in form], bool)
    return {
        "n": size,
        "form": form,
        "prefix_chars": pa.array(cuts[0], pa.int64(), mask=plain),
        "middle_chars": pa.array(cuts[1] - cuts[0], pa.int64(), mask=plain),
        "output": pa.array(output, pa.binary()).cast(pa.string()),
    }


def fill_in_middle(documents: DataFrame, seed: int = 1) -> DataFrame:
    """Every document's text rearranged for fill-in-the-middle training, or left plain.

    Returns the columns of ``documents`` but ``text`` with ``n`` (characters), ``form`` (``plain``; ``psm``: prefix,
    suffix, middle; ``spm``: suffix, prefix, middle), ``prefix_chars`` and ``middle_chars`` (null if plain) and
    ``output``; columns of these names are replaced. Texts that are null, empty or hold a marker stay plain.
    Rows that repeat a document are cut alike; texts of any length are cut over their whole length; an empty
    table gives no rows.
    """
    made = "n long, form string, prefix_chars long, middle_chars long, output string"
    names = {"text", "n", "form", "prefix_chars", "middle_chars", "output"}
    keep = [c for c in documents.columns if c not in names]
    prepared = documents.select(
        F.struct(*keep).alias("kept"),
        "text",
        draws(seed).alias("draws"),
        F.coalesce(F.col("text").rlike(MARKERS), F.lit(False)).alias("marked"),
    )
    return map_texts(prepared, rearranged, ["kept"], made).select("kept.*", *made.replace(",", "").split()[::2])


def restored(form: str = "form", output: str = "output") -> Column:
    """The text that a written form came from."""
    parts = F.split(F.col(output), MARKERS, -1)
    suffix_first = F.concat(parts[2], parts[3], parts[1])
    prefix_first = F.concat(parts[1], parts[3], parts[2])
    return F.when(F.col(form) == "plain", F.col(output)).when(F.col(form) == "spm", suffix_first).otherwise(prefix_first)


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's form and cuts, with checksums of the written text and of the text restored from it.

    Columns: ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output_sha256``, ``restored_sha256``.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return fill_in_middle(documents).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(), 256).alias("restored_sha256"),
    )

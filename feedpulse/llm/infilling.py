"""Turn documents into fill-in-the-middle examples.

A text is cut twice between units (lines, sentences or words) and its parts are
put in another order, so that a model learns to write the middle last. The cuts
are found in a wavelet matrix over the classes of the UTF-8 bytes of many texts
at once: ranks of the classes that end a unit count the units, bisection on them
finds a cut, and the rank of the continuation bytes turns byte places into code points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.store import every_column
from feedpulse.llm.wavelet import WaveletMatrix

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
OTHER, CONTINUATION, LINE_END, STOP, BLANK = range(5)
#: The classes of bytes that end a unit.
UNITS = {"lines": (LINE_END,), "sentences": (LINE_END, STOP), "words": (LINE_END, BLANK)}
#: Texts are taken together up to this many bytes, a longer one alone.
BLOCK_BYTES = 1 << 22

_CLASSES = np.zeros(256, np.uint8)
_CLASSES[0x80:0xC0] = CONTINUATION
_CLASSES[ord("\n")] = LINE_END
_CLASSES[[ord(c) for c in ".!?"]] = STOP
_CLASSES[[ord(c) for c in " \t"]] = BLANK


def _cut_block(body: np.ndarray, starts: np.ndarray, ends: np.ndarray, lots: list[np.ndarray], unit: str) -> list[np.ndarray]:
    """The units of each text, and the code points before its first and its second cut."""
    matrix = WaveletMatrix(_CLASSES[body], 3)
    closing = UNITS[unit]
    before = matrix.rank_any(closing, starts)
    closed = matrix.rank_any(closing, ends) - before
    # What follows the last closed unit is a unit too.
    last = np.maximum(ends - 1, starts)
    tail = (ends > starts) & (matrix.rank_any(closing, ends) == matrix.rank_any(closing, last))
    units = closed + tail
    chosen = [lot % (units + 1) for lot in lots]
    found = [units]
    for count in (np.minimum(*chosen), np.maximum(*chosen)):
        at = matrix.after(closing, before + count, starts, ends)
        hidden = matrix.rank(CONTINUATION, at) - matrix.rank(CONTINUATION, starts)
        found.append(at - starts - hidden)
    return found


def _blocks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together have at most ``BLOCK_BYTES``, or are one text."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


def cut_texts(texts: pa.Array, first: np.ndarray, second: np.ndarray, unit: str = "lines") -> pa.Array:
    """``units``, ``prefix_chars`` and ``middle_chars`` of each text, for two lots per text."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    found = [np.zeros((3, 0), np.int64)]
    for low, high in _blocks(offsets):
        own = offsets[low : high + 1] - offsets[low]
        lots = [first[low:high], second[low:high]]
        found.append(np.stack(_cut_block(body[offsets[low] : offsets[high]], own[:-1], own[1:], lots, unit)))
    units, start, end = np.concatenate(found, axis=1)
    return pa.StructArray.from_arrays([pa.array(units), pa.array(start), pa.array(end - start)], ["units", "prefix_chars", "middle_chars"])


def _lot(key: Column, seed: int, place: int) -> Column:
    """The ``place``-th 32-bit number of the hash of the seed and a key; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    unit: str = "lines",
    percent: int = 100,
    suffix_first_percent: int = 50,
    seed: int = 7,
) -> DataFrame:
    """Every document as ``row``, with its example: ``units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are cut after two random numbers of ``unit``. Of
    these, ``suffix_first_percent`` have ``form`` spm (suffix, prefix, middle),
    the others psm. The rest are plain and keep their text, as do texts that are
    null or empty or hold a marker. Chance comes from the key alone: reruns
    agree, and equal keys get equal lots. No rows give no rows.
    """

    @F.arrow_udf("units long, prefix_chars long, middle_chars long")
    def cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        return cut_texts(texts, first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False), unit)

    body, name = F.coalesce(F.col(text), F.lit("")), F.col(key)
    rows = docs.select(
        F.struct(*every_column(docs)).alias("row"),
        body.alias("body"),
        cut(body, _lot(name, seed, 0), _lot(name, seed, 1)).alias("cut"),
        (_lot(name, seed, 2) % 100).alias("chance"),
        (_lot(name, seed, 3) % 100).alias("order"),
    )
    marked = F.col("body").contains(PREFIX) | F.col("body").contains(SUFFIX) | F.col("body").contains(MIDDLE)
    plain = (F.col("body") == "") | marked | (F.col("chance") >= percent)
    form = F.when(plain, "plain").when(F.col("order") < suffix_first_percent, "spm").otherwise("psm")
    start, length = F.col("cut.prefix_chars").cast("int"), F.col("cut.middle_chars").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("body", F.lit(1), start))
    suffix = F.concat(F.lit(SUFFIX), F.substring("body", start + length + 1, F.length("body")))
    middle = F.concat(F.lit(MIDDLE), F.substring("body", start + 1, length))
    return rows.withColumn("form", form).select(
        "row",
        "cut.units",
        "form",
        F.when(F.col("form") != "plain", F.col("cut.prefix_chars")).alias("prefix_chars"),
        F.when(F.col("form") != "plain", F.col("cut.middle_chars")).alias("middle_chars"),
        F.when(F.col("form") == "plain", F.col("body"))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.concat(prefix, suffix, middle)).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    part = lambda start, end: F.substring_index(F.substring_index(output, start, -1), end, 1)
    in_order = F.concat(part(PREFIX, SUFFIX), F.substring_index(output, MIDDLE, -1), part(SUFFIX, MIDDLE))
    suffix_first = F.concat(part(PREFIX, MIDDLE), F.substring_index(output, MIDDLE, -1), part(SUFFIX, PREFIX))
    return F.when(form == "psm", in_order).when(form == "spm", suffix_first).otherwise(output)

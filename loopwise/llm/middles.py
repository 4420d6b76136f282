"""Fill-in-the-middle examples: a text cut in three, with its middle moved to the end.

A model trained on such texts learns to write what stands between a given
beginning and end.  Cuts are counted in characters, while the texts of a batch
lie in one buffer of UTF-8 bytes.  A Fenwick tree over small blocks of that
buffer tells in a few steps which block holds a given character, and only that
block is searched, so no text is decoded and all cuts are found at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from struct import unpack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.llm.work import map_batches
from loopwise.sources.tables import read_table

BLOCK = 256
GROUP_BYTES = 4 << 20
_BYTES, _CHARACTERS = 0, 1


class Markers(NamedTuple):
    """What stands before each part; none may contain another or end as one of them starts."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class TextIndex:
    """Byte and character counts of fixed blocks of UTF-8, kept in a Fenwick tree."""

    def __init__(self, data: np.ndarray):
        self.size = len(data)
        self.n = -(-self.size // BLOCK)
        # Every byte but a continuation byte starts a character.
        self.leads = np.zeros(max(self.n, 1) * BLOCK, bool)
        self.leads[:self.size] = (data & 0xC0) != 0x80
        sums = np.zeros((self.n + 1, 2), np.int64)
        sums[1:, _BYTES] = np.minimum(np.arange(1, self.n + 1) * BLOCK, self.size)
        sums[1:, _CHARACTERS] = np.cumsum(self.leads.reshape(-1, BLOCK).sum(axis=1)[:self.n])
        nodes = np.arange(self.n + 1)
        self.tree = sums - sums[nodes - (nodes & -nodes)]

    def _descend(self, measure: int, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per target, the number of leading blocks that together don't exceed it, and their counts."""
        at = np.zeros(len(targets), np.int64)
        before = np.zeros((len(targets), 2), np.int64)
        step = 1 << self.n.bit_length() >> 1
        while step:
            node = at + step
            counts = self.tree[np.minimum(node, self.n)]
            fits = (node <= self.n) & (before[:, measure] + counts[:, measure] <= targets)
            at = np.where(fits, node, at)
            before += counts * fits[:, None]
            step >>= 1
        return at, before

    def _block(self, at: np.ndarray) -> np.ndarray:
        return self.leads.reshape(-1, BLOCK)[np.minimum(at, len(self.leads) // BLOCK - 1)]

    def characters_before(self, offsets: np.ndarray) -> np.ndarray:
        """How many characters start before each byte offset."""
        at, before = self._descend(_BYTES, offsets)
        inside = np.arange(BLOCK) < (offsets - before[:, _BYTES])[:, None]
        return before[:, _CHARACTERS] + (self._block(at) & inside).sum(axis=1)

    def offset_of(self, characters: np.ndarray) -> np.ndarray:
        """The byte offset at which each character starts, counted from 0; the end for the one after the last."""
        at, before = self._descend(_CHARACTERS, characters)
        wanted = (characters - before[:, _CHARACTERS])[:, None]
        place = (np.cumsum(self._block(at), axis=1, dtype=np.int32) > wanted).argmax(axis=1)
        return np.where(at < self.n, before[:, _BYTES] + place, self.size)


def _groups(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts of a few megabytes: number of the first, bytes, text offsets; a longer text stands alone."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + GROUP_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def _rearranged(seed: str, markers: Markers, plain_percent: int, suffix_first_percent: int):
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    before_prefix, before_suffix, before_middle = (m.encode() for m in markers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(1).to_pylist()
            for first, data, ends in _groups(batch.column(2)):
                n_rows = len(ends) - 1
                index = TextIndex(data)
                starts = index.characters_before(ends)
                n = np.diff(starts)
                draws = np.array([unpack(">4I", sha256(f"{seed}:{key}".encode()).digest()[:16])
                                  for key in keys[first:first + n_rows]], np.int64)
                cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
                at = index.offset_of((starts[:-1, None] + cuts).ravel()).reshape(-1, 2)
                raw, forms, outputs = data.tobytes(), [], []
                for start, end, (a, b), (_, _, plain, order) in zip(ends[:-1].tolist(), ends[1:].tolist(), at.tolist(), draws.tolist(), strict=True):
                    text = raw[start:end]
                    if not text or plain % 100 >= 100 - plain_percent or any(m in text for m in (before_prefix, before_suffix, before_middle)):
                        forms.append("plain")
                        outputs.append(text)
                        continue
                    prefix, suffix = before_prefix + raw[start:a], before_suffix + raw[b:end]
                    forms.append("spm" if order % 100 < suffix_first_percent else "psm")
                    outputs.append((suffix + prefix if forms[-1] == "spm" else prefix + suffix) + before_middle + raw[a:b])
                plain = np.array([form == "plain" for form in forms], bool)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n_rows), pa.array(n), pa.array(forms), pa.array(cuts[:, 0], mask=plain),
                     pa.array(cuts[:, 1] - cuts[:, 0], mask=plain), pa.array(outputs, pa.binary()).cast(pa.string())], names)
    return run


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: str = "1",
                   markers: Markers = Markers(), plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Return ``doc_id, n, form, prefix_chars, middle_chars, output`` for every row.

    ``n`` counts the text's characters.  Two cuts, drawn from the seed and the
    id, make a prefix, a middle and a suffix, any of which may be empty.
    ``form`` says how ``output`` was made:

    * ``psm``: prefix, suffix, middle, each behind its marker;
    * ``spm``: suffix, prefix, middle, for ``suffix_first_percent`` of the texts that are cut;
    * ``plain``: the text as it is, with null for both counts. This is so for
      ``plain_percent`` of all texts, for empty ones and for those that hold a marker.

    A null text counts as an empty one.  Rows that share an id draw the same
    numbers, and so do all rows without one.  Other columns are left out.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("key"), F.col(text_column).cast("string").alias("text"))
    return map_batches(rows, _rearranged(seed, markers, plain_percent, suffix_first_percent),
                       "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that :func:`fill_in_middle` was given, from its output and form alone."""
    given, middle = F.substring_index(output, markers.middle, 1), F.substring_index(output, markers.middle, -1)

    def parts(first: str, second: str) -> tuple[Column, Column]:
        return F.substring_index(F.substring_index(given, second, 1), first, -1), F.substring_index(given, second, -1)

    prefix, suffix = parts(markers.prefix, markers.suffix)
    suffix_first, prefix_second = parts(markers.suffix, markers.prefix)
    return (F.when(form == "psm", F.concat(prefix, middle, suffix))
             .when(form == "spm", F.concat(prefix_second, middle, suffix_first)).otherwise(output))


def documents_for_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's form and cuts, with checksums of its new text and of the old one rebuilt from it."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))

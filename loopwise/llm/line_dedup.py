"""Line deduplication that can take documents in and out again.

Most lines occur once, and for those nothing needs to be counted.  Cuckoo
filters, one per shard of the line keys, hold every line that some document
has.  A line that its filter already knows may be shared; only such lines are
looked up in the log of references, which has +1 for each line of a document
that was added and -1 for each line of one that was removed, and so gives exact
counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.llm import cuckoo
from loopwise.llm.words import blocks, span_hashes
from loopwise.llm.work import map_batches, stored
from loopwise.session import new_work_folder, ship_library_code
from loopwise.sources.tables import read_table

MIN_CHARS = 10
KEYS_PER_SHARD = 250_000
REFERENCES = "key long, id long, change int, step int"
# Filters have an age from 0; rows of age -1 name a key that may be shared.
FILTERS = "shard int, age int, filter binary, key long"


def _long_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per line whose key has enough characters: document, line number and key."""
    for batch in batches:
        for block in blocks(batch.column(1)):
            breaks = np.flatnonzero(block.data == 10)
            text_of_break = np.searchsorted(block.texts, breaks, "right") - 1
            first = np.searchsorted(block.starts, np.sort(np.concatenate([block.texts[:-1], breaks + 1])))
            last = np.searchsorted(block.starts, np.sort(np.concatenate([block.texts[1:], breaks])))
            lines = np.bincount(text_of_break, minlength=len(block.texts) - 1) + 1
            text = np.repeat(np.arange(len(lines)), lines)
            number = np.arange(len(text)) - np.repeat(np.cumsum(lines) - lines, lines)
            filled = np.flatnonzero(last > first)
            starts, ends = block.starts[first[filled]], block.ends[last[filled] - 1]
            letters = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))
            long_ = letters[ends] - letters[starts] >= MIN_CHARS
            keys = span_hashes(block.data, starts[long_], ends[long_], lower=True)
            at = filled[long_]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows := pa.array(text[at] + block.first)), batch.column(2).take(rows), pa.array(number[at].astype(np.int32)),
                 pa.array(keys.view(np.int64))], ["id", "text_key", "line", "key"])


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts = [], []
        for text, drop in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            lines = (text or "").split("\n")
            counts.append(len(lines))
            if drop:
                gone = set(drop)
                lines = [line for i, line in enumerate(lines) if i not in gone]
            texts.append("\n".join(lines))
        dropped = [len(drop or ()) for drop in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()),
                                          pa.array(texts, pa.string())], ["doc_id", "n_lines", "n_dropped", "text"])


def _tables(filters: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(f, np.uint16).reshape(-1, cuckoo.SLOTS).copy() for f in filters.sort_values("age")["filter"]]


def _stored(shard: int, tables: list[np.ndarray], suspects: np.ndarray) -> pd.DataFrame:
    """The rows of a shard after a step: its filters, and the keys that may be shared."""
    return pd.DataFrame({"shard": shard, "age": [*range(len(tables)), *[-1] * len(suspects)],
                         "filter": [*(t.tobytes() for t in tables), *[None] * len(suspects)], "key": [*[0] * len(tables), *suspects.tolist()]})


def _batch_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct keys of each batch, and whether several documents of the batch have them."""
    for batch in batches:
        pairs = np.unique(np.stack([batch.column(1).to_numpy(), batch.column(0).to_numpy()], axis=1), axis=0) if len(batch) else np.zeros((0, 2), np.int64)
        keys, holders = np.unique(pairs[:, 0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(holders > 1)], ["key", "shared"])


def _entered(keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    """Put a shard's new keys into its filters; those that were known before, or come twice, may be shared."""
    tables, hashes, shared = _tables(filters), keys["key"].to_numpy(), keys["shared"].to_numpy(bool)
    suspects = [hashes[shared]]
    for start in range(0, len(hashes), 1 << 16):
        now, times = np.unique(hashes[start:start + (1 << 16)], return_counts=True)
        known = np.zeros(len(now), bool)
        for table in tables:
            known |= cuckoo.contains(table, now.view(np.uint64))
        suspects.append(now[known | (times > 1)])
        new = now[~known].view(np.uint64)
        if len(new):
            if not tables or np.count_nonzero(tables[-1]) + len(new) > cuckoo.FULL * tables[-1].size:
                tables.append(cuckoo.empty(max(2 * len(new), 2 * tables[-1].size if tables else 0)))
            cuckoo.insert(tables[-1], new)
    return _stored((keys if len(keys) else filters)["shard"].iloc[0], tables, np.unique(np.concatenate(suspects)))


def _left(keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    """Take keys that no document has any more out of a shard's filters."""
    tables, gone = _tables(filters), keys["key"].to_numpy().view(np.uint64)
    for i, table in enumerate(tables):
        held = cuckoo.contains(table, gone)
        tables[i], gone = cuckoo.remove(table, gone[held]), gone[~held]
    return _stored((keys if len(keys) else filters)["shard"].iloc[0], tables, np.zeros(0, np.int64))


class LineIndex:
    """References to the lines of all documents added so far, kept under ``folder``.

    A step writes its references first and its filters last, each into a folder
    of its own, and counts only once the filters are complete; a step that was
    stopped is simply run again.  Ids must not be null or added twice.
    """

    def __init__(self, spark: SparkSession, folder: str, shards: int = 64):
        self.spark, self.folder, self.shards = spark, folder.rstrip("/"), shards
        self.steps = 0
        while self._done(self.steps):
            self.steps += 1

    def _done(self, step: int) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/filters-{step}/_SUCCESS")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def _read(self, name: str, schema: str, steps: range) -> DataFrame:
        paths = [f"{self.folder}/{name}-{i}" for i in steps]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def references(self) -> DataFrame:
        """The log: ``key, id, change``, once or more for each line of a document."""
        return self._read("references", REFERENCES, range(self.steps))

    def _filters(self) -> DataFrame:
        return self._read("filters", FILTERS, range(max(self.steps - 1, 0), self.steps)).where("age >= 0")

    def suspects(self) -> DataFrame:
        """``key`` of every line that a filter knew when another document brought it; a few others may be among them."""
        return self._read("filters", FILTERS, range(self.steps)).where("age < 0").select("key").distinct()

    def _shard(self, keys: DataFrame) -> DataFrame:
        return keys.withColumn("shard", F.pmod(F.shiftright("key", 20), F.lit(self.shards)).cast("int"))

    def _holders(self, references: DataFrame) -> DataFrame:
        # A document adds or removes a line once, however often it has it.
        each = references.groupBy("key", "id").agg(F.max_by("change", "step").alias("change"))
        return each.where("change > 0").groupBy("key").agg(F.count("*").alias("holders"), F.min("id").alias("first"))

    def shared(self) -> DataFrame:
        """``key, holders, first``: lines that several documents have, how many, and the smallest id among them.

        Only the references of suspects are counted.
        """
        suspects = stored(self.suspects(), "suspects")
        return self._holders(self.references().join(suspects, "key", "left_semi")).where("holders > 1")

    def _put(self, references: DataFrame) -> DataFrame:
        path = f"{self.folder}/references-{self.steps}"
        references.withColumn("step", F.lit(self.steps)).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(REFERENCES).parquet(path)

    def _write(self, keys: DataFrame, function) -> None:
        ship_library_code()
        (self._shard(keys).groupBy("shard").cogroup(self._filters().groupBy("shard"))
             .applyInPandas(function, FILTERS).write.mode("overwrite").parquet(f"{self.folder}/filters-{self.steps}"))
        self.steps += 1

    def add(self, lines: DataFrame) -> None:
        """Take in the lines (``id, key``) of new documents."""
        new = self._put(lines.select("key", "id", F.lit(1).alias("change")))
        # A line that very many documents have shrinks to one key per batch before it is sent to its shard.
        self._write(map_batches(new.select("id", "key"), _batch_keys, "key long, shared boolean"), _entered)

    def remove(self, ids: DataFrame) -> None:
        """Undo :meth:`add` for the documents in ``ids(id)``; ids that aren't in the index are ignored."""
        before = self.references()
        gone = self._put(before.join(ids.select("id").distinct(), "id", "left_semi").select("key", "id", F.lit(-1).alias("change")).distinct())
        keys = gone.select("key").distinct()
        left = self._holders(before.union(gone).join(keys, "key", "left_semi"))
        self._write(keys.join(left, "key", "left_anti"), _left)

    def repeated(self, lines: DataFrame) -> DataFrame:
        """``id, text_key, drop``: the numbers of the lines that each text loses, for texts that lose any."""
        # Written first, so that Spark can broadcast it or split the join at a line that very many documents have.
        shared = stored(self.shared(), "shared-lines")
        return lines.join(shared, "key").where("id <> first").groupBy("id", "text_key").agg(F.collect_list("line").alias("drop"))


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.col(text_column).cast("string")
    return docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("text_key"))


def document_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, text_key, line, key`` of every line with at least ten characters between its outer white space.

    The key is a hash of the line without outer white space and with A-Z in
    lower case; ``text_key`` tells texts apart that share an id.
    """
    return map_batches(_texts(docs, id_column, text_column), _long_lines, "id long, text_key long, line int, key long")


def drop_repeated_lines(docs: DataFrame, index: LineIndex, lines: DataFrame, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """Return ``doc_id, n_lines, n_dropped, text`` without the lines that a document with a smaller id has too.

    Null and empty texts are one empty line.  Documents that lose nothing,
    rows without an id among them, come back as they are.  Rows that share an
    id count as one document: each loses its own lines that a smaller id has,
    and none because of the others.
    """
    rows = _texts(docs, id_column, text_column)
    return map_batches(rows.join(index.repeated(lines), ["id", "text_key"], "left").select("id", "text", "drop"), _without_lines,
                       "doc_id long, n_lines long, n_dropped long, text string")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's line counts and the digest of what is left of it."""
    docs = read_table(spark, data_dir, "documents")
    lines = stored(document_lines(docs), "lines")
    index = LineIndex(spark, new_work_folder(spark, "line-index"), max(16, lines.count() // KEYS_PER_SHARD))
    index.add(lines.where("id is not null"))
    return drop_repeated_lines(docs, index, lines).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

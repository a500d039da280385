"""Token sequences of a fixed length, cut from all documents end to end."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from workforce.llm.batches import slices, split_words
from workforce.llm.storage import written

#: The id that ends every document.
END = 1
#: Words whose ids a task remembers.
MOST_WORDS = 300_000
#: Letters that a tokenizer's clean-up only turns to lower case, and closing marks.
PLAIN = re.compile(r"([a-zA-ZÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
TOKEN_ID = attrgetter("id")


def pack_documents(documents: DataFrame, tokenizer: str, length: int = 2048) -> DataFrame:
    """Join the token ids of all documents and cut them every ``length`` ids.

    ``documents`` has ``doc_id, text``; other columns are ignored, a null text
    counts as an empty one, and repeated rows are packed as often as they
    occur. ``tokenizer`` is the path of a tokenizer file that every executor
    can read. A document's ids are followed by the id 1. Returns a row for
    each piece of a document that lies within one sequence: ``doc_id``;
    ``start``, its document's ids before it; ``length``; ``ids``, as
    little-endian 32-bit numbers; ``doc_tokens``; ``sequence_id`` and
    ``offset``, its place there. Only the last sequence can be short.

    The first pass writes every document's ids with its place within its
    partition. The totals of the partitions, one number each, are summed to
    global offsets; the second pass cuts the documents where a window ends.
    Nothing is sorted or shuffled.
    """
    encoded = written(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _encode(batches, tokenizer), "part int, before long, doc_id long, doc_tokens long, ids binary"))
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("total")).orderBy("part").collect()
    starts = np.cumsum([0, *(x.total for x in totals)]).tolist()
    offsets = documents.sparkSession.createDataFrame(
        [(x.part, start) for x, start in zip(totals, starts)], "part int, first long")
    first, last = F.col("position"), F.col("position") + F.col("doc_tokens") - 1
    start = F.greatest(F.lit(0), F.col("sequence_id") * length - F.col("position"))
    size = F.least(F.col("doc_tokens"), (F.col("sequence_id") + 1) * length - F.col("position")) - F.col("start")
    return (encoded.join(F.broadcast(offsets), "part")  # one row for each partition
            .withColumn("position", F.col("first") + F.col("before"))
            .withColumn("sequence_id", F.explode(F.sequence(F.floor(first / length), F.floor(last / length))))
            .withColumn("start", start).withColumn("length", size)
            .select("doc_id", "start", "length",
                    F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias("ids"),
                    "doc_tokens", "sequence_id",
                    (F.col("position") + F.col("start") - F.col("sequence_id") * length).alias("offset")))


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    encoder, part, before = WordEncoder(tokenizer), TaskContext.get().partitionId(), 0
    for batch in slices(batches, "text", 8 << 20, free_every=64 << 20):
        starts, ids = encoder.encode(batch.column("text"))
        counts = np.diff(starts)
        places = before + starts[:-1]
        before += int(starts[-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(counts), part, dtype=np.int32)), pa.array(places), batch.column("doc_id"),
             pa.array(counts), pa.BinaryArray.from_buffers(pa.binary(), len(counts), [
                 None, pa.py_buffer((starts * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])],
            names=["part", "before", "doc_id", "doc_tokens", "ids"])


class WordEncoder:
    """Ids of whole texts from the ids of their distinct words.

    For tokenizers that drop white space and never join what it separates:
    a text's ids are then those of its words in turn. Most words recur, so
    each is encoded once for a batch, and the first ``MOST_WORDS`` once for a
    task. Nothing is kept longer: a worker's next task may do other work."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task on every core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        bytewise = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {x: bytewise.pre_tokenize_str(chr(x))[0][0] for x in range(0xDF, 0x100)}
        self.known: dict[str, tuple[int, ...]] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where each text's ids start, and the ids of all, each text's ended by END."""
        words = split_words(pc.ascii_lower(texts))
        known = self.known.get
        lists = [*(known(x) or self.word(x) for x in words.vocabulary.to_pylist()), (END,)]
        while len(self.known) > MOST_WORDS:  # the first words seen are the most frequent ones
            self.known.popitem()
        # The end of each text is one more word.
        codes = np.insert(words.codes, words.starts[1:], len(lists) - 1)
        sizes = np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
        flat = np.fromiter(chain.from_iterable(lists), dtype=np.uint32, count=sizes.sum())
        firsts, lengths = np.cumsum(sizes) - sizes, sizes[codes]
        ends = np.cumsum(lengths)
        ids = flat[np.arange(lengths.sum()) + np.repeat(firsts[codes] - (ends - lengths), lengths)]
        return np.concatenate([[0], ends])[words.starts + np.arange(len(words.starts))], ids

    def word(self, word: str) -> tuple[int, ...]:
        found = self.known.get(word)
        if found is None:
            plain = PLAIN.fullmatch(word)
            if plain and plain[2]:
                found = self.word(plain[1]) + self.word(plain[2])
            elif plain:
                spelt = word if word.isascii() else word.lower().translate(self.spelling)
                found = tuple(map(TOKEN_ID, self.tokenizer.model.tokenize(spelt)))
            else:
                found = tuple(self.tokenizer.encode(word, add_special_tokens=False).ids)
            self.known[word] = found
        return found

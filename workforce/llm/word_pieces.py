"""Encoding texts into the pieces of a SentencePiece model, and decoding them."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from workforce.llm.batches import slices

#: The mark that stands for a blank.
MARK = "▁"
#: Words whose pieces a Python worker remembers.
MOST_WORDS = 200_000


def encode_documents(documents: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``pieces``, the piece ids of each row's whole text.

    ``documents`` has ``doc_id, text``; other columns are ignored. ``model``
    is the path of a byte-pair SentencePiece model, with byte fallback, that
    every executor can read. The ids are those of the model's own encoder. A
    null text has null pieces, an empty one none.

    Blanks become marks, and no piece has a mark after another character, so
    marked words are encoded one by one. Each batch's distinct new words are
    sorted, which orders them as a depth-first walk of their trie: a word
    continues from the state its prefix left behind.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces.of(model)
        for batch in slices(batches, "text"):
            ids = pa.array(pieces.encode(batch.column("text").to_pylist()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "pieces"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, pieces array<int>")


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """Add to ``doc_id, pieces`` the ``text`` that the pieces spell. Texts come
    back as they were, except that the mark itself comes back as a blank."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = spellings(model)
        for batch in slices(batches, "pieces"):
            texts = spell(batch.column("pieces"), spelled)
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=["doc_id", "pieces", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(decode, "doc_id long, pieces array<int>, text string")


@cache
def spellings(path: str) -> pa.Array:
    """The bytes that each piece of a model stands for, at the piece's id;
    none for control pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return pa.array([bytes([int(name[3:5], 16)]) if model.is_byte(i)
                     else b"" if model.is_control(i) or model.is_unknown(i)
                     else name.replace(MARK, " ").encode() for i, name in enumerate(names)], pa.binary())


def spell(pieces: pa.ListArray, spelled: pa.Array) -> pa.Array:
    """The text of each list of piece ids, without the blank that every
    encoding starts with. Bytes that are no UTF-8 become U+FFFD."""
    ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(pieces), 0))])
    parts = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spelled.take(pieces.flatten()))
    joined = pc.binary_replace_slice(pc.binary_join(parts, b""), 0, 1, b"")
    try:
        texts = joined.cast(pa.string())
    except pa.ArrowInvalid:
        texts = pa.array([x.decode("utf-8", "replace") for x in joined.to_pylist()], pa.string())
    return pc.if_else(pieces.is_valid(), texts, None)


class Pieces:
    """A model's pieces, and the walk that splits words into them.

    A byte-pair encoding merges the best-scored neighbours first, which no
    sum of scores expresses. But the encoding of a prefix never changes when
    its last piece ends where the next begins, so the forward state of a
    prefix is its last piece: the one that its predecessor does not merge
    with. That state depends on the prefix alone and is shared by all words
    that start with it."""

    _by_path: dict[str, Pieces] = {}

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.names = {i: name for name, i in self.ids.items()}
        self.scores = {name: model.get_score(i) for name, i in self.ids.items()}
        self.reached = {name: i for name, i in self.ids.items() if self.merge(name) == [name]}
        ends = "" if any("\n" in x for x in self.ids) else "\n"
        self.word = re.compile(f"{MARK}+[^{MARK}{ends}]*|[^{MARK}{ends}]+" + (f"|{ends}" if ends else ""))
        # The ends of these pieces; those that are no such piece themselves have -1.
        self.ends = {x[i:]: self.reached.get(x[i:], -1) for x in self.reached for i in range(len(x))}
        self.apart: dict[tuple[int, int], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}

    @classmethod
    def of(cls, path: str) -> Pieces:
        if path not in cls._by_path:
            cls._by_path[path] = cls(path)
        return cls._by_path[path]

    def encode(self, texts: list[str | None]) -> list[list[int] | None]:
        words = [self.word.findall(MARK + x.replace(" ", MARK)) if x else [] for x in texts]
        known = self.known
        self.learn({w for x in words for w in x if w not in known})
        ids = [None if text is None else [i for w in own for i in known[w]] for text, own in zip(texts, words)]
        while len(known) > MOST_WORDS:  # the first words seen are the most frequent ones
            known.popitem()
        return ids

    def learn(self, words: Iterable[str]) -> None:
        """Walk the words' trie; the states of the current path are kept, one
        for each prefix: where its last piece starts, and that piece's id, -1
        for a character spelled in bytes."""
        ends, apart = self.ends, self.apart
        starts, last, before = [0], [-1], ""
        for word in sorted(words):
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del starts[shared + 1:], last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                # The longest piece that ends here and that the piece before it leaves alone.
                start, fitting = end - 1, []
                while start >= 0 and (piece := ends.get(word[start:end])) is not None:
                    if piece >= 0:
                        fitting.append((start, piece))
                    start -= 1
                start, piece = end - 1, -1  # a character without a piece, spelled in bytes
                while fitting:
                    at, longest = fitting.pop()
                    if last[at] < 0 or (apart.get((last[at], longest)) or self.stay_apart(last[at], longest)):
                        start, piece = at, longest
                        break
                starts.append(start)
                last.append(piece)
            ids, at = [], len(word)
            while at:
                if last[at] < 0:
                    ids += [self.bytes[x] for x in reversed(word[at - 1].encode())]
                else:
                    ids.append(last[at])
                at = starts[at]
            self.known[word], before = tuple(ids[::-1]), word

    def stay_apart(self, left: int, right: int) -> bool:
        found = self.apart.get((left, right))
        if found is None:
            names = [self.names[left], self.names[right]]
            found = self.apart[left, right] = self.merge("".join(names)) == names
        return found

    def merge(self, text: str) -> list[str]:
        """Join the best-scored neighbours that form a piece, the first of
        equals, until none do. For texts of a piece or two."""
        parts = list(text)
        while True:
            scored = [(self.scores[x + y], -i) for i, (x, y) in enumerate(zip(parts, parts[1:])) if x + y in self.scores]
            if not scored:
                return parts
            at = -max(scored)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

"""Pack tokenised documents into fixed-length training sequences.

Every scan task tokenises its documents and places the pieces at once by bounded-space
best fit: it keeps a fixed number of open sequences, indexed by free space in a bitset, puts
a piece where it leaves least room, and closes the fullest sequence when it needs another.
A piece's place is final when it is made, so nothing is shuffled or held back, and a task that
is run again gives the same rows.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.llm.text_arrays import Block, blocks

_TASK_BITS = 33  # sequences that one task may number
END_OF_TEXT = "<|endoftext|>"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class OpenSequences:
    """At most ``most`` open sequences of ``capacity`` tokens; bit f of ``mask`` tells that one has f free."""

    def __init__(self, capacity: int, most: int, first: int = 0):
        self.capacity, self.most, self.next = capacity, most, first
        self.mask, self.count = 0, 0
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, free: int) -> int:
        stack = self.by_free[free]
        sequence = stack.pop()
        self.count -= 1
        if not stack:
            self.mask ^= 1 << free
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of ``length`` tokens, and the piece's offset in it."""
        fitting = self.mask >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.next
            self.next += 1
        left = free - length
        if left:
            if self.count == self.most:
                self._take((self.mask & -self.mask).bit_length() - 1)  # the fullest closes
            self.by_free[left].append(sequence)
            self.mask |= 1 << left
            self.count += 1
        return sequence, self.capacity - free


class SegmentEncoder:
    """Token ids of whole texts from a byte-level BPE vocabulary, encoding each distinct segment once.

    Texts are cut where the vocabulary's split pattern never joins characters: before a single space or
    line feed between two visible characters, and between an ASCII letter and punctuation. The ids equal
    those of the uncut text.
    """

    def __init__(self, ranks_file: str, most_known: int = 700_000):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.coder = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                       special_tokens={END_OF_TEXT: len(ranks)})
        self.widths = np.array([len(token) for token in sorted(ranks, key=ranks.get)] + [len(END_OF_TEXT)])
        self.most_known = most_known
        self._forget()
        visible = np.zeros(256, bool)
        visible[0x21:0x7F] = True
        visible[0xC3:0xF5] = True
        visible[[0xE1, 0xE2, 0xE3]] = False  # some characters that begin so are white space
        self.wide = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])  # first bytes of those
        self.opens = visible.copy()
        self.opens[ord("<")] = False  # may begin a special token, before which spaces are cut off
        visible[0x80:0xC0] = True
        self.visible = visible
        codes = np.arange(256)
        self.letter = ((codes | 32) >= 97) & ((codes | 32) <= 122) & (codes < 128)
        self.mark = np.isin(codes, list(b"!#$%&*,.:;?"))

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of the block in a row, and the number of ids of each text."""
        data = block.data
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(block.size, np.int64)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-2] = ((data[1:-1] == 0x20) | (data[1:-1] == 0x0A)) & self.visible[data[:-2]] & self.opens[data[2:]]
        cut[1:-1] |= self.letter[data[:-1]] & self.mark[data[1:]]
        cut[block.offsets] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        distinct, first, which = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > self.most_known:
            self._forget()
        known = self.known
        at = np.fromiter((known.get(h, -1) for h in distinct.tolist()), np.int64, len(distinct))
        new = np.flatnonzero(at < 0)
        if len(new):
            lengths, ids = self._encode_distinct(data, starts[first[new]], ends[first[new]])
            at[new] = np.arange(len(self.starts), len(self.starts) + len(new))
            known.update(zip(distinct[new].tolist(), at[new].tolist()))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, ids])
        at = at[which]
        lengths = self.lengths[at]
        before = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.starts[at] - before[:-1], lengths) + np.arange(before[-1])]
        return ids, np.diff(before[np.searchsorted(edges, block.offsets)])


    def _encode_distinct(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each segment, and all their ids in a row.

        Segments are encoded as one text, a line feed after each, and told apart by the bytes that
        their tokens stand for. Segments that may have white space at an end are encoded alone.
        """
        wide = self.wide[data[np.maximum(ends - 2, 0)]] | self.wide[data[np.maximum(ends - 3, 0)]]
        alone = ~self.visible[data[ends - 1]] | (wide & (data[ends - 1] >= 0x80)) | ~(self.opens[data[starts]] | self.opens[data[np.minimum(starts + 1, ends - 1)]])
        lengths = np.zeros(len(starts), np.int64)
        together = np.flatnonzero(~alone)
        spans = ends[together] - starts[together] + 1
        edges = np.concatenate([[0], np.cumsum(spans)])
        text = data[np.minimum(np.repeat(starts[together] - edges[:-1], spans) + np.arange(edges[-1]), len(data) - 1)]
        text[edges[1:] - 1] = 0x0A
        ids = self.coder.encode_to_numpy(text.tobytes().decode(), allowed_special="all")
        feeds = np.searchsorted(np.cumsum(self.widths[ids]), edges[1:])
        lengths[together] = np.diff(feeds, prepend=-1) - 1
        ids = np.delete(ids, feeds)
        if alone.any():
            parts = np.split(ids, np.cumsum(lengths)[:-1])
            for i in np.flatnonzero(alone).tolist():
                parts[i] = self.coder.encode_to_numpy(data[starts[i]: ends[i]].tobytes().decode(), allowed_special="all")
                lengths[i] = len(parts[i])
            ids = np.concatenate(parts)
        return lengths, ids


def _pieces(counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, number and length of each piece: whole sequences, after a first piece with the rest."""
    parts = -(-counts // capacity)
    doc = np.repeat(np.arange(len(counts)), parts)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
    rest = counts - (parts - 1) * capacity
    return doc, piece, np.where(piece == 0, rest[doc], capacity)


def pack(docs: DataFrame, ranks_file: str, capacity: int = 2048, end_id: int = 0, open_sequences: int = 4096,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all documents with their token ids and their place in a sequence of ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids`` (little-endian unsigned 32-bit ids), ``sequence_id, offset``.
    A document is its token ids and ``end_id``; only documents longer than ``capacity`` are cut.
    A null or empty text gives a piece that holds ``end_id`` alone. Repeated rows are packed once each,
    a null id stays null, other columns are not read, and an empty table gives no rows.
    ``open_sequences`` bounds what a task remembers; texts are handled in blocks of bounded size.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = SegmentEncoder(ranks_file)
        task = TaskContext.get().partitionId()
        bins = OpenSequences(capacity, open_sequences, task << _TASK_BITS)
        for batch in batches:
            for block in blocks(batch.column(1)):
                ids, counts = encoder.encode(block)
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                doc, piece, lengths = _pieces(counts + 1, capacity)
                places = np.zeros((len(doc), 2), np.int64)
                for i in np.argsort(-lengths, kind="stable").tolist():  # within a block, long pieces choose first
                    places[i] = bins.place(int(lengths[i]))
                ends = np.concatenate([[0], np.cumsum(lengths)])
                own = ends[:-1] - np.concatenate([[0], np.cumsum(counts + 1)])[doc]
                raw = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(ends * 4), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc + block.first)), pa.array(piece, pa.int32()), pa.array(own), pa.array(lengths),
                     raw.cast(pa.binary()), pa.array(places[:, 0]), pa.array(places[:, 1])],
                    ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        run, f"doc_id {id_type}, piece int, start long, length long, ids binary, sequence_id long, offset long")
